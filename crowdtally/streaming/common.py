"""Building blocks of the streaming jobs: file sources, a change-log sink and its current view.

A streaming job keeps its running state in the state store (checkpointed under
``<work_dir>/checkpoint``) and appends, per micro-batch, the keys whose result changed into
``<work_dir>/changes/batch_id=<n>``.  Nothing is ever deleted: a batch replayed after a failure
appends the same rows again, and every reader is idempotent -- the current result is the newest
row of each key, where identical copies of a row change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def stream_files(spark: SparkSession, folder: str, schema: str, glob: str = "*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (those matching ``glob``) as a stream of rows."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's changed rows to ``path/batch_id=<n>``."""
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, root, batch_id)

    return write


def append_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Append one micro-batch's rows under ``root/batch_id=<n>`` (a replay appends copies)."""
    batch.write.mode("append").parquet(f"{root}/batch_id={batch_id}")


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The newest row of each key in a change log (a partial aggregate keyed by ``keys``)."""
    log = spark.read.parquet(path)
    newest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *columns)).alias("r"))
    return newest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in columns])


def start(df: DataFrame, checkpoint: str, output_mode: str, once: bool,
          sink: Callable[[DataFrame, int], None] | None = None, path: str | None = None,
          query_name: str | None = None) -> StreamingQuery:
    """Start ``df`` with its checkpoint, either to a ``foreachBatch`` sink or a Parquet folder.

    ``once`` processes what is available now (in as many batches as the source limits allow) and
    stops; otherwise the query keeps running until stopped.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(path)


def await_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
