"""Reading the corpus tables and cutting lineage through shared storage."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.session import scratch_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, with a NULL text as the empty text."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


_workspaces: list[list[str]] = []


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stored`` writes inside, except results, when the block ends."""
    _workspaces.append([])
    try:
        yield
    finally:
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, _workspaces.pop()):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, purpose: str, result: bool = False) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The table survives lost executors, is computed once however often it is used, and has a known
    size, so that Spark broadcasts it in a join only when it is below the session's threshold.  It
    lives as long as the innermost ``workspace``; a ``result`` belongs to the one around that.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    owners = _workspaces[:-1] if result else _workspaces
    if owners:
        owners[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_sample(rows: DataFrame, key: str, wanted: int, n_rows: int) -> DataFrame:
    """The ``wanted`` of ``n_rows`` rows whose ``key`` has the smallest hashes.

    Hashes are spread evenly, so all but a few more rows than wanted are dropped before any are
    sorted: what Spark gathers does not grow with the table or its partitions.
    """
    if n_rows > wanted:
        share = (wanted + 10 * wanted**0.5 + 100) / n_rows
        rows = rows.where(F.xxhash64(key) <= min(2**63 - 1, int(share * 2**64) - 2**63))
    return rows.orderBy(F.xxhash64(key), key).limit(wanted)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with new texts; ``n_chars``, where there is such a column, follows."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def spans_of(spans: Column | str, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(spans, lambda s: s["kind"] == kind)


def spans_as_text(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
