"""Token-id files in ORC: every text as token ids, in ascending document order, and a reader for them.

ORC stores the ids with integer run-length encoding in stripes that tasks read in parallel.  Row
indexes and Bloom filters on ``doc_id`` let a reader that looks for some documents skip the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtally.llm.byte_bpe import ENCODED_CHARS, _chunks, _strings, library_encoder
from crowdtally.llm.tables import load, stored, texts, tokenizer_file
from crowdtally.session import scratch_path

END_ID = 2


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write the token ids of every whole text, followed by ``end_id``, to ORC files in ``path``.

    Files hold (doc_id, part, start_in_part, n_tokens, token_ids); parts are ranges of ``doc_id`` in
    ascending order and so are the rows in each.  A NULL or empty text is just the end id.  Rows
    with a NULL id come first, and rows that repeat an id stand side by side.  An existing ``path``
    is an error.
    """
    source = texts(docs)
    kind = source.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = library_encoder(tokenizer_path), 0
        for batch in batches:
            keys, done = batch.column(0), 0
            for chunk in _chunks(_strings(batch.column(1)), ENCODED_CHARS):
                ids, ends = encoder.encode(chunk)
                ids = np.insert(ids, ends, end_id)
                bounds = np.concatenate([[0], ends + np.arange(1, len(chunk) + 1)])
                yield pa.RecordBatch.from_arrays([
                    keys.slice(done, len(chunk)), pa.array(written + bounds[:-1], pa.int64()), pa.array(np.diff(bounds), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                ], ["doc_id", "start_in_part", "n_tokens", "token_ids"])
                done += len(chunk)
                written += int(bounds[-1])

    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, f"doc_id {kind}, start_in_part long, n_tokens long, token_ids array<int>")
    (encoded.withColumn("part", F.spark_partition_id()).write
     .option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id")
     .option("orc.compress", "ZSTD").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files with ``start``: the number of ids of all documents before.

    A filter on ``doc_id`` reaches the ORC reader, which skips stripes by their statistics and
    Bloom filters.
    """
    rows = spark.read.orc(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "token-parts")
    return rows.join(offsets, "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "token_ids")


def with_checksums(rows: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): the ids' checksum as little-endian unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("token_ids")
            data = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            ends = ids.offsets.to_pylist()
            sums = pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), sums],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(check, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, data_dir: str, out: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and report where each document lies."""
    path = out or scratch_path(spark, "token-files")
    write_token_files(load(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return with_checksums(read_token_files(spark, path))
