"""Draws the documents that look most like a target collection, with chance in proportion.

A text is a bag of hashed words and word pairs.  Every bucket has a gain: how much more common it is
in the target than in the raw documents, as a logarithm.  A document's weight is the mean gain of
its features.  Adding Gumbel noise to the weights and taking the highest scores draws documents
without replacement, with odds that follow the weights.  The noise comes from a digest of the id, so
a draw can be repeated.  The cutoff score is found by counting, not by sorting all documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.llm.tables import load, stored, texts, workspace
from crowdtally.operators.relational import global_positions

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # in UTF-8, all bytes from 0x80 on belong to letters beyond ASCII
BUCKETS = 10_000
PERCENT_DRAWN = 25
MIN_WORDS = 20
SEED = 7
CUTS = 32  # counts taken in one pass over the scores


def hashed_features(text: str) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every word and every two successive words."""
    words = WORD.findall(text.encode().lower())
    single = [*map(crc32, words)]
    double = [crc32(b" " + word, before) for before, word in zip(single, words[1:])]
    return len(words), np.array(single + double, np.uint32) % BUCKETS


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all whole texts.  Each task adds up one table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(hashed_features(text.as_py())[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(F.coalesce("text", F.lit(""))).mapInArrow(count, "bucket long, n long")
    table = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most BUCKETS rows
        table[bucket] = n
    return table


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in the target and in the raw texts, in thousandths."""
    s, t = int(raw.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + BUCKETS) / ((a + 1.0) * (t + BUCKETS))))
                     for a, b in zip(raw.tolist(), target.tolist(), strict=True)], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every whole text; one without words weighs 0."""
    source = texts(docs)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                n_words, features = hashed_features(text.as_py())
                rows.append((n_words, len(features), int(gains[features].sum()) // max(len(features), 1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return source.mapInArrow(weigh, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, from a digest of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def smallest_enough(rows: DataFrame, column: str, wanted: int) -> int:
    """The smallest value v for which at least ``wanted`` rows have ``column`` <= v.

    Each pass counts the rows below evenly spaced cuts and keeps the stretch between two of them, so
    that even the whole range of a 64-bit integer takes 13 passes.  There must be that many rows.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        cuts = sorted({low + (high - low) * i // CUTS for i in range(CUTS)})
        counts = rows.agg(*(F.count_if(F.col(column) <= F.lit(cut)) for cut in cuts)).first()
        enough = [cut for cut, n in zip(cuts, counts, strict=True) if n >= wanted]
        short = [cut for cut, n in zip(cuts, counts, strict=True) if n < wanted]
        low, high = short[-1] + 1 if short else low, enough[0] if enough else high
    return low


def draw_highest(scored: DataFrame, wanted: int) -> DataFrame:
    """Add ``rank`` to stored rows (doc_id, score, eligible, ...): 1 for the highest score, NULL where not drawn.

    Equal scores are drawn by ascending ``doc_id``.  Two searches by counting find the last score and
    the last id among its ties; only rows up to there are sorted, in ranges.
    """
    nobody = scored.withColumn("rank", F.lit(None).cast("long"))
    if wanted <= 0:
        return nobody
    able = scored.where("eligible").select("doc_id", (-F.col("score")).alias("cost"))
    last = smallest_enough(able, "cost", wanted)
    tied = able.where(F.col("cost") == last)
    last_id = smallest_enough(tied, "doc_id", wanted - able.where(F.col("cost") < last).count())
    drawn = F.col("eligible") & ((-F.col("score") < last) | ((-F.col("score") == last) & (F.col("doc_id") <= last_id)))
    ranked = global_positions(scored.where(drawn), [F.desc("score"), F.asc("doc_id")], "rank")
    # Rows that repeat an id tie in full; of those at the end, only as many are drawn as there is room for.
    return ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).unionByName(nobody.where(~drawn))


def sample_like(docs: DataFrame, target: DataFrame, percent: int = PERCENT_DRAWN, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words: (doc_id, n_features, weight, score, rank).

    Every row of ``docs`` comes back, with a NULL ``rank`` where it was not drawn.  ``target`` needs
    only a ``text``.  NULL and empty texts have no features and weigh 0.  Rows without an id get no
    score and are never drawn; rows that repeat an id are drawn one by one.  Without any target text
    the weights only tell how rare a document's features are.
    """
    with workspace(docs.sparkSession):
        gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
        scored = weigh_documents(docs, gains).withColumn("score", F.col("weight") + noise(seed))
        eligible = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
        scored = stored(scored.select("doc_id", "n_features", "weight", "score", eligible.alias("eligible")), "scored-documents")
        wanted = percent * scored.where("eligible").count() // 100
        return stored(draw_highest(scored, wanted).drop("eligible"), "drawn-documents", result=True)


def run_importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, favouring those that read like the benchmark texts."""
    return sample_like(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
