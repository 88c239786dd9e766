"""Packing documents into training sequences of fixed length with as little padding as possible.

Texts longer than a sequence are cut; what is packed are pieces of 1 to ``capacity`` tokens.  Only
the number of pieces of each length matters for the plan, so it is made from a histogram of at most
``capacity`` rows: the longest piece left is completed by one, two or three others whose lengths
fill the gap exactly, found by looking up the complement, and by best fit where none do.  One step
places as many sequences of the same make-up as there are pieces for.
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

CAPACITY = 1024
END_ID = 2
RANK_BITS = 48


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of every whole text: (doc_id, piece, start, length, ids_crc32).

    A text's ids are followed by ``end_id``.  Longer ones are cut into pieces of ``capacity`` ids,
    of which the first may be shorter.  A NULL or empty text is one piece that holds the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_path)
        for batch in batches:
            keys, done = batch.column(0), 0
            for chunk in _chunks(_strings(batch.column(1)), ENCODED_CHARS):
                ids, ends = encoder.encode(chunk)
                data = memoryview(np.insert(ids, ends, end_id).astype("<u4")).cast("B")
                totals = np.diff(ends, prepend=0) + 1
                n = -(-totals // capacity)
                doc = np.repeat(np.arange(len(chunk)), n)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
                first = (totals - (n - 1) * capacity)[doc]
                start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
                length = np.where(piece == 0, first, capacity)
                at = (np.repeat(np.cumsum(totals) - totals, n) + start) * 4
                sums = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(done + doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
                done += len(chunk)

    source = texts(docs)
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def exact_fill(gap: int, left: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, with the longest possible first."""
    if left[gap]:
        return (gap,)
    for a in range(gap - 1, 0, -1):
        if not left[a]:
            continue
        b = gap - a
        if b <= a and left[b] > (a == b):
            return a, b
    there = left > 0
    for a in range(gap - 2, 0, -1):
        if not left[a]:
            continue
        rest = gap - a
        if a < -(-rest // 2):
            break
        b = np.arange(-(-rest // 2), min(a, rest - 1) + 1)
        for x in b[there[b] & there[rest - b]][::-1].tolist():
            combination = (a, x, rest - x)
            if all(left[v] >= combination.count(v) for v in combination):
                return combination
    return None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Make-ups of sequences and how often to use each, until every counted length is placed."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            lengths, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                more = exact_fill(gap, left)
                if more is None:
                    fitting = np.flatnonzero(left[:gap + 1])
                    if not len(fitting):
                        break
                    more = (int(fitting[-1]),)
                for length in more:
                    left[length] -= 1
                lengths += more
                gap -= sum(more)
            again = min(int(left[v]) // lengths.count(v) for v in set(lengths))
            for length in lengths:
                left[length] -= again
            plan.append((tuple(lengths), again + 1))
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Columns (key, sequence, offset): key is the length and the first rank that the slot takes."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            rows.append(((length << RANK_BITS) + rank, sequence, offset))
            taken[length] = rank + times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 3).T


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Pieces of one length are interchangeable, so each gets a rank within its length and the plan
    says where that rank goes.  Ranks are counted within salted parts of each length, so a length
    that holds most pieces is spread over all tasks.  ``pieces`` is read several times: pass a
    stored table.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [c for c in pieces.columns if c != "length"]
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*keys), F.lit(salts)).cast("int"))
    counts = stored(salted.groupBy("length", "_salt").agg(F.count("*").alias("_n")), "piece-counts")
    lengths = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("_n")).collect()}  # at most ``capacity`` rows
    slots = _slots(plan_sequences(lengths, capacity))

    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    order = Window.partitionBy("length", "_salt").orderBy(*keys)
    ranked = (salted.withColumn("_rank", F.row_number().over(order).cast("long")).join(bases, ["length", "_salt"])
              .select(*pieces.columns, (F.col("_rank") - 1 + F.col("_base")).alias("_rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequence, offset = slots
        for batch in batches:
            key = (batch.column("length").to_numpy() << RANK_BITS) + batch.column("_rank").to_numpy()
            slot = np.searchsorted(first, key, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[slot] + key - first[slot]), pa.array(offset[slot])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut all documents into pieces and pack them: where each piece lies, in which sequence."""
    return pack_pieces(stored(document_pieces(docs, tokenizer_path, capacity), "pieces"), capacity)


def run_packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return pack_documents(load(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
