"""Removes passages that occur more than once anywhere in the collection, byte by byte.

A byte goes if it lies in a string of ``length`` bytes that also starts somewhere else.  Comparing
all such strings of a corpus would sort as many entries as it has bytes.  Instead every string is
represented by its anchor, the stretch of ``ANCHOR_BYTES`` in it with the smallest hash: equal
strings have equal anchors, and neighbouring strings mostly share theirs.  Only strings whose anchor
occurs elsewhere can repeat.  Where all that lies around an anchor is the same too, its strings all
repeat; only around anchors with different surroundings are single strings compared.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.llm.byte_bpe import _chunks, _strings
from crowdtally.llm.hashing import mixed, slice_hashes, window_hashes
from crowdtally.llm.tables import load, stored, texts, workspace

LENGTH = 200
ANCHOR_BYTES = 64
STEPS = (16, 1)  # strings per run when runs with different surroundings are cut


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, from running minimums within blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


class Anchors:
    """Finds the anchors of all strings of ``length`` bytes in a batch of texts."""

    def __init__(self, length: int) -> None:
        self.length = length

    def __call__(self, batch: list[str]) -> tuple[np.ndarray, ...]:
        """For each run of strings with one anchor: text, ``RUN`` columns."""
        encoded = [t.encode() for t in batch]
        data = b"".join(encoded)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        n = np.maximum(sizes - self.length + 1, 0)
        if not n.any():
            return (np.empty(0, np.int64),) * 7
        keys = window_hashes(data, ANCHOR_BYTES)
        order = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)  # the leftmost of equal ones
        anchor = (sliding_minimum(order, self.length - ANCHOR_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        text = np.repeat(np.arange(len(batch)), n)
        start = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(np.cumsum(sizes) - sizes, n) + start
        anchor = anchor[at]
        first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (start == 0))
        count = np.diff(first, append=len(at))
        at, anchor = at[first], anchor[first]
        whole = slice_hashes(data, at, at + count - 1 + self.length)
        return text[first], start[first], start[first], count, anchor - at, keys[anchor].view(np.int64), whole.view(np.int64)


# A run of strings that start next to each other: the first start of the run it was cut from, its own, how many there are, where the
# anchor lies from there, a hash of what all of them hold, a hash of all that they cover.
RUN = "run long, start long, n long, anchor long, core long, whole long"
RUN_COLUMNS = ["run", "start", "n", "anchor", "core", "whole"]


def anchored_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs of strings by anchor, of every whole text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            done = 0
            for chunk in _chunks(_strings(batch.column(1))):
                text, *run = anchors(chunk)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(done + text)), *map(pa.array, run)], ["doc_id", *RUN_COLUMNS])
                done += len(chunk)

    return texts(docs).mapInArrow(find, f"doc_id long, {RUN}")


def shared_runs(runs: DataFrame) -> DataFrame:
    """Runs whose core occurs in others, with ``copies``: how many runs cover exactly the same.

    Both counts are reduced before they are shuffled, and the joins are with stored tables, so that
    Spark can split the rows of a core that very many texts share.
    """
    cores = stored(runs.groupBy("core").agg(F.count("*").alias("n_core")).where("n_core > 1").select("core"), "shared-cores")
    shared = stored(runs.join(cores, "core"), "shared-runs")
    copies = stored(shared.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first")), "run-copies")
    return stored(shared.join(copies, ["core", "whole"]), "counted-runs")


def undecided_runs(counted: DataFrame) -> DataFrame:
    """Runs to look at more closely: same core, different surroundings.  Of equal runs one is enough."""
    cores = stored(counted.where("open and copies = 1").select("core").distinct(), "undecided-cores")
    return (counted.where(F.struct("doc_id", "start") == F.col("first")).join(cores, "core")
            .select("doc_id", "run", "start", "n", "anchor", (F.col("open") & (F.col("copies") == 1)).alias("open")))


def covered_bytes(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Add ``data``, the bytes that a run covers."""
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "anchor", "open")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                start, n, anchor, is_open = ([r[c] for r in runs] for c in ("start", "n", "anchor", "open"))
                covered = [data[a:a + k - 1 + length] for a, k in zip(start, n)]
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in ([doc] * len(runs), start, start, n, anchor)),
                                                  pa.array(is_open, pa.bool_()), pa.array(covered, pa.binary())],
                                                 ["doc_id", "run", "start", "n", "anchor", "open", "data"])

    return texts(docs).join(stored(wanted, "wanted-runs"), "doc_id").mapInArrow(
        cut, "doc_id long, run long, start long, n long, anchor long, open boolean, data binary")


def split_runs(covered: DataFrame, width: int, length: int) -> DataFrame:
    """Cut runs (with the bytes they cover in ``data``) into runs of at most ``width`` strings.

    The cuts have fixed distances from the anchor, so equal strings fall into runs with equal cores.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n, anchor = (batch.column(c).to_numpy() for c in ("n", "anchor"))
            data = batch.column("data").to_pylist()
            sizes = np.fromiter(map(len, data), np.int64, len(data))
            begins = np.cumsum(sizes) - sizes
            row = np.repeat(np.arange(len(n)), n)
            string = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            group = (anchor[row] - string) // width  # by the place of the anchor in the string
            first = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (string == 0))
            row, start, group, count = row[first], string[first], group[first], np.diff(first, append=len(group))
            at = begins[row]
            core = at + anchor[row] - group * width
            joined = b"".join(data)
            cores = mixed(slice_hashes(joined, core, core + length - width + 1) + group.astype(np.uint64))
            wholes = slice_hashes(joined, at + start, at + start + count - 1 + length)
            same = [batch.column(c).take(pa.array(row)) for c in ("doc_id", "run", "open")]
            start_in_text = batch.column("start").to_numpy()[row] + start
            yield pa.RecordBatch.from_arrays(
                [*same, *map(pa.array, (start_in_text, count, anchor[row] - start, cores.view(np.int64), wholes.view(np.int64)))],
                ["doc_id", "run", "open", *RUN_COLUMNS[1:]])

    return covered.mapInArrow(cut, "doc_id long, run long, open boolean, start long, n long, anchor long, core long, whole long")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, end): byte ranges covered by strings of ``length`` bytes that start elsewhere too."""
    with workspace(docs.sparkSession):
        runs = stored(anchored_runs(docs, length).withColumn("open", F.lit(True)), "anchored-runs")
        covered, spans = None, []
        for width in (*STEPS, None):
            counted = shared_runs(runs)
            spans.append(counted.where("open and copies > 1").select("doc_id", "start", (F.col("start") + F.col("n") - 1 + length).alias("end")))
            if width is None:  # single strings: their core is all that they cover
                break
            rest = undecided_runs(counted)
            if covered is None:
                source = covered = stored(covered_bytes(docs, rest, length), "covered-bytes")
            else:
                whole = covered.select("doc_id", "run", "data")
                part = F.substring("data", (F.col("start") - F.col("run") + 1).cast("int"), (F.col("n") - 1 + length).cast("int"))
                source = rest.join(whole, ["doc_id", "run"]).withColumn("data", part)
            runs = stored(split_runs(source, width, length), "split-runs")
        return stored(functools.reduce(DataFrame.union, spans), "repeated-ranges", result=True)


def cut_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every whole text, ``kept`` as bytes.

    Every byte goes that lies in a string of ``length`` bytes of the input that also starts anywhere
    else in it, in the same text or another; no occurrence stays.  A NULL text counts as empty, and
    texts shorter than ``length`` never change.  Rows with one ``doc_id`` must be copies of each other.
    With ``whole_characters``, a character that loses some of its bytes goes altogether, so that what
    is kept is valid text.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, kept, done, n = text.encode(), [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                    if start > done or not n:
                        kept.append(data[done:start])
                        n += 1
                    done = max(done, end)
                kept.append(data[done:])
                if whole_characters and n:
                    kept = [part.decode("utf-8", "ignore").encode() for part in kept]
                kept = b"".join(kept)
                rows.append((len(data), len(data) - len(kept), n, kept))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts(docs).join(stored(spans, "repeated-spans"), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 200 bytes or more that repeat anywhere among all documents."""
    cut = cut_repeats(load(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
