"""Documents that share most of their word shingles, found exactly by a pigeonhole argument.

Two sets that are similar enough differ in few elements.  If the universe is hashed into more
segments than that, some segment is the same in both, so sets are joined on the contents of their
segments.  The number of segments depends on the size band; very small sets are indexed by
themselves and by what is left of them without one element.  A set has more filled segments than
the argument needs, and may ignore its most frequent ones: passages that many texts share then
bring no candidates.  Candidates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtally.llm.byte_bpe import _chunks, _strings
from crowdtally.llm.components import connected_components
from crowdtally.llm.hashing import mixed, slice_hashes
from crowdtally.llm.tables import load, stored, texts, workspace

SHINGLE_WORDS = 5
MIN_PERCENT = 80       # of the union that two similar sets share
SMALLEST_BAND = 8      # sets up to this size differ in one element at most
BAND_GROWTH = 1.5
SEGMENTS_PER_ELEMENT = 0.27  # more than the 2/9 by which two sets of the largest size may differ


class Shingler:
    """Distinct word shingles of texts as sorted 64-bit hashes."""

    def __init__(self) -> None:
        self.blank = np.zeros(256, bool)
        self.blank[[0x20, *range(0x09, 0x0E)]] = True

    def __call__(self, batch: Iterable[str]) -> Iterator[np.ndarray]:
        for chunk in _chunks(batch):
            yield from self._shingles(chunk)

    def _shingles(self, batch: list[str]) -> Iterator[np.ndarray]:
        encoded = [t.encode() for t in batch]
        data = b"\n" + b"\n".join(encoded).lower() + b"\n"
        edges = np.flatnonzero(np.diff(self.blank[np.frombuffer(data, np.uint8)].view(np.int8))) + 1
        starts, ends = edges[::2], edges[1::2]
        words = slice_hashes(data, starts, ends)
        windows = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
        for i in range(SHINGLE_WORDS):
            windows = mixed(windows) + words[i:len(words) - SHINGLE_WORDS + 1 + i] if len(windows) else windows
        bounds = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in encoded)])).tolist()
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(mixed(windows[a:b - SHINGLE_WORDS + 1]))
            elif b > a:  # the whole sequence is one shingle
                h = np.zeros(1, np.uint64)
                for word in words[a:b]:
                    h = mixed(h) + word
                yield mixed(h + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)


def bands(size: int) -> Iterator[tuple[int, int]]:
    """(number, largest size) of the band of ``size`` and of those of larger sets that may be similar."""
    top, number = SMALLEST_BAND, 0
    while top < size:
        top, number = int(top * BAND_GROWTH), number + 1
    yield number, top
    while top * MIN_PERCENT < size * 100:
        top, number = int(top * BAND_GROWTH), number + 1
        yield number, top


def segment_keys(elements: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Keys of a set in each of its bands, with how many of them the set may ignore.

    Hashing may leave so many segments empty that the filled ones do not outnumber the possible
    differences.  The set then also gets keys from the next way to cut the universe; two similar
    sets share a key in the first one that suits either of them.
    """
    size = len(elements)
    for band, top in bands(size):
        tag = np.uint64(band << 40)
        if band == 0:
            whole = elements.sum(dtype=np.uint64)
            yield mixed(np.append(whole - elements, whole) + tag), 0
            continue
        differences = (size + min(top, size * 100 // MIN_PERCENT)) // 9
        segments, spare, cut = int(top * SEGMENTS_PER_ELEMENT) + 4, -1, 0
        while spare < 0:
            of = (mixed(elements + np.uint64(cut)) >> np.uint64(32)) % np.uint64(segments)
            order = np.argsort(of, kind="stable")
            first = np.flatnonzero(np.diff(of[order], prepend=np.uint64(segments)))
            contents = np.add.reduceat(elements[order], first)
            spare = len(first) - differences - 1
            yield mixed(contents + mixed(of[order][first] + tag + np.uint64(cut << 32))), max(spare, 0)
            cut += 1


def document_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key) of every whole text; a text without words has a NULL key."""
    source = texts(docs)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = [(len(s), xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None) for s in shingler(_strings(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in sets], pa.int64()), pa.array([k for _, k in sets], pa.binary())],
                                             ["doc_id", "n_shingles", "set_key"])

    return source.mapInArrow(digest, "doc_id long, n_shingles long, set_key binary")


def _keys(docs: DataFrame) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            ids, done = batch.column(0).to_pylist(), 0
            for chunk in _chunks(_strings(batch.column(1))):
                rows = [(i, k, spare) for i, s in zip(ids[done:], shingler(chunk)) if len(s) for k, spare in segment_keys(s)]
                done += len(chunk)
                if rows:
                    n = [len(k) for _, k, _ in rows]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([k for _, k, _ in rows]).view(np.int64)), pa.array(np.repeat([i for i, _, _ in rows], n)),
                         pa.array(np.repeat([s for _, _, s in rows], n).astype(np.int32))], ["key", "doc", "spare"])

    return docs.mapInArrow(index, "key long, doc long, spare int")


def _sets(docs: DataFrame) -> DataFrame:
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            done = 0
            for chunk in _chunks(_strings(batch.column(1))):
                sets = [s.view(np.int64) for s in shingler(chunk)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(chunk)), pa.array(sets, pa.list_(pa.int64()))], ["doc", "elements"])
                done += len(chunk)

    return docs.mapInArrow(shingles, "doc long, elements array<long>")


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose ``sets`` (doc, elements) overlap enough, compared exactly."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= MIN_PERCENT * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def close_pairs(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b) of different ``labels`` (doc, component) that may be similar, for few false ones.

    This is the finest cut: every element is a segment.  Elements are ordered from rare to frequent,
    and two similar sets share one early in both.  Whatever a set has before the first shared element
    is missing in the other, so a set with too many elements of its own drops out.
    """
    elements = stored(sets.join(labels, "doc").select("doc", "component", F.size("elements").alias("size"), F.explode("elements").alias("element")), "elements")
    frequent = stored(elements.groupBy("element").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("n > 1"), "frequent-elements")
    of_doc = Window.partitionBy("doc")
    alone = F.col("size") - F.count("*").over(of_doc)  # elements that no other set has come first
    at = alone + F.row_number().over(of_doc.orderBy("n", "element"))
    early = (elements.join(frequent, "element").withColumn("at", at).where((F.col("at") - 1) * 100 <= F.col("size") * (100 - MIN_PERCENT))
             .where("low <> high").select("element", "doc", "component", "size", (F.col("size") - F.col("at") + 1).alias("rest")))
    early = stored(early, "early-elements")
    left, right = early.alias("l"), early.alias("r")
    possible = F.least("l.rest", "r.rest") * (100 + MIN_PERCENT) >= MIN_PERCENT * (F.col("l.size") + F.col("r.size"))
    return (left.join(right, (F.col("l.element") == F.col("r.element")) & (F.col("l.doc") < F.col("r.doc")) & (F.col("l.component") != F.col("r.component")) & possible)
            .select(F.col("l.doc").alias("a"), F.col("r.doc").alias("b")).distinct())


def group_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents are linked when their sets of five-word shingles share at least 80 percent of
    their union; ``component_id`` is the smallest id reachable by links.  Texts without words, and
    NULL ones, are linked with nothing.  Equal sets are compared once.
    """
    with workspace(docs.sparkSession):
        sized = stored(document_sets(docs), "shingle-counts")
        groups = stored(sized.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "equal-sets")
        copies = stored(sized.join(groups.where("n > 1"), "set_key").where("doc_id <> first").select("doc_id", "first").distinct(), "copies")
        sources = texts(docs).join(copies, "doc_id", "left_anti")

        # A window needs one shuffle of the keys; grouping and joining them back takes a second copy of this largest table.
        same_key = Window.partitionBy("key")
        keys = _keys(sources).select("*", F.count("*").over(same_key).alias("n"), F.min("doc").over(same_key).alias("centre"))
        keys = stored(keys.where("n > 1"), "shared-keys")
        by_frequency = Window.partitionBy("doc").orderBy(F.desc("n"), "key")
        needed = stored(keys.withColumn("needed", F.row_number().over(by_frequency) > F.col("spare")).drop("spare", "n"), "needed-keys")
        candidates = stored(needed.join(needed.where("needed").select("key").distinct(), "key"), "candidates")
        sets = stored(_sets(sources.join(stored(candidates.select(F.col("doc").alias("doc_id")).distinct(), "candidate-ids"), "doc_id", "left_semi")), "shingle-sets")
        # First compare all texts of a key with one of them: that joins groups of copies in one step.
        starred = stored(candidates.where("doc <> centre").select(F.col("centre").alias("a"), F.col("doc").alias("b")).distinct(), "star-pairs")
        links = stored(similar_pairs(starred, sets), "star-links")
        # Then look closer at texts that share a key but do not hang together yet.
        labels = candidates.join(stored(connected_components(links), "star-groups").toDF("doc", "component"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
        apart = labels.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
        still_open = stored(labels.join(stored(apart, "open-keys"), "key").select("doc", "component").distinct(), "open-documents")
        more = stored(close_pairs(sets, still_open).join(starred, ["a", "b"], "left_anti"), "close-pairs")
        links = links.union(similar_pairs(more, sets))
        components = stored(connected_components(links), "text-groups").toDF("first", "component_id")
        of = sized.join(copies, "doc_id", "left").withColumn("first", F.coalesce("first", "doc_id"))
        grouped = of.join(components, "first", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "first").alias("component_id"))
        return stored(grouped, "near-duplicate-groups", result=True)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that are near-duplicates of each other."""
    return group_documents(load(spark, data_dir, "documents"))
