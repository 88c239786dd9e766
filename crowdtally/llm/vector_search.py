"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Vectors are cut in two halves, and each half gets its own centroids; a vector lies in the cell of its
pair of nearest centroids.  A search visits cells by the summed distance of their two centroids,
taken from a heap, until the cells hold a certain share of all vectors, and compares exactly with
what lies there.  That share is measured: it is what a sample of searches needs to find nearly all of
their true neighbours.  Vectors with structure need a small share; pure noise needs a large one.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtally.llm.tables import hash_sample, load, stored, workspace

NEAREST = 5
FIT_ROWS = 20_000      # vectors that centroids and the visited share are fitted on, chosen by a hash
TRIAL_SEARCHES = 200
WANTED_RECALL = 0.98   # on the trial searches
MAX_CENTROIDS = 1024   # per half, so a million cells
BLOCK_ROWS = 4096      # vectors, and searches, that one comparison holds


def fit_centroids(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """k-means from ``k`` random points, so dense regions start with more centroids."""
    centroids = points[np.random.default_rng(3).choice(len(points), k, replace=False)].copy()
    for _ in range(rounds):
        nearest = half_distances(points, centroids).argmin(axis=1)
        n = np.bincount(nearest, minlength=k)
        order = np.argsort(nearest, kind="stable")
        filled = np.flatnonzero(n)
        centroids[filled] = np.add.reduceat(points[order], (np.cumsum(n) - n)[filled]) / n[filled, None]
    return centroids


def half_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, but for the part that only depends on the point."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def cells_by_distance(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by the sum of their distances, smallest first."""
    a, b = np.argsort(left, kind="stable").tolist(), np.argsort(right, kind="stable").tolist()
    x, y = left[a].tolist(), right[b].tolist()
    heap = [(x[0] + y[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield a[i], b[j]
        if j + 1 < len(b):
            heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):  # each pair enters the heap from one side only
            heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))


class MultiIndex:
    """Centroids of both halves, and the share of vectors that a search visits."""

    def __init__(self, sample: np.ndarray, n_vectors: int, nearest: int) -> None:
        self.cut = -(-sample.shape[1] // 2)
        k = 2 ** max(0, round(math.log2(max(n_vectors, 1)) / 2 - 0.5))
        k = min(k, MAX_CENTROIDS, len(sample))
        self.centroids = [fit_centroids(half, k) for half in self.halves(sample)]
        self.share = self._needed_share(sample, nearest)

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.cut], vectors[:, self.cut:]

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [half_distances(half, c) for half, c in zip(self.halves(vectors), self.centroids, strict=True)]

    def _needed_share(self, sample: np.ndarray, nearest: int) -> float:
        """Part of the sample to visit so that trial searches find the wanted share of true neighbours."""
        left, right = self.distances(sample)
        k = left.shape[1]
        cell = left.argmin(axis=1) * k + right.argmin(axis=1)
        sizes = np.bincount(cell, minlength=k * k)
        needed = []
        for i in range(0, len(sample), -(-len(sample) // TRIAL_SEARCHES)):
            cosines = sample @ sample[i]
            cosines[i] = -2
            order = np.fromiter((a * k + b for a, b in cells_by_distance(left[i], right[i])), np.int64, k * k)
            before = np.empty(k * k, np.int64)
            before[order] = np.cumsum(sizes[order]) - sizes[order]
            needed += before[cell[np.argsort(-cosines)[:nearest]]].tolist()
        return float(np.quantile(needed, WANTED_RECALL, method="higher") + 1) / len(sample)


def _unit(vectors: list[bytes] | pd.Series) -> np.ndarray:
    table = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    table = table / np.abs(table).max(axis=1, keepdims=True)  # keeps squares finite
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, same, vector): vectors as bytes of doubles, with a digest that equal ones share.

    Those that are NULL, empty, zero, or hold a NULL or non-finite number are left out.
    """
    numbers = F.col("embedding").cast("array<double>")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [(np.array(v.as_py(), np.float64) + 0.0).tobytes() for v in batch.column(1)]  # -0 becomes 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["vec_id", "vector"])

    good = (F.size(numbers) > 0) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    packed = vectors.where("vec_id is not null").select("vec_id", F.when(good, numbers).alias("embedding")).where("embedding is not null")
    return packed.mapInArrow(pack, "vec_id long, vector binary").withColumn("same", F.sha2("vector", 256))


def _blocks(sizes: DataFrame, name: str) -> DataFrame:
    """How many blocks of ``BLOCK_ROWS`` each group needs."""
    return sizes.groupBy("first").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))


def nearest_lists(unique: DataFrame, searched: DataFrame, index: MultiIndex, nearest: int) -> DataFrame:
    """(same, ids, score): for each searched vector the best vectors of every group of cells it visits."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                first, second = (d.argmin(axis=1) for d in index.distances(_unit(rows["vector"])))
                yield rows.assign(first=first, second=second)

    entries = stored(unique.select("same", "vector", "ids").mapInPandas(place, "same string, vector binary, ids array<long>, first int, second int"), "index-entries")
    k = len(index.centroids[0])
    sizes = np.zeros((k, k), np.int64)
    for row in entries.groupBy("first", "second").count().collect():  # at most MAX_CENTROIDS squared
        sizes[row[0], row[1]] = row[2]
    enough = index.share * sizes.sum()

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            same, vector, first, cells = [], [], [], []
            for key, data, left, right in zip(rows["same"], rows["vector"], *index.distances(_unit(rows["vector"])), strict=True):
                visited, seen = np.zeros((k, k), bool), 0
                for i, j in cells_by_distance(left, right):
                    visited[i, j] = True
                    seen += sizes[i, j]
                    if seen >= enough and seen > nearest:
                        break
                for i in np.flatnonzero((visited & (sizes > 0)).any(axis=1)).tolist():
                    same.append(key)
                    vector.append(data)
                    first.append(i)
                    cells.append(np.packbits(visited[i]).tobytes())
            yield pd.DataFrame({"same": same, "vector": vector, "first": first, "cells": cells})

    visits = stored(searched.select("same", "vector").mapInPandas(visit, "same string, vector binary, first int, cells binary"), "index-visits")
    # A group of cells that holds many vectors, or that many searches visit, is compared block by block.
    blocks = stored(_blocks(entries, "entry_blocks").join(_blocks(visits, "visit_blocks"), "first"), "index-blocks")
    keys = ["first", "entry_block", "visit_block"]

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block: Column = F.pmod(F.xxhash64("same"), F.col(f"{own}_blocks")).cast("int")
        return rows.join(blocks, "first").withColumn(f"{own}_block", block).withColumn(
            f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))).drop("entry_blocks", "visit_blocks")

    def compare(visits: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        if not len(visits) or not len(entries):
            return pd.DataFrame({"same": [], "ids": [], "score": []})
        a, b = _unit(visits["vector"]), _unit(entries["vector"])
        cells = np.unpackbits(np.frombuffer(b"".join(visits["cells"]), np.uint8).reshape(len(a), -1), axis=1).astype(bool)
        cosines = np.where(cells[:, entries["second"].to_numpy()], a @ b.T, -np.inf)
        n = min(nearest + 1, len(b))  # the searched vector itself may be among them
        top = np.argpartition(-cosines, n - 1, axis=1)[:, :n]
        least = np.take_along_axis(cosines, top, axis=1).min(axis=1, keepdims=True)
        row, column = np.nonzero((cosines >= least - 1e-12) & (cosines > -np.inf))  # with ties
        scores = np.einsum("ij,ij->i", a[row], b[column])
        return pd.DataFrame({"same": visits["same"].to_numpy()[row], "ids": entries["ids"].to_numpy()[column], "score": np.clip(scores, -1, 1)})

    return dealt(visits, "visit", "entry").groupBy(*keys).cogroup(dealt(entries, "entry", "visit").groupBy(*keys)).applyInPandas(
        compare, "same string, ids array<long>, score double")


def search_vectors(vectors: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` other vectors of each query row: (query_id, rank, vec_id, score).

    ``vectors`` has ``vec_id`` and ``embedding``, and ``is_query`` is a condition on ``vec_id``.
    ``score`` is the cosine; ties go to the smaller id.  Neighbours are compared exactly, but a few
    may be missed.  Vectors that are NULL, zero, or hold a NULL or non-finite number take no part,
    nor do those whose length is not the most common one.  Equal vectors are compared once.  Rows
    that repeat an id are taken as copies of each other.
    """
    spark = vectors.sparkSession
    with workspace(spark):
        rows = stored(usable_vectors(vectors).distinct(), "usable-vectors")
        sizes = rows.groupBy(F.length("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
        if not sizes:
            return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
        rows = rows.where(F.length("vector") == sizes[0]["size"])
        # No list can hold more of the copies of one vector than its length and the query itself.
        by_id = Window.partitionBy("same").orderBy("vec_id")
        first = rows.withColumn("at", F.row_number().over(by_id)).where(F.col("at") <= nearest + 1)
        unique = stored(first.groupBy("same").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"), F.any_value("vector").alias("vector")), "unique-vectors")
        queries = stored(rows.where(is_query).select("vec_id", "same"), "queries")
        searched = unique.join(stored(queries.select("same").distinct(), "searched"), "same", "left_semi")

        n = unique.count()
        sample = _unit([r["vector"] for r in hash_sample(unique, "same", FIT_ROWS, n).select("vector").collect()])
        found = nearest_lists(unique, searched, MultiIndex(sample, n, nearest), nearest)
        ranked = Window.partitionBy("same").orderBy(F.desc("score"), "vec_id")
        lists = found.select("same", "score", F.explode("ids").alias("vec_id")).withColumn("at", F.row_number().over(ranked)).where(F.col("at") <= nearest + 1)
        lists = stored(lists, "nearest-lists")
        own = queries.select(F.col("vec_id").alias("query_id"), "same").join(lists, "same").where("query_id <> vec_id")
        answer = own.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("at"))).where(F.col("rank") <= nearest)
        return stored(answer.select("query_id", "rank", "vec_id", "score"), "nearest-vectors", result=True)


def run_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all of them."""
    return search_vectors(load(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
