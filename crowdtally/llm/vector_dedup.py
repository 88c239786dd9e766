"""Near-duplicate vectors by cosine similarity.

Each vector gets, in several tables, a key of sign bits: on which side of random hyperplanes it
lies.  Close vectors share a key in some table almost surely.  Vectors that share one are compared
exactly, block by block, and only counts and a spanning set of links leave a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.llm.components import connected_components
from crowdtally.llm.tables import load, stored, workspace

MIN_COSINE = 0.9
MISS_RATE = 0.002   # chance that a pair at exactly the threshold shares no key
BUCKET_ROWS = 64    # expected rows of a key when vectors are unrelated
BLOCK_ROWS = 1000   # rows of a key that one comparison holds on each side


def table_shape(n_vectors: int, min_cosine: float = MIN_COSINE, miss_rate: float = MISS_RATE) -> tuple[int, int]:
    """Bits per key and number of tables: longer keys for more vectors, more tables for longer keys."""
    bits = min(24, max(6, math.ceil(math.log2(max(n_vectors, 1) / BUCKET_ROWS))))
    shared = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss_rate) / math.log1p(-shared))


def _spanning(links: np.ndarray) -> list[tuple[int, int]]:
    """A few of the links (a symmetric matrix), by which the same rows hang together."""
    waiting, kept = links.any(axis=1), []
    while waiting.any():
        todo = [int(waiting.argmax())]
        waiting[todo] = False
        while todo:
            row = todo.pop()
            new = np.flatnonzero(links[row] & waiting).tolist()
            waiting[new] = False
            kept += [(row, x) for x in new]
            todo += new
    return kept


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors with a cosine of at least ``min_cosine``; ``component_id``
    is the smallest id reachable by links and ``kept`` marks that one.  Vectors that are NULL, zero,
    or hold a NULL or a non-finite number link with nothing, as do vectors of different lengths.
    Equal vectors are compared once and counted as often as they occur.
    """
    with workspace(vectors.sparkSession):
        numbers = F.col("embedding").cast("array<double>")
        usable = (F.size(numbers) > 0) & ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(numbers, lambda x: x != 0)
        rows = stored(vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
                      .withColumn("same", F.sha2(F.to_json(F.struct("embedding")).cast("binary"), 256)), "vectors")
        valid = rows.where("embedding is not null")
        unique = stored(valid.groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "unique-vectors")
        bits, tables = table_shape(unique.count(), min_cosine)

        vector = unique.schema["embedding"].dataType.simpleString()

        def sign_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                for size, group in rows.groupby(rows["embedding"].map(len)):
                    planes = np.random.default_rng(size).standard_normal((size, tables * bits))
                    signs = (np.stack(group["embedding"].to_numpy()).astype(np.float64) @ planes > 0).reshape(len(group), tables, bits)
                    keys = signs @ (1 << np.arange(bits))
                    yield pd.DataFrame({"id": group["id"], "copies": group["copies"], "embedding": group["embedding"], "keys": list(keys.astype(np.int32))})

        signed = stored(unique.select("id", "copies", "embedding").mapInPandas(sign_keys, f"id long, copies long, embedding {vector}, keys array<int>"), "signed-vectors")
        slots = signed.select("id", F.size("embedding").alias("size"), F.posexplode("keys").alias("tab", "key"))
        sizes = slots.groupBy("size", "tab", "key").agg(F.count("*").alias("n")).where("n > 1")
        sizes = stored(sizes.withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int")), "shared-keys")
        # A key held by many rows is cut into blocks, and every pair of its blocks is one comparison.
        block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
            F.least("block", other).alias("left"), F.greatest("block", other).alias("right")))
        placed = (slots.join(sizes, ["size", "tab", "key"]).withColumn("block", block)
                  .select("id", "size", "tab", "key", "block", F.inline(meetings)).join(signed, "id"))

        def compare(rows: pd.DataFrame) -> pd.DataFrame:
            table, left, right = (int(rows[c].iloc[0]) for c in ("tab", "left", "right"))
            rows = rows.sort_values("id")
            unit = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
            unit /= np.abs(unit).max(axis=1, keepdims=True)  # keeps squares finite
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            keys, ids, copies = np.stack(rows["keys"].to_numpy()), rows["id"].to_numpy(), rows["copies"].to_numpy()
            one, two = (np.flatnonzero(rows["block"].to_numpy() == b) for b in (left, right))
            links = np.zeros((len(ids), len(ids)), bool)
            links[np.ix_(one, two)] = unit[one] @ unit[two].T >= min_cosine
            links |= links.T
            np.fill_diagonal(links, False)
            for earlier in range(table):  # a pair counts in the first table where it shares a key
                if not links.any():
                    break
                links &= keys[:, None, earlier] != keys[None, :, earlier]
            n, pairs = links @ copies, _spanning(links)
            found = np.flatnonzero(n)
            return pd.DataFrame({"id": [*ids[found], *(ids[a] for a, _ in pairs)], "n": [*n[found], *[0] * len(pairs)],
                                 "other": pd.array([*[None] * len(found), *(int(ids[b]) for _, b in pairs)], "Int64")})

        found = stored(placed.groupBy("size", "tab", "key", "left", "right").applyInPandas(compare, "id long, n long, other long"), "vector-links")
        counts = found.groupBy("id").agg(F.sum("n").alias("n"))
        components = connected_components(found.where("other is not null").select("id", "other"))
        joined = unique.select("same", "id", "copies").join(counts, "id", "left").join(components, "id", "left")
        result = stored(joined.select(F.col("same").alias("_same"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                      F.coalesce("component_id", "id").alias("component_id")), "linked-vectors")
        linked = (rows.join(result, F.when(F.col("embedding").isNotNull(), F.col("same")) == F.col("_same"), "left")
                .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
                .withColumn("kept", F.col("vec_id") == F.col("component_id")))
        return stored(linked, "vector-groups", result=True)


def run_vector_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings: links, groups, and the one vector to keep of each."""
    return link_vectors(load(spark, data_dir, "embeddings"))
