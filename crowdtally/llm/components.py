"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtally.llm.tables import stored, workspace


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (two columns of ids); ``component_id`` is the smallest id.

    Each pass merges every node into the neighbour, or itself, that has the smallest hash under
    that pass's seed, and then looks at the merged graph.  Any graph shrinks by a constant factor on
    average, so the number of passes grows with the logarithm of its size, also for long chains and
    for stars.  Only minimums are grouped, which are reduced before they are shuffled.
    """
    with workspace(links.sparkSession):
        a, b = links.columns
        seen = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
        edges = stored(seen.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        nodes = stored(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("node")), "nodes")
        seed = 0
        while not edges.isEmpty():
            seed += 1
            both = edges.union(edges.select("b", "a")).toDF("node", "near")
            rank = F.xxhash64(F.lit(seed), "near"), F.xxhash64(F.lit(seed), "node")
            nearest = both.groupBy("node").agg(F.min(F.struct(rank[0].alias("h"), F.col("near"))).alias("m"))
            into = stored(nearest.select("node", F.when(F.col("m.h") < rank[1], F.col("m.near")).otherwise(F.col("node")).alias("into")), "merges")
            nodes = stored(nodes.join(into, "node", "left").select("id", F.coalesce("into", "node").alias("node")), "nodes")
            merged = edges.join(into.toDF("a", "to_a"), "a").join(into.toDF("b", "to_b"), "b").where("to_a <> to_b")
            edges = stored(merged.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        least = stored(nodes.groupBy("node").agg(F.min("id").alias("component_id")), "components")
        return stored(nodes.join(least, "node").select("id", "component_id"), "component-ids", result=True)
