"""Campaigns held against others: finished ones with similar goals, and those that none beats.

A category can hold a large share of all campaigns.  Neighbours by goal come from one global sort,
and the unbeaten campaigns from filtering small groups first, so no category lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.functions.parsing import landed_date, whole_units
from crowdtally.operators.relational import distinct_by_key, running_count, top_k_per_group
from crowdtally.plans._output import emit_table
from crowdtally.session import checkpoint_root
from crowdtally.sources.tables import load_projects

PEERS = 20
BLOCK_ROWS = 4000


def comparable_campaigns_of(projects: DataFrame, k: int = PEERS) -> DataFrame:
    """For each live campaign, how the ``k`` finished ones of its category with the closest goals turned out.

    Goals are often round, so many campaigns share one.  Of each goal only the ``k`` smallest ids
    can be peers.  Goals are numbered in one global order; the peers of a live campaign lie within
    ``k`` goals on either side of its own.
    """
    rows = distinct_by_key(projects.where("category is not null and state in ('live', 'successful', 'failed')"),
                           "id", "category", "state", whole_units("usd_goal_real").alias("goal_usd"))
    checkpoint_root(projects.sparkSession)
    rows = rows.checkpoint()
    live, ended = rows.where("state = 'live'"), rows.where("state <> 'live'")
    nearest = top_k_per_group(ended, ["category", "goal_usd"], k, [F.asc("id")])
    goals = nearest.groupBy("category", "goal_usd").agg(F.collect_list(F.struct("id", "state")).alias("peers"))
    wanted = live.select("category", "goal_usd").distinct()
    both = goals.unionByName(wanted, allowMissingColumns=True)
    # A goal with peers comes before a live campaign's equal goal, which so gets its number.
    order = [F.asc("category"), F.asc("goal_usd"), F.asc_nulls_last("peers")]
    numbered = running_count(both, order, F.col("peers").isNotNull(), "place").checkpoint()

    places = F.explode(F.sequence(F.col("place") - k + 1, F.col("place") + k))
    around = numbered.where("peers is null").select("category", "goal_usd", places.alias("place"))
    there = numbered.where("peers is not null").select("place", F.col("category").alias("c"), F.col("goal_usd").alias("peer_goal"), "peers")
    candidates = around.join(there, "place").where("category = c").select("category", "goal_usd", "peer_goal", F.inline("peers"))
    chosen = top_k_per_group(candidates, ["category", "goal_usd"], k, [F.abs(F.col("peer_goal") - F.col("goal_usd")), F.asc("id")])
    outcomes = chosen.groupBy("category", "goal_usd").agg(
        F.count("*").alias("n_peers"), F.count_if(F.col("state") == "successful").alias("n_successful"),
        F.min("peer_goal").alias("min_peer_goal_usd"), F.max("peer_goal").alias("max_peer_goal_usd"))
    none = F.lit(0).cast("bigint")
    return live.join(outcomes, ["category", "goal_usd"], "left").select(
        "id", "category", "goal_usd", F.coalesce("n_peers", none).alias("n_peers"), F.coalesce("n_successful", none).alias("n_successful"),
        F.try_divide("n_successful", "n_peers").alias("success_rate"), "min_peer_goal_usd", "max_peer_goal_usd")


def unbeaten(points: np.ndarray) -> np.ndarray:
    """Which rows no other row beats: at least as large in every column, and larger in one.

    The rows are taken from the largest on.  The first one left is never beaten by a later one,
    and whatever it beats drops out at once, so there are as many steps as unbeaten points.
    """
    order = np.lexsort(points.T[::-1])[::-1]
    left, kept = order, []
    while len(left):
        first = points[left[0]]
        kept.append(left[0])
        left = left[1:][(points[left[1:]] > first).any(axis=1)]
    return np.sort(np.array(kept, np.int64))


def unbeaten_campaigns_of(projects: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Successful campaigns that no other of their main category beats on goal, money raised and length together.

    Equal combinations are compared once.  Every batch of rows drops what it beats itself; what is
    left is small, and its blocks are then compared with each other.
    """
    checkpoint_root(projects.sparkSession)
    days = F.datediff(landed_date("deadline"), landed_date("launched")).cast("bigint")
    rows = distinct_by_key(projects.where("state = 'successful' and main_category is not null"), "id", "name", "main_category",
                           whole_units("usd_goal_real").alias("goal_usd"), whole_units("usd_pledged_real").alias("pledged_usd"), days.alias("days")).where("days >= 0").checkpoint()
    key = ["main_category", "goal_usd", "pledged_usd", "days"]
    kind = "main_category string, goal_usd bigint, pledged_usd bigint, days bigint"

    def points(rows: pd.DataFrame) -> np.ndarray:
        return np.column_stack([rows["goal_usd"], rows["pledged_usd"], -rows["days"]])

    def filter_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, group in batch.groupby("main_category"):
                yield group.iloc[unbeaten(points(group))]

    strong = rows.select(*key).distinct().mapInPandas(filter_batch, kind).checkpoint()
    blocks = strong.groupBy("main_category").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64(*key), F.col("blocks")).cast("int")
    # Each block meets every block of its category, itself included.
    dealt = strong.join(blocks, "main_category").withColumn("block", block)
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asked = dealt.select(*key, "block", others.alias("rival"))
    rivals = dealt.select(*key, "block", others.alias("other")).toDF(*key, "rival", "block")

    def beaten(asked: pd.DataFrame, rivals: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rivals):
            return asked[key].iloc[:0]
        best = points(rivals)
        best = best[unbeaten(best)]
        lost = [(best >= p).all(axis=1) & (best > p).any(axis=1) for p in points(asked)]
        return asked[key][[x.any() for x in lost]]

    lost = asked.groupBy("main_category", "block", "rival").cogroup(rivals.groupBy("main_category", "block", "rival")).applyInPandas(beaten, kind)
    return rows.join(strong.join(lost, key, "left_anti"), key).select("id", "name", *key)


def run_comparable_campaigns(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_table(comparable_campaigns_of(load_projects(spark, data_dir)), out)


def run_unbeaten_campaigns(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_table(unbeaten_campaigns_of(load_projects(spark, data_dir)), out)
