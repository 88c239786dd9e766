"""What level of quality a series has: fair with few ratings, and when it changed for good."""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.operators.relational import exact_mean
from crowdtally.plans._output import emit_table
from crowdtally.plans.ratings import episode_rows, season_of, series_episodes_of
from crowdtally.session import checkpoint_root
from crowdtally.sources.tables import load_ratings

SAME_COST = 1e-9


def fair_series_ratings_of(ratings: DataFrame) -> DataFrame:
    """Mean episode rating per series, drawn towards the mean of all series the more, the less it can be trusted.

    How far depends on two spreads measured over all series: that of ratings within a series and
    that of true levels between series (empirical Bayes).
    """
    checkpoint_root(ratings.sparkSession)
    counts = episode_rows(ratings, with_episode=False).groupBy("series", "rating").agg(F.count("*").alias("n"))
    means = counts.groupBy("series").agg(F.sum("n").alias("n_episodes"), exact_mean("rating", "n").alias("avg_rating"),
                                         (F.sum(F.col("n") * F.col("rating") ** 2) - F.sum(F.col("n") * F.col("rating")) ** 2 / F.sum("n")).alias("squares"))
    means = means.checkpoint()
    level, between, within, free, chance = means.agg(
        exact_mean("avg_rating"), F.coalesce(F.try_divide(F.sum((F.col("avg_rating") - means.select(F.avg("avg_rating")).scalar()) ** 2), F.count("*") - 1), F.lit(0.0)),
        F.sum(F.greatest("squares", F.lit(0.0))), F.sum("n_episodes") - F.count("*"), F.avg(1 / F.col("n_episodes"))).first()
    if level is None:  # no episodes
        return means.select("series", "n_episodes", "avg_rating", F.col("avg_rating").alias("fair_rating"))
    v = within / free if free else 0.0
    t = max(between - v * chance, 0.0)
    trust = F.lit(1.0) if t == v == 0 else t / (t + v / F.col("n_episodes"))
    return means.select("series", "n_episodes", "avg_rating", (level + (F.col("avg_rating") - level) * trust).alias("fair_rating"))


def cheapest_runs(n: np.ndarray, centred: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """Where to cut successive seasons into runs: the first season of each run.

    Season i has ``n[i]`` ratings with the sum ``centred[i]`` and the sum of squares ``squares[i]``.
    Every run costs the squared differences from its mean, plus ``penalty``.  Of cuts that cost the
    same the one with fewest runs counts, then the one whose last run starts latest, and so on.
    """
    size = len(n)
    sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (n, centred, squares)]
    count, total, square = (s[None, :] - s[:, None] for s in sums)
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = np.where(count > 0, np.maximum(square - total**2 / count, 0.0) + penalty, np.inf)  # seasons i to j - 1
    best = [np.where(np.arange(size + 1) == 0, 0.0, np.inf)]
    while len(best) <= size and (len(best) < 3 or penalty == 0 or (len(best) - 1) * penalty <= min(b[size] for b in best)):
        best.append((best[-1][:, None] + cost).min(axis=0))  # with one more run
    allowed = min(b[size] for b in best) + SAME_COST
    runs = next(k for k, b in enumerate(best) if b[size] <= allowed)
    starts, end = [], size
    for k in range(runs - 1, -1, -1):
        end_cost = best[k] + cost[:, end]
        start = int(np.flatnonzero(end_cost <= allowed)[-1])
        allowed -= cost[start, end]
        starts.append(start)
        end = start
    return starts[::-1]


def series_rating_shifts_of(ratings: DataFrame) -> DataFrame:
    """Runs of seasons between which the level of a series' ratings changed lastingly.

    Ratings are summed up per season first, so what is searched for one series is as long as its
    list of seasons.  The spread of ratings within seasons, over all series, sets what a run costs.
    """
    checkpoint_root(ratings.sparkSession)
    rating = F.col("rating").cast("decimal(18,9)")
    rows = series_episodes_of(ratings).withColumn("season", season_of()).where("season is not null")
    seasons = rows.groupBy("series", "season").agg(F.count("*").alias("n"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares")).checkpoint()
    inside = F.greatest(F.col("squares").cast("double") - F.col("total").cast("double") ** 2 / F.col("n"), F.lit(0.0))
    spread, free = seasons.agg(F.sum(inside), F.sum("n") - F.count("*")).first()
    v = spread / free if free else 0.0

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for series, rows in zip(batch["series"], batch["seasons"]):
                number, n, total, squares = zip(*((r["season"], r["n"], r["total"], r["squares"]) for r in rows))
                mean = sum(total) / Decimal(sum(n))
                centred = [float(t - k * mean) for k, t in zip(n, total)]
                around = [float(q - 2 * mean * t + k * mean * mean) for k, t, q in zip(n, total, squares)]
                starts = cheapest_runs(np.array(n, float), np.array(centred), np.array(around), 2 * v * math.log(sum(n)))
                before = None
                for run, (a, b) in enumerate(zip(starts, [*starts[1:], len(n)]), 1):
                    level = float(sum(total[a:b])) / sum(n[a:b])
                    found.append((series, run, number[a], number[b - 1], sum(n[a:b]), level, None if before is None else level - before))
                    before = level
            yield pd.DataFrame(found, columns=["series", "run", "first_season", "last_season", "n_episodes", "avg_rating", "change"])

    lists = seasons.groupBy("series").agg(F.sort_array(F.collect_list(F.struct("season", "n", "total", "squares"))).alias("seasons"))
    return lists.mapInPandas(cut, "series string, run bigint, first_season bigint, last_season bigint, n_episodes bigint, avg_rating double, change double")


def run_fair_series_ratings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_table(fair_series_ratings_of(load_ratings(spark, data_dir)), out)


def run_series_rating_shifts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_table(series_rating_shifts_of(load_ratings(spark, data_dir)), out)
