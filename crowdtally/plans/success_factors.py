"""How much each property of a campaign changes the odds of success when the others stay equal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.functions.parsing import finite_double, is_successful, landed_date
from crowdtally.operators.relational import distinct_by_key
from crowdtally.plans._output import emit_table
from crowdtally.session import checkpoint_root
from crowdtally.sources.tables import load_projects

SCHEMA = "factor string, level string, odds_ratio double"
MAX_STEPS = 100
SETTLED = 1e-10


def _sums(rows: DataFrame, terms: np.ndarray, n_categories: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of all rows with its slopes and curvature, added up where the rows lie."""
    size = len(terms)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        likelihood, slopes, curvature = 0.0, np.zeros(size), np.zeros(size * size)
        for batch in batches:
            # Five terms of each row are not zero: intercept, category, country, goal and duration.
            at = np.column_stack([np.zeros(len(batch), int), 1 + batch["category"], 1 + n_categories + batch["country"],
                                  np.full(len(batch), size - 2), np.full(len(batch), size - 1)])
            x = np.column_stack([np.ones((len(batch), 3)), batch["goal"], batch["duration"]])
            n, ok = batch["n"].to_numpy(float), batch["ok"].to_numpy(float)
            odds = (terms[at] * x).sum(axis=1)
            chance = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
            likelihood += float((ok * odds - n * np.logaddexp(0, odds)).sum())
            slopes += np.bincount(at.ravel(), ((ok - n * chance)[:, None] * x).ravel(), size)
            products = (n * chance * (1 - chance))[:, None, None] * x[:, :, None] * x[:, None, :]
            curvature += np.bincount((at[:, :, None] * size + at[:, None, :]).ravel(), products.ravel(), size * size)
        values = np.concatenate([[likelihood], slopes, curvature])
        used = np.flatnonzero(values)
        yield pd.DataFrame({"at": used, "value": values[used]})

    total = np.zeros(1 + size + size * size)
    for at, value in rows.mapInPandas(add_up, "at bigint, value double").groupBy("at").agg(F.sum("value")).collect():  # one row for each pair of terms
        total[at] = value
    return total[0], total[1:size + 1], total[size + 1:].reshape(size, size)


def success_factors_of(projects: DataFrame) -> DataFrame:
    """Odds ratios of main category, country, goal (per factor ten) and length (per 30 days).

    A logistic regression over finished campaigns.  All terms but the intercept are held back by half
    the sum of their squares, so rare categories stay near 1.  Campaigns with equal properties are
    counted once, and every Newton step is one pass over those counts.
    """
    spark = projects.sparkSession
    checkpoint_root(spark)
    kept = projects.where("state in ('successful', 'failed') and main_category is not null and country is not null")
    rows = distinct_by_key(kept, "id", "main_category", "country", is_successful().alias("ok"), F.log10(finite_double("usd_goal_real")).alias("goal"),
                           F.datediff(landed_date("deadline"), landed_date("launched")).alias("days")).where("goal is not null and days between 1 and 92")
    counts = rows.groupBy("main_category", "country", "goal", "days").agg(F.count("*").alias("n"), F.count_if("ok").alias("ok")).checkpoint()
    n, ok = counts.agg(F.sum("n"), F.sum("ok")).first()
    if not ok or ok == n:
        return spark.createDataFrame([], SCHEMA)
    levels = {c: sorted(r[0] for r in counts.select(c).distinct().collect()) for c in ("main_category", "country")}  # short lists by nature

    def number(column: str) -> F.Column:
        return (F.array_position(F.array(*map(F.lit, levels[column])), F.col(column)) - 1).cast("int")

    numbered = counts.select(number("main_category").alias("category"), number("country").alias("country"), "goal",
                             (F.col("days") / 30).alias("duration"), "n", "ok").checkpoint()
    names = [("intercept", None), *(("main_category", c) for c in levels["main_category"]), *(("country", c) for c in levels["country"]), ("goal", None), ("duration", None)]
    held = np.ones(len(names))
    held[0] = 0
    terms, step, before = np.zeros(len(names)), np.zeros(len(names)), -np.inf
    for _ in range(MAX_STEPS):
        likelihood, slopes, curvature = _sums(numbered, terms, len(levels["main_category"]))
        value = likelihood - (held * terms**2).sum() / 2
        if value < before - 1e-9 * abs(before):  # too far: go back half the way
            step = step / 2
            terms = terms - step
            continue
        before = value
        step = np.linalg.solve(curvature + np.diag(held), slopes - held * terms)
        terms = terms + step
        if np.abs(step).max() < SETTLED:
            break
    return spark.createDataFrame([(f, level, float(np.exp(t))) for (f, level), t in zip(names, terms)], SCHEMA)


def run_success_factors(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_table(success_factors_of(load_projects(spark, data_dir)), out)
