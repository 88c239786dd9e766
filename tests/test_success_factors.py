"""Fitted odds ratios against known ones and against the conditions for a maximum."""

from __future__ import annotations

import numpy as np

from crowdtally.plans import success_factors as S
from crowdtally.sources.tables import PROJECT_COLUMNS, PROJECTS_SCHEMA


def campaigns(spark, rows):
    """Made-up campaigns from (category, country, goal, days, successful)."""
    made = [dict(id=i, main_category=c, country=k, usd_goal_real=str(g), launched="2016-01-01 10:00:00", state="successful" if ok else "failed",
                 deadline=str(np.datetime64("2016-01-01") + int(d))) for i, (c, k, g, d, ok) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in PROJECT_COLUMNS) for r in made], PROJECTS_SCHEMA)


def test_terms_are_at_the_maximum(spark):
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(4000):
        c, k, g, d = rng.choice(["Games", "Music"]), rng.choice(["US", "GB", "DE"]), int(10 ** rng.uniform(2, 5)), int(rng.integers(1, 93))
        rows.append((c, k, g, d, rng.random() < 1 / (1 + np.exp(-(3 + (c == "Games") - np.log10(g))))))
    got = {(r.factor, r.level): r.odds_ratio for r in S.success_factors_of(campaigns(spark, rows)).collect()}
    assert 2 < got["main_category", "Games"] / got["main_category", "Music"] < 3.7 and 0.3 < got["goal", None] < 0.45
    left = dict.fromkeys(got, 0.0)
    for c, k, g, d, ok in rows:
        x = {("intercept", None): 1, ("main_category", c): 1, ("country", k): 1, ("goal", None): np.log10(g), ("duration", None): d / 30}
        chance = 1 / (1 + np.exp(-sum(np.log(got[t]) * v for t, v in x.items())))
        for t, v in x.items():
            left[t] += (ok - chance) * v
    assert all(abs(s - (t[0] != "intercept") * np.log(got[t])) < 1e-6 for t, s in left.items())


def test_equal_outcomes_give_no_terms(spark):
    assert S.success_factors_of(campaigns(spark, [("Games", "US", 100, 30, True)] * 3)).count() == 0
