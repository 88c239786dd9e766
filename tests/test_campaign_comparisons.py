"""Comparisons between campaigns that tables of real size seldom exercise."""

from __future__ import annotations

import numpy as np

from crowdtally.plans import campaign_comparisons as C
from crowdtally.sources.tables import PROJECT_COLUMNS, PROJECTS_SCHEMA


def test_unbeaten_points_equal_all_comparisons():
    rng = np.random.default_rng(8)
    for _ in range(200):
        points = rng.integers(0, 5, (rng.integers(0, 40), 3))
        beaten = [((points >= p).all(axis=1) & (points > p).any(axis=1)).any() for p in points]
        # Of equal points one is enough.
        expected = {tuple(p) for p, lost in zip(points.tolist(), beaten) if not lost}
        kept = [tuple(p) for p in points[C.unbeaten(points)].tolist()]
        assert set(kept) == expected and len(kept) == len(expected)


def test_many_unbeaten_campaigns_are_compared_in_blocks(spark):
    rng = np.random.default_rng(5)
    # Made-up campaigns of one category, most of which are hard to beat: a higher goal goes with less money.
    goals = rng.integers(0, 3000, 1500)
    rows = [dict(id=i, name="x", main_category="Games", state="successful", launched="2017-01-01", deadline=f"2017-01-{10 + i % 3}",
                 usd_goal_real=str(g), usd_pledged_real=str(4000 - g + int(rng.integers(0, 3)))) for i, g in enumerate(goals.tolist())]
    df = spark.createDataFrame([tuple(r.get(c) for c in PROJECT_COLUMNS) for r in rows], PROJECTS_SCHEMA)
    got = {r.id for r in C.unbeaten_campaigns_of(df, block_rows=100).collect()}
    points = np.array([[int(r["usd_goal_real"]), int(r["usd_pledged_real"]), -int(r["deadline"][-2:])] for r in rows])
    assert got == {i for i, p in enumerate(points) if not ((points >= p).all(axis=1) & (points > p).any(axis=1)).any()}
