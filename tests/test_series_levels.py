"""Fair ratings and lasting shifts of series."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np

from crowdtally.plans import series_levels as S
from crowdtally.sources.tables import RATINGS_SCHEMA


def ratings_df(spark, rows):
    """Made-up episodes from (series, season, rating)."""
    return spark.createDataFrame([(f"rt{i}", "1", str(r), name, "2001", None, "TV_SERIES", f"E (#{season}.{i})")
                                  for i, (name, season, r) in enumerate(rows)], RATINGS_SCHEMA)


def test_uncertain_means_are_drawn_in_and_closer_to_the_truth(spark):
    rng = np.random.default_rng(2)
    levels = {f"s{i}": rng.normal(7, 0.5) for i in range(200)}
    rows = [(s, 1, round(rng.normal(level, 1.5), 1)) for i, (s, level) in enumerate(levels.items()) for _ in range(1 + i % 12)]
    got = S.fair_series_ratings_of(ratings_df(spark, rows)).collect()
    overall = np.mean([r.avg_rating for r in got])
    assert all(min(r.avg_rating, overall) - 1e-9 <= r.fair_rating <= max(r.avg_rating, overall) + 1e-9 for r in got)

    def error(column):
        return np.mean([(r[column] - levels[r.series.split("#")[0]]) ** 2 for r in got])

    assert error("fair_rating") < 0.6 * error("avg_rating")


def test_fair_ratings_without_spread(spark):
    assert S.fair_series_ratings_of(ratings_df(spark, [("a", 1, 7.0), ("a", 1, 7.0)])).first().fair_rating == 7.0
    assert S.fair_series_ratings_of(ratings_df(spark, [])).count() == 0


def test_cuts_equal_those_of_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(300):
        seasons = [[rng.choice([5.0, 6.0, 8.0]) for _ in range(rng.randint(1, 3))] for _ in range(rng.randint(1, 7))]
        penalty = rng.choice([0.0, 0.5, 1.0, 3.0])
        options = []
        for inner in itertools.product([False, True], repeat=len(seasons) - 1):
            starts = [0, *(i for i, cut in enumerate(inner, 1) if cut)]
            runs = [sum(seasons[a:b], []) for a, b in zip(starts, [*starts[1:], None])]
            options.append((sum(float(np.var(r)) * len(r) + penalty for r in runs), starts))
        least = min(cost for cost, _ in options) + S.SAME_COST
        expected = min((s for cost, s in options if cost <= least), key=lambda s: (len(s), [-x for x in s[::-1]]))
        got = S.cheapest_runs(*(np.array([f(s) for s in seasons], float) for f in (len, sum, lambda s: sum(x * x for x in s))), penalty)
        assert got == expected


def test_a_lasting_drop_is_found(spark):
    rng = random.Random(1)
    rows = [("a", s, (8 if s < 4 else 6) + rng.choice([-0.2, 0, 0.2])) for s in (1, 2, 3, 4, 6) for _ in range(10)] + [("b", 1, 7.1), ("b", 2, 7.2)]
    got = [tuple(r) for r in S.series_rating_shifts_of(ratings_df(spark, rows)).orderBy("series", "run").collect()]
    assert [r[:5] for r in got] == [("a#2001", 1, 1, 3, 30), ("a#2001", 2, 4, 6, 20), ("b#2001", 1, 1, 2, 2)]
    assert got[0][6] is None and math.isclose(got[1][6], got[1][5] - got[0][5])
