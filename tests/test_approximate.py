"""Approximate and sampled queries, checked against exact answers computed in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from crowdtally.plans import projects as P
from crowdtally.plans import ratings as R
from crowdtally.plans import words as W
from crowdtally.sources.tables import load_projects, load_ratings, load_text_lines


def tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


def rank_ok(sorted_values: list[float], value: float, target: float, slack: float) -> bool:
    """``value`` sits at some 1-based position within ``slack`` of ``target``."""
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - target) <= slack for p in positions)


@pytest.fixture(scope="module")
def distinct_projects(spark, sf001):
    return load_projects(spark, sf001).distinct().collect()


def test_goal_percentiles_within_one_percent_rank(spark, sf001, distinct_projects):
    groups = defaultdict(list)
    for r in distinct_projects:
        if r.main_category is None or r.usd_goal_real is None:
            continue
        try:
            v = float(r.usd_goal_real.strip())
        except ValueError:
            continue
        if math.isfinite(v):
            groups[r.main_category].append(v)
    got = {r.main_category: r for r in P.run_approx_goal_percentiles_by_main_category(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n_projects == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            assert rank_ok(values, got[key][col], q * n, max(1.0, 0.01 * n)), (key, col)


def test_series_median_within_one_percent_rank(spark, sf001):
    episodes = R.series_episodes_of(load_ratings(spark, sf001)).collect()
    groups = defaultdict(list)
    for r in episodes:
        groups[r.series].append(r.rating)
    got = {r.series: r for r in R.run_approx_series_median_rating(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n_episodes == n
        assert rank_ok(values, got[key].median_rating, n / 2, math.ceil(0.01 * n) + 0.5), key


def test_distinct_words_within_five_percent(spark, sf001):
    lines = load_text_lines(spark, sf001).collect()
    per_kind, n_lines = defaultdict(set), Counter()
    for r in lines:
        parts = r.source.split("/")
        kind = parts[1] if len(parts) >= 3 else r.source
        n_lines[kind] += 1
        per_kind[kind].update(tokens(r.value))
    got = {r.source_kind: r for r in W.run_approx_distinct_words(spark, sf001).collect()}
    assert set(got) == set(n_lines)
    for kind, words in per_kind.items():
        assert got[kind].n_lines == n_lines[kind]
        assert abs(got[kind].approx_distinct - len(words)) <= 0.05 * len(words)


def test_heavy_hitters_bounds(spark, sf001):
    counts = Counter()
    for r in load_text_lines(spark, sf001).collect():
        counts.update(tokens(r.value))
    total = sum(counts.values())
    got = {r.word: r.n_est for r in W.run_approx_top_words(spark, sf001).collect()}
    must = {w for w, c in counts.items() if c >= 0.005 * total}
    assert must <= set(got)
    for word, est in got.items():
        assert counts[word] >= 0.004 * total
        assert abs(est - counts[word]) <= 0.001 * total


def test_heavy_hitters_keep_the_bound_of_a_smaller_slack(spark):
    from fixtures import text_lines_df
    lines = text_lines_df(spark, [" ".join(f"w{i}" for i in range(2500))] * 4).coalesce(1)
    got = {r.word: r.n_est for r in W.approx_top_words_of(lines, share=0.0004, slack=0.0001).collect()}
    assert got == {f"w{i}": 4 for i in range(2500)}


def test_heavy_hitters_with_tiny_summaries(spark):
    # Few counters force many summary cuts; the bound still holds.
    from crowdtally.functions.batch import misra_gries_summaries
    from fixtures import text_lines_df
    lines = ["the the the a b c", "the x y z", "the the q", "a a the"] * 50
    df = text_lines_df(spark, lines).repartition(3)
    toks = df.select(W.space_tokens("value").alias("words"))
    summary = toks.mapInArrow(misra_gries_summaries(3), "word string, n bigint").collect()
    n = sum(r.n for r in summary if r.word is None)
    est = Counter()
    for r in summary:
        if r.word is not None:
            est[r.word] += r.n
    exact = Counter(t for line in lines for t in tokens(line))
    assert n == sum(exact.values())
    for word, c in exact.items():
        assert c - n / 4 <= est[word] <= c


def test_stratified_sample_bounds_and_repeatability(spark, sf001, distinct_projects):
    sample = P.run_stratified_project_sample(spark, sf001).collect()
    again = P.run_stratified_project_sample(spark, sf001).collect()
    assert sorted(tuple(r) for r in sample) == sorted(tuple(r) for r in again)
    ids = [r.id for r in sample]
    assert len(ids) == len(set(ids))
    assert {tuple(r) for r in sample} <= {tuple(r) for r in distinct_projects}
    strata = Counter(r.main_category for r in distinct_projects)
    chosen = Counter(r.main_category for r in sample)
    for key, n in strata.items():
        assert abs(chosen[key] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, key


def test_sample_fractions_per_stratum(spark, sf001):
    projects = load_projects(spark, sf001)
    got = P.stratified_sample_of(projects, fraction=0.0, fractions={"Film": 0.5}).collect()
    assert got and {r.main_category for r in got} == {"Film"}
