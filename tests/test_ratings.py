"""Series jobs on hand-made rating rows with known answers."""

from __future__ import annotations

import pytest

from crowdtally.plans import ratings as R
from fixtures import ratings_df


@pytest.fixture(scope="module")
def rated(spark):
    return ratings_df(spark)


def by_series(df):
    return {r.series: r for r in df.collect()}


def test_series_summary_ties_sorted_and_zero_best(rated):
    got = by_series(R.series_summary_of(rated))
    assert set(got) == {"Harbor#2001", "Harbor#2015", "Static#1999", "Harbor #2001"}
    assert got["Harbor#2001"].best_episodes == "Finale (#1.3)|Pilot (#1.1)"
    assert got["Harbor#2001"].best_rating == 9.0 and got["Harbor#2001"].avg_rating == 8.0
    assert got["Harbor#2015"].best_episodes == '"Again" (#1.1)'
    assert got["Static#1999"].best_episodes == "Noise (#1.1)"
    assert got["Static#1999"].best_rating == 0.0


def test_series_average_matches_summary(rated):
    avg = {r.series: r.avg_rating for r in R.series_average_rating_of(rated).collect()}
    assert avg == {s: r.avg_rating for s, r in by_series(R.series_summary_of(rated)).items()}


def test_best_episodes_one_row_per_tied_episode(rated):
    got = sorted((r.series, r.title_id) for r in R.best_episodes_of(rated).collect())
    assert got == [("Harbor #2001", "rt11"), ("Harbor#2001", "rt1"), ("Harbor#2001", "rt2"),
                   ("Harbor#2015", "rt5"), ("Static#1999", "rt7")]


def test_read_ratings_and_rejects_partition_the_rows(rated):
    accepted = R.read_ratings_of(rated).count()
    rejected = R.rating_rejects_of(rated).collect()
    assert accepted + len(rejected) == rated.count()
    assert sorted(r.title_id for r in rejected) == ["rt10", "rt8", "rt9"]
    typed = {r.title_id: r for r in R.read_ratings_of(rated).collect()}
    assert typed["rt4"].episode is None and typed["rt13"].episode is None
    assert typed["rt1"].votes == 10 and typed["rt1"].series == "Harbor#2001"


def test_seasons_and_counts(rated):
    counts = {r.series: (r.n_episodes, r.n_seasons) for r in R.series_episode_counts_of(rated).collect()}
    assert counts["Harbor#2001"] == (3, 1)
    seasons = {(r.series, r.season): r for r in R.season_averages_of(rated).collect()}
    assert seasons[("Harbor#2001", 1)].avg_rating == 8.0 and seasons[("Harbor#2001", 1)].is_best


def test_histogram_spread_and_rank(rated):
    hist = {(r.kind, r.rating): r.n for r in R.rating_histogram_of(rated).collect()}
    assert hist[("TV_SERIES", 9.0)] == 2 and hist[("tv_series", 5.0)] == 1
    spread = by_series(R.series_rating_spread_of(rated))
    assert spread["Harbor#2015"].stddev_rating is None
    assert spread["Harbor#2001"].stddev_rating == pytest.approx(3 ** 0.5)
    ranks = {r.series: r.rank for r in R.series_rank_by_year_of(rated).collect()}
    assert ranks["Harbor#2001"] == 1 and ranks["Harbor #2001"] == 1  # equal means share a rank


def test_summary_lines_render_numbers_with_a_point(rated):
    lines = sorted(r.value for r in R.series_summary_lines_of(rated).collect())
    assert "(Harbor#2001,Finale (#1.3)|Pilot (#1.1),9.0,8.0)" in lines
    assert "(Static#1999,Noise (#1.1),0.0,0.0)" in lines


def test_summary_lines_numbers_read_back_exactly(spark, sf001):
    summary = {r.series: r for r in R.run_series_summary(spark, sf001).collect()}
    for row in R.run_series_summary_lines(spark, sf001).collect():
        series, rest = row.value[1:-1].split(",", 1)
        *_, best, avg = rest.rsplit(",", 2)
        assert float(best) == summary[series].best_rating
        assert float(avg) == summary[series].avg_rating
        assert repr(float(avg)) == avg


def test_job_writes_tuple_lines(spark, sf001, tmp_path):
    out = str(tmp_path / "avg")
    result = R.run_series_average_rating(spark, sf001, out).collect()
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == sorted(f"({r.series},{r.avg_rating!r})" for r in result)


def test_deduplicated_flag_keeps_series_results(spark, sf001):
    import inspect

    from oracle import normalized
    unique = R.load_ratings(spark, sf001).distinct()
    plans = [fn for name, fn in vars(R).items()
             if name.endswith("_of") and "deduplicated" in inspect.signature(fn).parameters]
    assert len(plans) >= 8
    for fn in plans:
        assert normalized(fn(unique, deduplicated=True).collect()) == normalized(fn(unique).collect()), fn.__name__
