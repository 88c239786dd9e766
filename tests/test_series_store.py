"""Stored series figures after any mix of changes equal those computed anew from the current ratings."""

from __future__ import annotations

import random

import pytest

from crowdtally.plans import ratings as R
from crowdtally.plans import series_store as S
from crowdtally.sources.tables import RATINGS_SCHEMA
from fixtures import RATING_ROWS, ratings_df
from oracle import normalized


def fresh(spark, rows):
    summary = R.series_summary_of(spark.createDataFrame(rows, RATINGS_SCHEMA))
    counts = R.series_episode_counts_of(spark.createDataFrame(rows, RATINGS_SCHEMA)).select("series", "n_episodes")
    return normalized(summary.join(counts, "series").select("series", "n_episodes", "best_episodes", "best_rating", "avg_rating").collect())


def test_figures_follow_new_corrected_and_withdrawn_ratings(spark, tmp_path, monkeypatch):
    path, rng = str(tmp_path / "figures"), random.Random(4)
    S.start_series_figures(ratings_df(spark), path, buckets=4)
    current = {r[0]: r for r in RATING_ROWS}
    assert normalized(S.series_figures(spark, path).collect()) == fresh(spark, list(current.values()))

    def change():
        # Made-up ratings, some of which are no rated episodes.
        title = f"rt{rng.randint(1, 25)}"
        return (title, "1", rng.choice(["9.0", "9.5", "2.0", "n/a", None]), rng.choice(["Harbor", "Static", None]), rng.choice(["2001", "1999"]), None,
                rng.choice(["TV_SERIES", "TV_SERIES", "FILM", None]), rng.choice(["Pilot (#1.1)", "Fog (#1.2)", "null", None]))

    for batch in (1, 2):
        rows = {r[0]: (*r, rng.choice([True, False, False, None])) for r in (change() for _ in range(15))}
        changes = spark.createDataFrame([*rows.values(), *list(rows.values())[:3]], RATINGS_SCHEMA + ", withdrawn boolean")
        if batch == 2:  # stop after the counts are written and before the titles are
            with monkeypatch.context() as m:
                m.setattr(S, "_newest_titles", lambda _: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    S.update_series_figures(changes, path, batch)
            with pytest.raises(ValueError, match="does not follow"):
                S.update_series_figures(changes, path, batch + 1)
        S.update_series_figures(changes, path, batch)
        for title, row in rows.items():
            current.pop(title, None)
            if not row[-1]:
                current[title] = row[:-1]
        expected = fresh(spark, list(current.values()))
        assert normalized(S.series_figures(spark, path).collect()) == expected
        S.update_series_figures(changes, path, batch)
        assert normalized(S.series_figures(spark, path).collect()) == expected
    with pytest.raises(ValueError, match="does not follow"):
        S.update_series_figures(changes, path, 1)


def test_figures_of_an_empty_table_start_with_the_first_changes(spark, tmp_path):
    path = str(tmp_path / "figures")
    S.start_series_figures(ratings_df(spark).limit(0), path, buckets=4)
    assert S.series_figures(spark, path).count() == 0
    S.update_series_figures(spark.createDataFrame([(*r, False) for r in RATING_ROWS[:3]], RATINGS_SCHEMA + ", withdrawn boolean"), path, 1)
    assert [tuple(r) for r in S.series_figures(spark, path).collect()] == [("Harbor#2001", 3, "Finale (#1.3)|Pilot (#1.1)", 9.0, 8.0)]


def test_a_correction_writes_only_the_changed_rows(spark, tmp_path):
    path = str(tmp_path / "figures")
    S.start_series_figures(ratings_df(spark), path, buckets=1)

    def written():
        return [spark.read.parquet(f"{path}/{table}/rows").count() for table in ("titles", "episodes")]

    titles, counts = written()
    title = next(r for r in RATING_ROWS if r[6] == "TV_SERIES" and r[2] == "9.0")
    correction = (*title[:2], "3.5", *title[3:], False)
    S.update_series_figures(spark.createDataFrame([correction], RATINGS_SCHEMA + ", withdrawn boolean"), path, 1)
    assert written() == [titles + 1, counts + 2]  # the title, and its old and new count
    current = [correction[:-1] if r[0] == title[0] else r for r in RATING_ROWS]
    assert normalized(S.series_figures(spark, path).collect()) == fresh(spark, current)
