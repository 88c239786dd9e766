"""Campaign, series and word statistics against results worked out by hand from the small tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crowdtally.plans import projects as P
from crowdtally.plans.ratings import top_rated_series_of
from crowdtally.plans.words import word_count_per_source_of
from crowdtally.sources.tables import RATINGS_SCHEMA
from fixtures import projects_df, text_lines_df

TWO_THIRDS = pytest.approx(2 / 3)

# Campaign 9 has the state "Successful", which is not a success; 7 and 8 failed or were canceled.
EXPECTED = {
    P.success_rate_by_category_of: [
        ("Indie", 3, 2, TWO_THIRDS), ("Product Design", 1, 1, 1.0), ("Space", 2, 0, 0.0), ("Tabletop", 2, 2, 1.0), ("Video Games", 1, 1, 1.0)],
    P.success_rate_by_duration_of: [(0, 3, 2, TWO_THIRDS), (1, 4, 2, 0.5), (2, 2, 2, 1.0)],
    P.success_rate_by_goal_band_of: [(2, 1, 0, 0.0), (3, 2, 2, 1.0), (4, 4, 4, 1.0), (10, 2, 0, 0.0)],
    P.success_rate_by_country_of: [("US", 9, 6, TWO_THIRDS)],
    P.success_rate_by_launch_year_of: [
        (2017, "Design", 1, 1, 1.0), (2017, "Games", 3, 3, 1.0), (2017, "Music", 3, 2, TWO_THIRDS), (2017, "Technology", 2, 0, 0.0)],
    P.success_rate_by_launch_weekday_of: [
        (1, "Monday", 1, 1, 1.0), (3, "Wednesday", 1, 1, 1.0), (6, "Saturday", 2, 2, 1.0), (7, "Sunday", 5, 2, 0.4)],
    P.monthly_launches_of: [
        ("2017-01-01", 5, 2, Decimal(14190)), ("2017-03-01", 1, 1, Decimal(6000)), ("2017-04-01", 1, 1, Decimal(450)),
        ("2017-05-01", 1, 1, Decimal(2500)), ("2017-07-01", 1, 1, Decimal(900))],
    P.cumulative_pledged_by_month_of: [
        ("Design", "2017-08-01", Decimal(900), Decimal(900)), ("Games", "2017-01-01", Decimal(9000), Decimal(9000)),
        ("Games", "2017-03-01", Decimal(6000), Decimal(15000)), ("Games", "2017-04-01", Decimal(450), Decimal(15450)),
        ("Music", "2017-02-01", Decimal(5100), Decimal(5100)), ("Music", "2017-06-01", Decimal(2500), Decimal(7600))],
    P.funding_ratio_by_category_of: [
        ("Indie", Decimal(7680), Decimal("7070.49"), pytest.approx(7680 / 7070.49)), ("Product Design", Decimal(900), Decimal(800), 1.125),
        ("Space", Decimal(10), Decimal(4000000000), pytest.approx(2.5e-9)),
        ("Tabletop", Decimal(15000), Decimal("6000.50"), pytest.approx(15000 / 6000.5)), ("Video Games", Decimal(450), Decimal(300), 1.5)],
    P.goal_by_duration_and_main_category_of: [
        ("Design", 2, 1, 800), ("Games", 0, 2, 5300), ("Games", 1, 1, 1001), ("Music", 0, 1, 70), ("Music", 1, 1, 5000),
        ("Music", 2, 1, 2000), ("Technology", 1, 2, 4000000000)],
    P.pledged_by_currency_of: [("USD", 9, Decimal(24040), Decimal(24040))],
    P.avg_backers_by_category_of: [
        ("Indie", 2, 35.0, pytest.approx(7600 / 70)), ("Product Design", 1, 12.0, 75.0), ("Tabletop", 2, 75.0, 100.0), ("Video Games", 1, 9.0, 50.0)],
    P.top_categories_by_year_of: [(2017, 1, "Indie", 2), (2017, 2, "Tabletop", 2), (2017, 3, "Product Design", 1)],
    P.category_rank_within_main_of: [
        ("Design", "Product Design", 1, 1), ("Games", "Tabletop", 2, 1), ("Games", "Video Games", 1, 2), ("Music", "Indie", 2, 1),
        ("Technology", "Space", 0, 1)],
    P.top_projects_per_main_category_of: [
        ("Design", 1, 6, 'A "Lamp", Mk2', Decimal(900)), ("Games", 1, 1, "Dice Tower", Decimal(9000)), ("Games", 2, 2, "Card Quest", Decimal(6000)),
        ("Games", 3, 5, "Pixel Run", Decimal(450)), ("Music", 1, 4, "First Album", Decimal(5100)), ("Music", 2, 3, "Rock, Paper", Decimal(2500))],
}


def rows(df):
    """Rows in order of their values, with dates as text."""
    shown = df.select(*(F.col(f.name).cast("string") if f.dataType.typeName() == "date" else f.name for f in df.schema))
    return sorted(tuple(r) for r in shown.collect())


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_campaign_statistics(spark, job):
    assert rows(job(projects_df(spark))) == EXPECTED[job]


def test_category_success_trend_compares_with_the_previous_launch_year(spark):
    launched = F.when(F.col("id") == 9, "2014-05-01 08:00:00").otherwise(F.col("launched"))
    campaigns = projects_df(spark).withColumn("launched", launched).where("category = 'Indie'")
    assert rows(P.category_success_trend_of(campaigns)) == [("Indie", 2014, 1, 0, 0.0, None, None), ("Indie", 2017, 2, 2, 1.0, 0.0, 1.0)]


def test_top_rated_series_needs_ten_rated_episodes(spark):
    made = [(f"{title}{i}", "5", str(rating), title, "2001", None, "TV_SERIES", f"Part (#1.{i})")
            for title, n, rating in (("Long", 10, 6.5), ("Longer", 12, 8.0), ("Short", 9, 9.9)) for i in range(n)]
    got = top_rated_series_of(spark.createDataFrame(made, RATINGS_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("Longer#2001", 12, 8.0), ("Long#2001", 10, 6.5)]


def test_word_count_per_source_keeps_sources_apart(spark):
    lines = text_lines_df(spark, ["a b a", "a"], "x.txt").union(text_lines_df(spark, ["b", ""], "y.txt"))
    assert rows(word_count_per_source_of(lines)) == [("x.txt", "a", 3), ("x.txt", "b", 1), ("y.txt", "", 1), ("y.txt", "b", 1)]
