"""Campaign jobs on a small hand-made table with known answers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from crowdtally.plans import projects as P
from crowdtally.sources.tables import PROJECTS_SCHEMA
from fixtures import project_rows, projects_df


@pytest.fixture(scope="module")
def campaigns(spark):
    return projects_df(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_successful_projects_exact_state_and_repeats_once(campaigns):
    ids = sorted(r.id for r in P.successful_projects_of(campaigns).collect())
    assert ids == [1, 2, 3, 4, 5, 6]


def test_top_categories_breaks_ties_by_name(campaigns):
    assert rows(P.top_categories_of(campaigns)) == [("Indie", 2), ("Tabletop", 2), ("Product Design", 1)]


def test_top_main_category_one_row(campaigns):
    assert rows(P.top_main_category_of(campaigns)) == [("Games", 3)]


def test_top_projects_by_goal(campaigns):
    got = [(r.id, r.goal_usd) for r in P.top_projects_by_goal_of(campaigns).collect()]
    assert got == [(2, 5000), (4, 5000), (3, 2000), (1, 1001), (6, 800), (5, 300)]


def test_backers_by_main_category(campaigns):
    assert rows(P.backers_by_main_category_of(campaigns)) == [
        ("Games", 159), ("Music", 71), ("Design", 12), ("Technology", 2)]


def test_goal_by_duration_sums_above_32_bits(campaigns):
    assert rows(P.goal_by_duration_of(campaigns)) == [(1, 4000006001), (0, 5370), (2, 2800)]


def test_category_goal_share(campaigns):
    got = {r.category: (r.total_goal_usd, r.pct) for r in P.category_goal_share_of(campaigns).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        "Indie": 7070, "Product Design": 800, "Space": 4000000000, "Tabletop": 6001, "Video Games": 300}
    assert sum(v[1] for v in got.values()) == pytest.approx(100.0)
    assert got["Indie"][1] == pytest.approx(100.0 * 7070 / 4000014171)


def test_category_goal_share_zero_total_gives_null(spark):
    df = projects_df(spark).filter("id = 9").withColumn("usd_goal_real", P.F.lit("0"))
    assert rows(P.category_goal_share_of(df)) == [("Indie", 0, None)]


def test_top_projects_by_pledged(campaigns):
    got = [(r.id, r.pledged_usd) for r in P.top_projects_by_pledged_of(campaigns).collect()]
    assert [g[0] for g in got] == [1, 2, 4, 3, 6, 5]
    assert got[0][1] == Decimal("9000.00")


def test_success_rates_and_state_counts(campaigns):
    by_main = {r.main_category: (r.n_projects, r.n_successful) for r in
               P.success_rate_by_main_category_of(campaigns).collect()}
    assert by_main == {"Games": (3, 3), "Music": (3, 2), "Design": (1, 1), "Technology": (2, 0)}
    states = rows(P.project_state_counts_of(campaigns))
    assert states == [("successful", 6), ("Successful", 1), ("canceled", 1), ("failed", 1)]
    cross = {r.main_category: r for r in P.state_counts_by_main_category_of(campaigns).collect()}
    assert cross["Music"].successful == 2 and cross["Music"].n_other == 1


def test_clean_projects_types_and_buckets(campaigns):
    got = {r.id: r for r in P.clean_projects_of(campaigns).collect()}
    assert len(got) == 9
    assert got[1].goal_usd == 1001 and got[1].duration_bucket == 1
    assert got[2].duration_bucket == 0
    assert got[4].deadline_date.isoformat() == "2017-02-15"
    assert got[8].backers == 0
    assert got[9].deadline_date is None and got[9].duration_bucket == 0


def test_duplicate_ids_and_validation(spark, campaigns):
    assert sorted(rows(P.duplicate_project_ids_of(campaigns))) == [(1, 2, 1), (7, 2, 1)]
    checks = dict(rows(P.project_validation_summary_of(campaigns)))
    assert checks == {"state_not_canonical": 1, "goal_unparseable": 0, "backers_unparseable": 1,
                      "deadline_unparseable": 1, "launched_unparseable": 0, "category_null": 0,
                      "main_category_null": 0, "duplicate_row": 2}


def test_ranked_by_goal_positions_are_dense(campaigns):
    got = rows(P.projects_ranked_by_goal_of(campaigns))
    assert [g[0] for g in got] == list(range(1, 10))
    assert [g[1] for g in got][:4] == [7, 8, 2, 4]


def test_results_do_not_depend_on_partitioning(campaigns):
    spread = campaigns.repartition(7)
    for fn in (P.top_categories_of, P.backers_by_main_category_of, P.goal_by_duration_of):
        assert rows(fn(spread)) == rows(fn(campaigns.coalesce(1)))


def test_report_writes_five_outputs(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    long = P.run_project_report(spark, sf001, out)
    reports = {r.report for r in long.collect()}
    assert reports == {"top_categories", "top_main_category", "top_projects_by_goal",
                       "backers_by_main_category", "goal_by_duration"}
    lines = [r.value for r in spark.read.text(f"{out}/backers_by_main_category").collect()]
    backers = P.run_backers_by_main_category(spark, sf001).collect()
    expected = [f"({r.main_category},{r.total_backers})" for r in backers]
    assert sorted(lines) == sorted(expected)
    top = P.run_top_categories(spark, sf001).collect()
    assert spark.read.parquet(f"{out}/top_categories").count() == len(top)


def test_two_versions_of_an_id_are_reported(spark):
    rows = [r for r in projects_df(spark, repeat_ids=()).collect()]
    changed = list(rows[0])
    changed[1] = "Dice Tower v2"  # made up: a second, different row with the same id
    df = spark.createDataFrame(rows + [tuple(changed)], projects_df(spark).schema)
    got = {r.id: (r.copies, r.versions) for r in P.duplicate_project_ids_of(df).collect()}
    assert got == {1: (2, 2)}


def test_null_names_rank_last_among_equal_goals(spark):
    base = projects_df(spark, repeat_ids=()).filter("id in (2, 4)")
    unnamed = (base.filter("id = 4").withColumn("name", P.F.lit(None).cast("string"))
               .withColumn("id", P.F.lit(3).cast("bigint")))
    got = [(r.id, r.name) for r in P.top_projects_by_goal_of(base.unionByName(unnamed)).collect()]
    assert got == [(2, "Card Quest"), (4, "First Album"), (3, None)]


def test_deduplicated_flag_skips_the_shuffle_and_keeps_results(spark, sf001):
    import inspect

    from oracle import normalized
    unique = P.load_projects(spark, sf001).distinct()
    plans = [fn for name, fn in vars(P).items()
             if name.endswith("_of") and "deduplicated" in inspect.signature(fn).parameters]
    assert len(plans) >= 25
    for fn in plans:
        fast = fn(unique, deduplicated=True)
        assert normalized(fast.collect()) == normalized(fn(unique).collect()), fn.__name__


def test_report_is_the_same_with_and_without_a_folder(spark, tmp_path):
    rows = [(*r[:3], "Line\nbreak, (odd)", *r[4:]) if r[0] < 4 else r for r in project_rows()]
    spark.createDataFrame(rows, PROJECTS_SCHEMA).write.parquet(str(tmp_path / "projects.parquet"))
    written = P.run_project_report(spark, str(tmp_path), str(tmp_path / "report")).collect()
    assert sorted(written, key=str) == sorted(P.run_project_report(spark, str(tmp_path)).collect(), key=str)
    assert ("backers_by_main_category", 1, "Line\nbreak, (odd)", 190) in written
