"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from crowdtally.plans import project_loads as L
from crowdtally.plans import projects as P
from crowdtally.plans import ratings as R
from crowdtally.plans import words as W

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


SQL_ONLY = [
    P.run_top_categories, P.run_top_projects_by_goal, P.run_backers_by_main_category, P.run_goal_by_duration,
    P.run_category_goal_share, P.run_success_rate_by_duration, P.run_monthly_launches,
    P.run_top_projects_per_main_category, P.run_clean_projects, L.run_read_projects, L.run_merge_project_snapshot,
    R.run_series_summary, R.run_series_average_rating, R.run_season_averages, W.run_word_count, W.run_line_stats,
]


@pytest.mark.parametrize("job", SQL_ONLY, ids=lambda f: f.__name__)
def test_sql_only_jobs_run_no_python(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)
    assert "WholeStageCodegen" in text or "*(" in text or "AdaptiveSparkPlan" in text


def test_scan_reads_only_needed_columns_and_pushes_state_filter(spark, sf001):
    text = plan(P.run_top_categories(spark, sf001))
    assert "ReadSchema: struct<id:bigint,category:string,state:string>" in text.replace("\n", " ") or \
        "struct<id:bigint,category:string,state:string>" in text
    assert "EqualTo(state,successful)" in text


def test_top_k_avoids_a_global_sort(spark, sf001):
    for df in (P.run_top_categories(spark, sf001), P.run_top_projects_by_goal(spark, sf001),
               R.run_top_rated_series(spark, sf001)):
        text = plan(df)
        assert "TakeOrderedAndProject" in text
        assert "rangepartitioning" not in text


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    text = plan(P.run_top_projects_per_main_category(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_dedup_is_a_hash_aggregate(spark, sf001):
    text = plan(P.run_goal_by_duration(spark, sf001))
    assert "SortAggregate" not in text
    assert "HashAggregate" in text


def test_best_episode_match_is_keyed_by_series_and_rating(spark, sf001):
    text = plan(R.run_series_summary(spark, sf001))
    join = next(line for line in text.splitlines() if "Join" in line)
    assert "series" in join and "rating" in join


def test_merge_needs_no_join(spark, sf001):
    text = plan(L.run_merge_project_snapshot(spark, sf001))
    assert "Join" not in text
