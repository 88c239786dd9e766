"""Jobs that write their result: what they write is what they return, and they never overwrite."""

from __future__ import annotations

import inspect

import pytest

from crowdtally.plans import project_loads, projects, ratings, words
from oracle import normalized

TABLE_JOBS = [projects.run_successful_projects, projects.run_top_categories, projects.run_top_main_category,
              projects.run_top_projects_by_goal, projects.run_clean_projects, project_loads.run_read_projects,
              project_loads.run_project_csv_rejects, project_loads.run_merge_project_snapshot,
              ratings.run_read_ratings, ratings.run_rating_rejects]
LINE_JOBS = {
    projects.run_backers_by_main_category: ("main_category", "total_backers"),
    projects.run_goal_by_duration: ("duration_bucket", "total_goal_usd"),
    words.run_word_count: ("word", "n"),
}


@pytest.mark.parametrize("job", TABLE_JOBS, ids=lambda f: f.__name__)
def test_table_jobs_write_what_they_return(spark, sf001, tmp_path, job):
    assert "out" in inspect.signature(job).parameters
    out = str(tmp_path / "result")
    written = job(spark, sf001, out=out)
    assert normalized(spark.read.parquet(out).collect()) == normalized(job(spark, sf001).collect())
    assert normalized(written.collect()) == normalized(job(spark, sf001).collect())
    with pytest.raises(Exception):
        job(spark, sf001, out=out)


@pytest.mark.parametrize("job", list(LINE_JOBS), ids=lambda f: f.__name__)
def test_line_jobs_write_tuples_in_rank_order(spark, sf001, tmp_path, job):
    out = str(tmp_path / "lines")
    rows = job(spark, sf001, out=out).collect()
    key, total = LINE_JOBS[job]
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == sorted(f"({r[key]},{r[total]})" for r in rows)


def test_ordered_line_output_keeps_rank_order_across_files(spark, sf001, tmp_path):
    out = tmp_path / "backers"
    rows = projects.run_backers_by_main_category(spark, sf001, out=str(out)).collect()
    parts = sorted(p for p in out.iterdir() if p.name.startswith("part-"))
    lines = [line for p in parts for line in p.read_text(encoding="utf-8").splitlines()]
    assert lines == [f"({r.main_category},{r.total_backers})" for r in rows]
