"""Streaming jobs: the final result equals the batch job, across restarts and a replayed batch."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crowdtally.plans import project_loads as L
from crowdtally.plans import ratings as R
from crowdtally.plans import words as W
from crowdtally.sources.bucketed import update_buckets
from crowdtally.sources.tables import current_table, load_projects
from crowdtally.streaming import jobs as J
from crowdtally.streaming.common import append_batch
from oracle import normalized


def split_table(source: str, folder: Path, parts: int, order: list[str]) -> list[Path]:
    """Write ``source`` as ``parts`` Parquet files in ``order``, not yet visible to the stream."""
    table = pq.read_table(source).sort_by([(c, "ascending") for c in order])
    staged = folder.parent / (folder.name + "-staged")
    staged.mkdir(parents=True)
    folder.mkdir(parents=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = staged / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def land(files: list[Path], folder: Path) -> None:
    for path in files:
        if not (folder / path.name).exists():
            os.link(path, folder / path.name)


def run_in_stages(spark, start, folder, work, files):
    """Land the files in two rounds; the job stops after each and resumes from its checkpoint."""
    land(files[:2], folder)
    start(spark, str(folder), str(work), files_per_batch=1).awaitTermination()
    land(files[2:], folder)
    start(spark, str(folder), str(work), files_per_batch=1).awaitTermination()


def replay_last_batch(spark, start, folder, work):
    """Forget the last committed batch so that the next start runs it again."""
    commits = sorted((p for p in (work / "checkpoint" / "commits").iterdir() if p.name.isdigit()),
                     key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    crc = last.parent / f".{last.name}.crc"
    if crc.exists():
        crc.unlink()
    start(spark, str(folder), str(work), files_per_batch=1).awaitTermination()


def same(a, b):
    return normalized(a.collect()) == normalized(b.collect())


@pytest.fixture()
def dirs(tmp_path):
    return tmp_path / "landing", tmp_path / "work"


def test_word_count_restarts(spark, sf001, dirs):
    folder, work = dirs
    files = split_table(f"{sf001}/text_lines.parquet", folder, 4, ["source", "line_no"])
    run_in_stages(spark, J.start_word_count, folder, work, files)
    batch = W.word_count_of(spark.read.parquet(f"{sf001}/text_lines.parquet"))
    assert same(J.word_count_result(spark, str(work)), batch)
    replay_last_batch(spark, J.start_word_count, folder, work)
    assert same(J.word_count_result(spark, str(work)), batch)


def test_series_jobs_count_copies_once_across_batches(spark, sf001, dirs, tmp_path):
    folder, work = dirs
    # Sorting by title puts copies of a row next to each other; by votes, far apart.
    files = split_table(f"{sf001}/ratings.parquet", folder, 4, ["votes", "title_id"])
    run_in_stages(spark, J.start_series_average, folder, work, files)
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    assert same(J.series_average_result(spark, str(work)), R.series_average_rating_of(ratings))
    work2 = tmp_path / "work2"
    J.start_series_summary(spark, str(folder), str(work2), files_per_batch=1).awaitTermination()
    got = J.series_summary_result(spark, str(work2))
    assert same(got, R.series_summary_of(ratings).select("series", "best_episodes", "best_rating", "avg_rating"))


def test_series_summary_takes_the_newest_labels_and_shuffles_no_others(spark, tmp_path):
    batches = [(0, [("a", 5.0, 2, ["x", "y"]), ("a", 3.0, 1, ["z"]), (None, 4.0, 1, ["q"])]),
               (10, [("a", 5.0, 3, ["w", "x", "y"]), ("b", 2.0, 1, ["u"])]),
               (10, [("a", 5.0, 3, ["w", "x", "y"]), ("b", 2.0, 1, ["u"])]),  # replayed
               (11, [("b", 2.5, 1, ["t"]), ("a", 3.0, 2, ["v", "z"])])]
    for batch_id, rows in batches:
        append_batch(spark.createDataFrame(rows, "series string, rating double, n long, episodes array<string>"), f"{tmp_path}/changes", batch_id)
    result = J.series_summary_result(spark, str(tmp_path))
    assert {tuple(r) for r in result.collect()} == {("a", "w|x|y", 5.0, 4.2), ("b", "t", 2.5, 2.25), (None, "q", 4.0, 4.0)}
    per_rating = re.findall(r"Aggregate \[series#\d+, rating#\d+\].*", result._jdf.queryExecution().optimizedPlan().toString())
    assert per_rating and not any("episodes" in step for step in per_rating)


def test_extract_and_upsert_restart_and_replay(spark, sf001, dirs, tmp_path):
    folder, work = dirs
    files = split_table(f"{sf001}/project_csv.parquet", folder, 3, ["file", "line_no"])
    run_in_stages(spark, J.start_successful_projects, folder, work, files)
    lines = spark.read.parquet(f"{sf001}/project_csv.parquet")
    assert same(J.successful_projects_result(spark, str(work)), L.successful_projects_extract_of(lines))

    work2 = tmp_path / "work2"
    run_in_stages(spark, J.start_project_upsert, folder, work2, files)
    replay_last_batch(spark, J.start_project_upsert, folder, work2)
    projects = load_projects(spark, sf001)
    assert same(J.project_upsert_result(spark, projects, str(work2)), L.merge_project_snapshot_of(projects, lines))
    assert same(J.project_upsert_quarantine(spark, str(work2)), L.project_csv_rejects_of(lines))


def test_upsert_keeps_the_campaigns_table_current(spark, sf001, dirs, tmp_path):
    folder, work = dirs
    files = split_table(f"{sf001}/project_csv.parquet", folder, 3, ["file", "line_no"])
    projects = load_projects(spark, sf001)
    projects.write.saveAsTable("upsert_test_campaigns")

    def start(*args, **kwargs):
        return J.start_project_upsert(*args, **kwargs, table="upsert_test_campaigns")

    run_in_stages(spark, start, folder, work, files)
    expected = L.merge_project_snapshot_of(projects, spark.read.parquet(f"{sf001}/project_csv.parquet"))
    assert same(current_table(spark, "upsert_test_campaigns"), expected)
    replay_last_batch(spark, start, folder, work)
    assert same(current_table(spark, "upsert_test_campaigns"), expected)


def test_upsert_writes_only_the_buckets_it_changes(spark, sf001, dirs, tmp_path):
    folder, work = dirs
    files = split_table(f"{sf001}/project_csv.parquet", folder, 3, ["file", "line_no"])
    projects, campaigns = load_projects(spark, sf001), str(tmp_path / "campaigns")
    J.start_campaigns(projects, campaigns)

    def start(*args, **kwargs):
        return J.start_project_upsert(*args, **kwargs, campaigns=campaigns)

    run_in_stages(spark, start, folder, work, files)
    lines = spark.read.parquet(f"{sf001}/project_csv.parquet")
    assert same(J.current_campaigns(spark, campaigns), L.merge_project_snapshot_of(projects, lines))
    commits = spark.read.parquet(f"{campaigns}/commits").count()
    replay_last_batch(spark, start, folder, work)
    assert spark.read.parquet(f"{campaigns}/commits").count() == commits
    assert same(J.current_campaigns(spark, campaigns), L.merge_project_snapshot_of(projects, lines))

    # One changed campaign, and one older than the stored record.
    current = L.latest_records(L.accepted_records(lines)).select(*J.RECORD_COLUMNS).orderBy("id").limit(2).withColumn("name", F.lit("renamed"))
    first = current.first()["id"]
    change = current.withColumn("file", F.when(F.col("id") == first, F.concat(F.lit("~"), "file")).otherwise(F.lit("")))
    assert len(update_buckets(change, campaigns, "id", L.latest_records)) == 1
    assert [r.id for r in J.current_campaigns(spark, campaigns).where("name = 'renamed'").collect()] == [first]
    assert update_buckets(change, campaigns, "id", L.latest_records) == []


def test_category_counts_follow_current_records(spark, sf001, dirs):
    folder, work = dirs
    files = split_table(f"{sf001}/project_csv.parquet", folder, 3, ["file", "line_no"])
    run_in_stages(spark, J.start_category_success_counts, folder, work, files)
    replay_last_batch(spark, J.start_category_success_counts, folder, work)
    lines = spark.read.parquet(f"{sf001}/project_csv.parquet")
    current = L.latest_records(L.accepted_records(lines)).filter(F.col("category").isNotNull())
    expected = current.groupBy("category").agg(F.count_if(F.col("state") == "successful").alias("n_successful"))
    assert same(J.category_success_counts_result(spark, str(work)), expected)


def test_category_counts_move_between_categories(spark, tmp_path):
    from fixtures import GOOD_LINE_TEMPLATE
    folder, work = tmp_path / "landing", tmp_path / "work"
    folder.mkdir()
    first = [("exports/a.csv", 1, GOOD_LINE_TEMPLATE.format(id=1, category="Tabletop", state="successful")),
             ("exports/a.csv", 2, GOOD_LINE_TEMPLATE.format(id=2, category="Tabletop", state="successful"))]
    later = [("exports/b.csv", 1, GOOD_LINE_TEMPLATE.format(id=1, category="Indie", state="successful")),
             ("exports/b.csv", 2, GOOD_LINE_TEMPLATE.format(id=2, category="Tabletop", state="failed"))]
    def write(rows, name):
        table = pa.table({"file": [r[0] for r in rows], "line_no": [r[1] for r in rows],
                          "value": [r[2] for r in rows]})
        pq.write_table(table, folder / name)

    write(first, "a.parquet")
    J.start_category_success_counts(spark, str(folder), str(work), glob="*.parquet").awaitTermination()
    write(later, "b.parquet")
    J.start_category_success_counts(spark, str(folder), str(work), glob="*.parquet").awaitTermination()
    got = {r.category: r.n_successful for r in J.category_success_counts_result(spark, str(work)).collect()}
    assert got == {"Indie": 1, "Tabletop": 0}


def test_continuous_mode_processes_and_stops(spark, sf001, dirs):
    folder, work = dirs
    files = split_table(f"{sf001}/text_lines.parquet", folder, 2, ["source", "line_no"])
    land(files, folder)
    query = J.start_word_count(spark, str(folder), str(work), once=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    batch = W.word_count_of(spark.read.parquet(f"{sf001}/text_lines.parquet"))
    assert same(J.word_count_result(spark, str(work)), batch)


def test_jobs_read_tables_stored_as_folders(spark, sf001, tmp_path):
    for table in ("project_csv", "projects", "ratings", "text_lines"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(3000).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for run in (J.run_streaming_successful_projects, J.run_streaming_project_upsert, J.run_streaming_category_success_counts,
                J.run_streaming_series_average, J.run_streaming_series_summary, J.run_streaming_word_count):
        assert run(spark, str(tmp_path)).count() > 0
