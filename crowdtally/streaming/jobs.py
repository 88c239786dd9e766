"""Streaming versions of the extract, upsert, series and word-count jobs.

Every ``start_*`` function starts a query over files landing in a folder and returns it; with
``once=True`` it processes what is there now and stops, and a later start with the same
``work_dir`` resumes from the checkpoint without losing or repeating input.  Every
``*_result`` function reads the job's current result.  ``run_*(spark, data_dir)`` runs a job to
completion over a landed table in a fresh work folder and returns its result.

Inputs arrive in any order and batches.  Where the batch job removes exact repeat rows, the
stream does so with ``dropDuplicates`` on the row key, whose state remembers every key seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdtally.functions.parsing import finite_double, real_episode, series_key, successful_flag
from crowdtally.functions.text import space_tokens
from crowdtally.operators.relational import exact_mean
from crowdtally.plans.project_loads import merge_records
from crowdtally.session import scratch_path
from crowdtally.sources.bucketed import create_buckets, path_exists, read_buckets, update_buckets
from crowdtally.sources.project_csv import accepted_records, latest_records, rejected_lines, successful_record_lines
from crowdtally.sources.tables import (
    PROJECT_COLUMNS,
    PROJECT_CSV_SCHEMA,
    PROJECTS_SCHEMA,
    RATINGS_SCHEMA,
    TEXT_LINES_SCHEMA,
    current_table,
    load_projects,
    replace_rows,
    table_path,
)
from crowdtally.streaming.common import (
    append_batch,
    await_completion,
    changelog_writer,
    latest_rows,
    start,
    stream_files,
)


# A campaign with the place of its current record in the exports.
RECORD_COLUMNS = ["file", "line_no", *PROJECT_COLUMNS]
RECORD_SCHEMA = f"file string, line_no bigint, {PROJECTS_SCHEMA}"


def _paths(work_dir: str) -> dict[str, str]:
    root = work_dir.rstrip("/")
    return {"checkpoint": f"{root}/checkpoint", "changes": f"{root}/changes",
            "quarantine": f"{root}/quarantine", "out": f"{root}/out"}


# --- extract --------------------------------------------------------------------------------

def start_successful_projects(spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet",
                              files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Append the exact text of successful campaign lines to ``<work_dir>/out`` as they land.

    The Parquet file sink records committed batches in its own log, so a restart neither loses
    nor repeats lines."""
    p = _paths(work_dir)
    lines = stream_files(spark, folder, PROJECT_CSV_SCHEMA, glob, files_per_batch)
    return start(successful_record_lines(lines), p["checkpoint"], "append", once, path=p["out"])


def successful_projects_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """The successful campaign lines appended so far (file, line_no, value)."""
    return spark.read.parquet(_paths(work_dir)["out"])


# --- upsert ---------------------------------------------------------------------------------

def start_project_upsert(spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet",
                         files_per_batch: int | None = None, once: bool = True,
                         table: str | None = None, campaigns: str | None = None) -> StreamingQuery:
    """Upsert the export records of each batch into the campaigns.

    ``campaigns`` is a bucketed table (see ``start_campaigns``): a batch writes only the buckets
    whose campaigns it changes.  ``table`` is a plain catalog table, which each batch writes anew: let
    files gather between batches.  Accepted records are also kept under ``<work_dir>/changes`` for
    the latter, and malformed lines under ``<work_dir>/quarantine``, one folder per batch id.  The
    newest record of an id counts, so exports may arrive in any order and a replayed batch changes
    nothing."""
    p = _paths(work_dir)
    lines = stream_files(spark, folder, PROJECT_CSV_SCHEMA, glob, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_batch(rejected_lines(batch), p["quarantine"], batch_id)
            if campaigns is not None:
                update_buckets(latest_records(accepted_records(batch)).select(*RECORD_COLUMNS), campaigns, "id", latest_records)
            else:
                append_batch(accepted_records(batch), p["changes"], batch_id)
            if table is not None:
                refresh_campaigns_table(batch.sparkSession, work_dir, table)
        finally:
            batch.unpersist()

    return start(lines, p["checkpoint"], "append", once, sink=apply)


def start_campaigns(projects: DataFrame, path: str) -> DataFrame:
    """Start a bucketed table of campaigns at ``path``, each with the file and line of its record (NULL at first)."""
    stored = projects.select(F.lit(None).cast("string").alias("file"), F.lit(None).cast("bigint").alias("line_no"), *PROJECT_COLUMNS)
    return create_buckets(latest_records(stored).select(*RECORD_COLUMNS), path, "id")


def current_campaigns(spark: SparkSession, path: str) -> DataFrame:
    """The campaigns of a bucketed table as they are now."""
    return read_buckets(spark, path, RECORD_SCHEMA).select(*PROJECT_COLUMNS)


def project_upsert_result(spark: SparkSession, projects: DataFrame, work_dir: str) -> DataFrame:
    """The campaigns table: ``projects`` with every recorded export record applied (a record
    appended twice by a replayed batch is the same record)."""
    changes = spark.read.parquet(_paths(work_dir)["changes"]).drop("batch_id")
    return merge_records(projects, changes)


def refresh_campaigns_table(spark: SparkSession, work_dir: str, table: str) -> DataFrame:
    """Apply all records kept so far to the catalog table ``table``; doing so again changes nothing."""
    return replace_rows(project_upsert_result(spark, current_table(spark, table), work_dir), table)


def project_upsert_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """The malformed export lines seen so far, each once."""
    return spark.read.parquet(_paths(work_dir)["quarantine"]).drop("batch_id").distinct()


# --- live successful counts per category ------------------------------------------------------

def start_category_success_counts(spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet",
                                  files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Per id, keep the current export record: the one with the greatest file and line number."""
    p = _paths(work_dir)
    lines = stream_files(spark, folder, PROJECT_CSV_SCHEMA, glob, files_per_batch)
    record = F.struct("file", "line_no", "category", successful_flag("state").alias("successful"))
    current = accepted_records(lines).groupBy("id").agg(F.max(record).alias("record"))
    return start(current, p["checkpoint"], "update", once, sink=changelog_writer(p["changes"]))


def category_success_counts_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Successful campaigns per category over the current records; a category stays listed, with
    0, while some current record has it."""
    current = latest_rows(spark, _paths(work_dir)["changes"], ["id"], ["record"]).where("record.category is not null")
    return current.groupBy("record.category").agg(F.count_if("record.successful").alias("n_successful"))


# --- series ---------------------------------------------------------------------------------

def _episode_rows(spark: SparkSession, folder: str, glob: str, files_per_batch: int | None) -> DataFrame:
    rows = stream_files(spark, folder, RATINGS_SCHEMA, glob, files_per_batch)
    episodes = rows.select("title_id", series_key().alias("series"), real_episode("episode").alias("episode"),
                           finite_double("rating").alias("rating"), F.col("kind"))
    kept = episodes.filter((F.col("kind") == "TV_SERIES") & F.col("episode").isNotNull()
                           & F.col("rating").isNotNull())
    return kept.dropDuplicates(["title_id"])


def start_series_average(spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet",
                         files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Running number of episodes per series and rating."""
    p = _paths(work_dir)
    counts = _episode_rows(spark, folder, glob, files_per_batch).groupBy("series", "rating").agg(F.count("*").alias("n"))
    return start(counts, p["checkpoint"], "update", once, sink=changelog_writer(p["changes"]))


def series_average_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current mean rating per series."""
    current = latest_rows(spark, _paths(work_dir)["changes"], ["series", "rating"], ["n"])
    return current.groupBy("series").agg(exact_mean("rating", "n").alias("avg_rating"))


def start_series_summary(spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet",
                         files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Running episode labels per series and rating, so a very large series is spread over its ratings."""
    p = _paths(work_dir)
    labels = _episode_rows(spark, folder, glob, files_per_batch).groupBy("series", "rating").agg(
        F.count("*").alias("n"), F.sort_array(F.collect_list("episode")).alias("episodes"))
    return start(labels, p["checkpoint"], "update", once, sink=changelog_writer(p["changes"]))


def series_summary_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current best episodes, best rating and mean rating per series.

    Only the best rating's labels are part of the result, so the other ratings give just their numbers to the mean
    and no labels are shuffled for them: the greatest of (rating, batch, labels) is found where the log is read."""
    changes = _paths(work_dir)["changes"]
    best = spark.read.parquet(changes).select("series", F.struct("rating", "batch_id", "n", "episodes").alias("best"))
    counts = latest_rows(spark, changes, ["series", "rating"], ["n"])
    return best.unionByName(counts, allowMissingColumns=True).groupBy("series").agg(F.max("best").alias("best"), exact_mean("rating", "n").alias("avg_rating")) \
        .select("series", F.array_join("best.episodes", "|").alias("best_episodes"), F.col("best.rating").alias("best_rating"), "avg_rating")


# --- words ----------------------------------------------------------------------------------

def start_word_count(spark: SparkSession, folder: str, work_dir: str, glob: str = "*.parquet",
                     files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Running count per token (tokens as in the batch word count)."""
    p = _paths(work_dir)
    lines = stream_files(spark, folder, TEXT_LINES_SCHEMA, glob, files_per_batch)
    counts = lines.select(F.explode(space_tokens("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))
    return start(counts, p["checkpoint"], "update", once, sink=changelog_writer(p["changes"]))


def word_count_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current count of each token."""
    return latest_rows(spark, _paths(work_dir)["changes"], ["word"], ["n"])


# --- one-shot runs over a landed table -----------------------------------------------------------

def _landed(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Folder and file-name pattern of a landed table, be it a folder of part files or one file."""
    path, name = table_path(data_dir, table), f"{table}.parquet"
    file = spark.read.parquet(path).select("_metadata.file_name").first()
    return (data_dir, name) if file is not None and file[0] == name else (path, "*.parquet")


def run_streaming_successful_projects(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_path(spark, "stream-extract")
    folder, files = _landed(spark, data_dir, "project_csv")
    await_completion(start_successful_projects(spark, folder, work, files))
    return successful_projects_result(spark, work)


def run_streaming_project_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                 table: str | None = None) -> DataFrame:
    """Upsert the landed exports into ``table``, by default into bucketed campaigns that start as the landed ones."""
    work = (work_dir or scratch_path(spark, "stream-upsert")).rstrip("/")
    folder, files = _landed(spark, data_dir, "project_csv")
    if table is not None:
        await_completion(start_project_upsert(spark, folder, work, files, table=table))
        return current_table(spark, table)
    campaigns = f"{work}/campaigns"
    if not path_exists(spark, f"{campaigns}/commits"):
        start_campaigns(load_projects(spark, data_dir), campaigns)
    await_completion(start_project_upsert(spark, folder, work, files, campaigns=campaigns))
    return current_campaigns(spark, campaigns)


def run_streaming_category_success_counts(spark: SparkSession, data_dir: str,
                                          work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_path(spark, "stream-category-counts")
    folder, files = _landed(spark, data_dir, "project_csv")
    await_completion(start_category_success_counts(spark, folder, work, files))
    return category_success_counts_result(spark, work)


def run_streaming_series_average(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_path(spark, "stream-series-average")
    folder, files = _landed(spark, data_dir, "ratings")
    await_completion(start_series_average(spark, folder, work, files))
    return series_average_result(spark, work)


def run_streaming_series_summary(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_path(spark, "stream-series-summary")
    folder, files = _landed(spark, data_dir, "ratings")
    await_completion(start_series_summary(spark, folder, work, files))
    return series_summary_result(spark, work)


def run_streaming_word_count(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_path(spark, "stream-word-count")
    folder, files = _landed(spark, data_dir, "text_lines")
    await_completion(start_word_count(spark, folder, work, files))
    return word_count_result(spark, work)
