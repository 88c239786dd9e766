"""Loading campaign CSV exports: parse, quarantine, audit, extract and merge.

The landed ``project_csv`` table has one row per export line (file, line_no, value).  The line
rules live in ``crowdtally.sources.project_csv``.  Newer exports carry new campaigns and newer
versions of existing ones; the current record of an id is its accepted line in the greatest
file name, then the greatest line number.

Picking the latest record is ``max`` over a struct that starts with (priority, file, line_no):
a partial aggregate keyed by id, so an id with very many versions never lands whole in one task,
and merging is one shuffle with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.plans._output import emit_table
from crowdtally.plans.projects import project_report_layout_of
from crowdtally.sources.multiline_csv import multiline_records
from crowdtally.sources.project_csv import (
    accepted_records,
    latest_records,
    classify_lines,
    rejected_lines,
    successful_record_lines,
    typed_projects,
)
from crowdtally.sources.raw_files import read_numbered_lines
from crowdtally.sources.tables import (
    PROJECT_COLUMNS,
    current_table,
    load_project_csv,
    load_projects,
    replace_rows,
    write_lines,
)
from crowdtally.session import checkpoint_root, scratch_path


def read_projects_of(lines: DataFrame) -> DataFrame:
    """Typed campaigns from accepted export lines, one row per accepted line."""
    return typed_projects(accepted_records(lines))


def project_csv_rejects_of(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor empty and do not parse, with the reason."""
    return rejected_lines(lines)


def project_csv_load_audit_of(lines: DataFrame) -> DataFrame:
    """Per export file: lines, headers, empty, accepted and rejected lines and distinct ids."""
    classified = classify_lines(lines)
    kind = F.col("line_kind")
    return classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kind == "header").alias("n_header"),
        F.count_if(kind == "empty").alias("n_empty"),
        F.count_if(kind == "accepted").alias("n_accepted"),
        F.count_if(kind == "rejected").alias("n_rejected"),
        F.count_distinct(F.when(kind == "accepted", F.col("record.id"))).alias("n_ids"))


def successful_projects_extract_of(lines: DataFrame) -> DataFrame:
    """Export lines that are 15-field records with state exactly 'successful', unchanged."""
    return successful_record_lines(lines)


def merge_project_snapshot_of(projects: DataFrame, lines: DataFrame) -> DataFrame:
    """The campaigns table after applying export records: one row per id of either input, the
    latest accepted export record when there is one, else the stored row."""
    return merge_records(projects, accepted_records(lines))


def merge_records(projects: DataFrame, records: DataFrame) -> DataFrame:
    """Apply export ``records`` (file, line_no and the 15 campaign fields) to ``projects``."""
    stored = projects.select(F.lit(0).alias("priority"), F.lit(None).cast("string").alias("file"),
                             F.lit(None).cast("bigint").alias("line_no"), *PROJECT_COLUMNS)
    exported = records.select(F.lit(1).alias("priority"), "file", "line_no", *PROJECT_COLUMNS)
    both = stored.unionByName(exported)
    current = both.groupBy("id").agg(
        F.max(F.struct("priority", "file", "line_no", *PROJECT_COLUMNS[1:])).alias("r"))
    return current.select("id", *[F.col(f"r.{c}").alias(c) for c in PROJECT_COLUMNS[1:]])


def project_state_changes_of(projects: DataFrame, lines: DataFrame) -> DataFrame:
    """Ids whose newest exported state differs from the stored state (exact text, NULL equal to
    NULL), and ids not stored at all (old_state NULL)."""
    stored = (projects.select("id", "state").distinct()
              .select("id", F.col("state").alias("old_state"), F.lit(True).alias("stored")))
    newest = latest_records(accepted_records(lines)).select("id", F.col("state").alias("new_state"))
    joined = newest.join(stored, "id", "left")
    changed = F.col("stored").isNull() | ~F.col("old_state").eqNullSafe(F.col("new_state"))
    return joined.filter(changed).select("id", "old_state", "new_state")


def merge_exports_into_table(spark: SparkSession, table: str, lines: DataFrame,
                             quarantine_table: str | None = None) -> DataFrame:
    """Apply export ``lines`` to the catalog table ``table`` of campaigns, replacing it.

    A stop part-way leaves the table as it was, and merging the same exports again gives the same
    table (see ``replace_rows``).  Given ``quarantine_table``, unparseable lines not yet in it are
    appended to it.
    """
    if quarantine_table is not None:
        rejected = rejected_lines(lines)
        if spark.catalog.tableExists(quarantine_table):
            seen = spark.table(quarantine_table).select("file", "line_no")
            rejected = rejected.join(seen, ["file", "line_no"], "left_anti")
        rejected.write.mode("append").saveAsTable(quarantine_table)
    return replace_rows(merge_project_snapshot_of(current_table(spark, table), lines), table)


def report_from_exports_of(lines: DataFrame, out: str) -> DataFrame:
    """The campaign report straight from export ``lines``.

    Writes three tables under ``out``, which must not exist: ``rejects`` (lines that do not parse,
    with file and line number), ``campaigns`` (the current record of each id) and ``report``.
    """
    root, spark = out.rstrip("/"), lines.sparkSession
    rejected_lines(lines).write.parquet(f"{root}/rejects")
    latest_records(accepted_records(lines)).select(*PROJECT_COLUMNS).write.parquet(f"{root}/campaigns")
    return emit_table(project_report_layout_of(spark.read.parquet(f"{root}/campaigns")), f"{root}/report")


def multiline_export_records_of(lines: DataFrame, out: str | None = None) -> DataFrame:
    """Records of exports whose quoted fields may hold line breaks.

    Given ``out``, which must not exist, records of exactly 15 fields are written to
    ``<out>/records`` and the others set aside in ``<out>/rejects``; the former are returned."""
    records = multiline_records(lines)
    if out is None:
        return records
    root, whole = out.rstrip("/"), F.col("n_fields") == len(PROJECT_COLUMNS)
    checkpoint_root(lines.sparkSession)
    records = records.checkpoint()  # both tables come from one read
    records.where(~whole).write.parquet(f"{root}/rejects")
    return emit_table(records.where(whole), f"{root}/records")


# --- jobs -----------------------------------------------------------------------------------

def run_read_projects(spark: SparkSession, data_dir: str, out: str | None = None,
                      rejects_out: str | None = None) -> DataFrame:
    """Typed campaigns from the export lines; given paths, writes the table and quarantines the
    rejected lines."""
    lines = load_project_csv(spark, data_dir)
    if rejects_out is not None:
        rejected_lines(lines).write.mode("errorifexists").parquet(rejects_out)
    return emit_table(read_projects_of(lines), out)


def run_project_csv_rejects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_table(project_csv_rejects_of(load_project_csv(spark, data_dir)), out)


def run_project_csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_csv_load_audit_of(load_project_csv(spark, data_dir))


def run_successful_projects_extract(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The extract job: given ``out`` (a folder that must not exist), writes the kept lines there
    verbatim as text files."""
    kept = successful_projects_extract_of(load_project_csv(spark, data_dir))
    if out is not None:
        write_lines(kept, out, mode="errorifexists")
    return kept


def run_merge_project_snapshot(spark: SparkSession, data_dir: str, out: str | None = None,
                               rejects_out: str | None = None) -> DataFrame:
    """The merged campaigns table; given paths, writes it and quarantines the rejected lines."""
    lines = load_project_csv(spark, data_dir)
    if rejects_out is not None:
        rejected_lines(lines).write.mode("errorifexists").parquet(rejects_out)
    return emit_table(merge_project_snapshot_of(load_projects(spark, data_dir), lines), out)


def run_report_from_exports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The report from the landed export lines; without ``out``, its tables go to a new scratch folder."""
    return report_from_exports_of(load_project_csv(spark, data_dir), out or scratch_path(spark, "report-from-exports"))


def run_report_from_export_files(spark: SparkSession, exports: str, out: str) -> DataFrame:
    """The report from raw CSV files: ``exports`` is a file, a folder or a pattern."""
    return report_from_exports_of(read_numbered_lines(spark, exports), out)


def run_multiline_export_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return multiline_export_records_of(load_project_csv(spark, data_dir), out)


def run_multiline_export_files(spark: SparkSession, exports: str, out: str) -> DataFrame:
    """Records of raw CSV files (a file, a folder or a pattern) whose quoted fields may hold line breaks."""
    return multiline_export_records_of(read_numbered_lines(spark, exports), out)


def run_merge_export_files(spark: SparkSession, exports: str, table: str, quarantine_table: str | None = None) -> DataFrame:
    """Apply raw CSV files (a file, a folder or a pattern) to the catalog table ``table`` of campaigns.

    Lines that do not parse go to ``quarantine_table``, by default the table's name with ``_rejects``."""
    return merge_exports_into_table(spark, table, read_numbered_lines(spark, exports), quarantine_table or f"{table}_rejects")


def run_project_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_state_changes_of(load_projects(spark, data_dir), load_project_csv(spark, data_dir))
