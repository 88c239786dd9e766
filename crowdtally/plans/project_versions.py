"""Every version of each campaign, across the campaigns table and its later exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtally.plans._output import emit_table
from crowdtally.sources.bucketed import create_buckets, path_exists, read_buckets, update_buckets
from crowdtally.sources.project_csv import accepted_records, rejected_lines
from crowdtally.sources.raw_files import read_numbered_lines
from crowdtally.sources.tables import PROJECT_COLUMNS, PROJECTS_SCHEMA, load_project_csv, load_projects

HISTORY_COLUMNS = ["id", "version", "file", "line_no", "is_current", "changed", *PROJECT_COLUMNS[1:]]
HISTORY_SCHEMA = ("id bigint, version bigint, file string, line_no bigint, is_current boolean, changed string, "
                  + PROJECTS_SCHEMA.removeprefix("id bigint, "))


def _records(records: DataFrame, file: F.Column, line_no: F.Column) -> DataFrame:
    texts = [F.nullif(F.col(c), F.lit("")).alias(c) for c in PROJECT_COLUMNS[1:]]
    return records.select("id", file.cast("string").alias("file"), line_no.cast("bigint").alias("line_no"), *texts)


def versions_of_records(records: DataFrame) -> DataFrame:
    """Number the records of each id by file and line; one that equals the record before adds no version.

    A campaign has one record for each export line that names it, and its records are put in order together.
    """
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("file"), F.asc_nulls_first("line_no"))
    differs = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(order)), F.lit(c)) for c in PROJECT_COLUMNS[1:]]
    compared = records.distinct().select("*", F.row_number().over(order).alias("at"), F.array_compact(F.array(*differs)).alias("differs"))
    kept = compared.where((F.col("at") == 1) | (F.size("differs") > 0))
    version = F.row_number().over(order).cast("bigint")
    return kept.select("*", version.alias("version"), F.lead("id").over(order).isNull().alias("is_current")).withColumn(
        "changed", F.when(F.col("version") > 1, F.array_join("differs", ","))).select(*HISTORY_COLUMNS)


def project_version_history_of(projects: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per version: where it came from, what changed, and whether it is the current one."""
    stored = _records(projects, F.lit(None), F.lit(None))
    return versions_of_records(stored.unionByName(_records(accepted_records(lines), F.col("file"), F.col("line_no"))))


def extend_history(lines: DataFrame, path: str) -> list[int]:
    """Add later exports to the history at ``path`` (a bucketed table) and return the buckets that changed.

    Only campaigns in the same buckets are read and written.  Adding the same exports again changes nothing."""
    new = _records(accepted_records(lines), F.col("file"), F.col("line_no"))
    changes = new.select([F.col(c) if c in new.columns else F.lit(None).alias(c) for c in HISTORY_COLUMNS])
    typed = changes.select(F.col("id"), F.col("version").cast("bigint"), "file", "line_no", F.col("is_current").cast("boolean"),
                           F.col("changed").cast("string"), *PROJECT_COLUMNS[1:])
    return update_buckets(typed, path, "id", lambda rows: versions_of_records(rows.select("id", "file", "line_no", *PROJECT_COLUMNS[1:])))


def current_history(spark: SparkSession, path: str) -> DataFrame:
    """The whole history at ``path``."""
    return read_buckets(spark, path, HISTORY_SCHEMA)


def run_project_version_history(spark: SparkSession, data_dir: str, out: str | None = None, rejects_out: str | None = None) -> DataFrame:
    """The history over the landed tables; given paths, writes it and quarantines lines that do not parse."""
    lines = load_project_csv(spark, data_dir)
    if rejects_out is not None:
        rejected_lines(lines).write.mode("errorifexists").parquet(rejects_out)
    return emit_table(project_version_history_of(load_projects(spark, data_dir), lines), out)


def run_extend_version_history(spark: SparkSession, exports: str, out: str) -> DataFrame:
    """Add raw CSV files (a file, a folder or a pattern) to the history at ``out``, which is started if there is none."""
    path = out.rstrip("/")
    if not path_exists(spark, f"{path}/commits"):
        create_buckets(spark.createDataFrame([], HISTORY_SCHEMA), path, "id")
    extend_history(read_numbered_lines(spark, exports), path)
    return current_history(spark, path)
