"""Reading raw text files: numbered lines, and the landed table shapes built from them.

The jobs read landed tables.  This module builds those tables from raw files, for data that
arrives as CSV exports, tab-separated rating dumps or plain text:

* ``read_numbered_lines`` -- (file, line_no, value) for every line of every file, the shape of
  ``project_csv`` and ``text_lines``;
* ``projects_from_export_lines`` -- the ``projects`` table from CSV export lines;
* ``ratings_from_tsv_lines`` -- the ``ratings`` table from tab-separated lines.

Line numbers are exact and need no single task per file.  Spark splits large files into blocks;
each row knows its file and the start of its block, and rows of one block are consecutive in
their partition.  One row per block (its line count) gives every block its offset within the
file.  That table is stored first, so Spark knows its size when it joins it back: it is broadcast
while it is below the session's limit.  A plain file scan puts every row in the same
partition at the same place on every run, so the numbering survives re-run tasks without
writing the lines out first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtally.session import scratch_path
from crowdtally.sources.project_csv import accepted_records, latest_records
from crowdtally.sources.tables import PROJECT_COLUMNS, RATING_COLUMNS


def read_numbered_lines(spark: SparkSession, path: str, file_col: str = "file") -> DataFrame:
    """Every line of the text files at ``path`` as (``file_col``, line_no, value), line_no
    counting from 1 in each file.  Empty lines are kept; line terminators are not."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        "value", F.monotonically_increasing_id().alias("_row"))
    blocks = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    path = scratch_path(spark, "file-blocks")
    offsets.select("_file", "_block", "_offset", "_first").write.parquet(path)
    numbered = raw.join(spark.read.parquet(path), ["_file", "_block"])
    return numbered.select(F.col("_file").alias(file_col),
                           (F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1)).alias("line_no"),
                           "value")


def projects_from_export_lines(lines: DataFrame) -> DataFrame:
    """The ``projects`` table (id and 14 text fields) from CSV export lines; headers, empty and
    malformed lines are left out (see ``project_csv.rejected_lines`` for the latter).  Of a campaign
    in several exports, the newest record counts: the jobs take rows with one id as copies."""
    return latest_records(accepted_records(lines)).select(*PROJECT_COLUMNS)


def ratings_from_tsv_lines(lines: DataFrame) -> DataFrame:
    """The ``ratings`` table from tab-separated lines: field i of each line, NULL past the end of
    a short line, text kept exactly."""
    parts = F.split(F.col("value"), "\t", -1)
    return lines.select(*[F.get(parts, i).alias(c) for i, c in enumerate(RATING_COLUMNS)])


def land_tables(spark: SparkSession, out_dir: str, csv_exports: str | None = None,
                rating_dumps: str | None = None, text_files: str | None = None) -> list[str]:
    """Write the landed tables the jobs read into ``out_dir`` from raw files, and return the
    names written: ``project_csv`` and ``projects`` from CSV exports, ``ratings`` from
    tab-separated dumps, ``text_lines`` from text files.  Existing tables are never replaced."""
    root = out_dir.rstrip("/")
    written = []

    def write(df: DataFrame, name: str) -> None:
        df.write.mode("errorifexists").parquet(f"{root}/{name}.parquet")
        written.append(name)

    if csv_exports is not None:
        write(read_numbered_lines(spark, csv_exports), "project_csv")
        write(projects_from_export_lines(spark.read.parquet(f"{root}/project_csv.parquet")), "projects")
    if rating_dumps is not None:
        write(ratings_from_tsv_lines(read_numbered_lines(spark, rating_dumps)), "ratings")
    if text_files is not None:
        write(read_numbered_lines(spark, text_files, file_col="source"), "text_lines")
    return written
