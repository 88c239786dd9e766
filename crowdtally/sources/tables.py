"""Reading the landed tables and writing results.

Tables are Parquet files named ``<name>.parquet`` inside a data folder (local path or any Hadoop
file system URI).  Writers never collect to the driver; text writers emit one line per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.functions.text import tuple_line

# The 15 campaign fields in export order.
PROJECT_COLUMNS = [
    "id", "name", "category", "main_category", "currency", "deadline", "goal", "launched",
    "pledged", "state", "backers", "country", "usd_pledged", "usd_pledged_real", "usd_goal_real",
]
# The 8 rating fields in dump order.
RATING_COLUMNS = ["title_id", "votes", "rating", "title", "year", "genres", "kind", "episode"]

# Landed schemas: campaign fields are kept as text except the id; rating fields are all text.
PROJECTS_SCHEMA = "id bigint, " + ", ".join(f"{c} string" for c in PROJECT_COLUMNS[1:])
PROJECT_CSV_SCHEMA = "file string, line_no bigint, value string"
RATINGS_SCHEMA = ", ".join(f"{c} string" for c in RATING_COLUMNS)
TEXT_LINES_SCHEMA = "source string, line_no bigint, value string"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "projects")


def load_project_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "project_csv")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ratings")


def load_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "text_lines")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one ``value`` row per line."""
    return spark.read.text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table and return the written table read back."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The catalog table as it is now, also when another session replaced its rows."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def replace_rows(df: DataFrame, table: str) -> DataFrame:
    """Replace all rows of the catalog table ``table``, which ``df`` may read, and return the table.

    The new rows go to a new folder beside the old one, and then one catalog change points the table
    to it.  A write that stops part-way leaves the table as it was.  The old folder stays, so
    running readers can finish; remove it when none is left.
    """
    spark = df.sparkSession
    about = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    folder = f"{about['Location'].rstrip('/').rsplit('/', 1)[0]}/{table.split('.')[-1]}-{uuid.uuid4().hex[:12]}"
    df.select(*spark.table(table).columns).write.format(about["Provider"]).save(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    return current_table(spark, table)


def write_lines(df: DataFrame, path: str, column: str = "value", mode: str = "errorifexists") -> None:
    """Write one text line per row from the string column ``column``.

    A sorted ``df`` stays in order across the part files, since each task writes its own range.
    """
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_tuples(df: DataFrame, path: str, cols: list[str], mode: str = "errorifexists") -> None:
    """Write one '(a,b,...)' text line per row, fields unquoted and NULL written as 'null'.

    A sorted ``df`` stays in order across the part files."""
    write_lines(df.select(tuple_line(*cols).alias("value")), path, mode=mode)
