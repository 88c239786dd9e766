"""Readers and writers: landed Parquet tables, campaign CSV export lines, text and tuple lines."""

from crowdtally.sources.project_csv import (
    HEADER_LINE,
    accepted_records,
    classify_lines,
    rejected_lines,
    typed_projects,
)
from crowdtally.sources.raw_files import (
    land_tables,
    projects_from_export_lines,
    ratings_from_tsv_lines,
    read_numbered_lines,
)
from crowdtally.sources.tables import (
    PROJECT_COLUMNS,
    RATING_COLUMNS,
    load_project_csv,
    load_projects,
    load_ratings,
    load_table,
    load_text_lines,
    read_lines,
    table_path,
    write_lines,
    write_table,
    write_tuples,
)

__all__ = [
    "HEADER_LINE", "accepted_records", "classify_lines", "rejected_lines", "typed_projects",
    "PROJECT_COLUMNS", "RATING_COLUMNS", "load_project_csv", "load_projects", "load_ratings",
    "load_table", "load_text_lines", "read_lines", "table_path", "write_lines", "write_table",
    "write_tuples", "land_tables", "projects_from_export_lines", "ratings_from_tsv_lines", "read_numbered_lines",
]
