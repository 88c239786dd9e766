"""Run a DuckDB SQL file on DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

PACKAGE_DIR = Path(__file__).resolve().parent.parent / "crowdtally"
SQL_DIRS = [PACKAGE_DIR / "plans", PACKAGE_DIR / "streaming"]
TABLES = ["projects", "project_csv", "ratings", "text_lines"]


def duckdb_query_names() -> list[str]:
    return sorted(p.stem for d in SQL_DIRS for p in d.glob("*.sql"))


def sql_text(name: str) -> str:
    return next(d / f"{name}.sql" for d in SQL_DIRS if (d / f"{name}.sql").exists()).read_text()


def duckdb_rows(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cur = con.execute(sql_text(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()[:10] if isinstance(v, dt.date) and not isinstance(v, dt.datetime) else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(spark_df, data_dir: str, name: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(data_dir, name)
    got_cols = spark_df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return False, f"columns differ: {got_cols} vs {cols}"
    got = normalized(spark_df.collect())
    want = normalized(expected)
    if got == want:
        return True, f"{len(got)} rows"
    missing = [r for r in want if r not in set(got)][:3]
    extra = [r for r in got if r not in set(want)][:3]
    return False, f"spark {len(got)} vs duckdb {len(want)}; missing {missing}; extra {extra}"
