"""Small helpers that let a job optionally write its result before returning it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from crowdtally.sources.tables import write_tuples


def emit_table(df: DataFrame, out: str | None, order: Sequence[Column | str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``out`` (which must not exist) and return the written table,
    re-ordered by ``order`` when the result has a defined order.  Without ``out``, return ``df``."""
    if out is None:
        return df
    df.write.mode("errorifexists").parquet(out)
    back = df.sparkSession.read.parquet(out)
    return back.orderBy(*order) if order else back


def emit_tuple_lines(df: DataFrame, out: str | None, cols: Sequence[str]) -> DataFrame:
    """Write ``df`` as '(a,b,...)' text lines to ``out`` in the row order of ``df`` and return
    ``df``.  Without ``out``, only return ``df``."""
    if out is not None:
        write_tuples(df, out, list(cols))
    return df
