"""Table-level cleaning steps: each takes a DataFrame and returns it with cleaned columns.

They apply the column rules of ``crowdtally.functions`` to named columns, so a job can clean
whatever table it reads without repeating expressions.  All of them are projections: no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtally.functions.parsing import duration_bucket, finite_double, landed_date, series_key, whole_units
from crowdtally.functions.text import space_tokens
from crowdtally.operators.relational import exact_mean


def cast_numbers(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast text columns to numeric types, e.g. ``{"rating": "double", "backers": "bigint"}``.

    The text is trimmed first.  Only finite numbers in decimal spelling count: '7.5f', '0x1p3' and
    'NaN' do not.  Lenient mode gives NULL for text that is not a number of that type; strict mode
    fails the job instead.
    """
    def cast(name: str, to: str) -> Column:
        text = F.trim(F.col(name))
        number = F.when(finite_double(text).isNotNull(), text.try_cast(to))
        if strict:
            message = F.format_string(f"{name} is not a number of type {to}: %s", text)
            number = F.when(text.isNull() | number.isNotNull(), number).otherwise(F.raise_error(message).cast(to))
        return number.alias(name)

    return df.withColumns({name: cast(name, to) for name, to in types.items()})


def whole_unit_columns(df: DataFrame, cols: Sequence[str], default: int | None = 0) -> DataFrame:
    """Round the text columns ``cols`` half up to whole numbers (bigint); unreadable text gives
    ``default``."""
    return df.withColumns({c: whole_units(c, default) for c in cols})


def clean_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn the text columns ``cols`` into dates: the text before the first space, as
    year-month-day or day-month-year, only when it is a real calendar date."""
    return df.withColumns({c: landed_date(c) for c in cols})


def with_duration_bucket(df: DataFrame, start: str, end: str, days: int = 30,
                         name: str = "duration_bucket") -> DataFrame:
    """Add the whole ``days``-long periods between the date columns ``start`` and ``end``."""
    return df.withColumn(name, duration_bucket(start, end, days))


def filter_state(df: DataFrame, state: str, column: str = "state") -> DataFrame:
    """Rows whose ``column`` equals ``state`` exactly (case and spaces count); pushed to the
    scan when ``column`` is stored."""
    return df.filter(F.col(column) == F.lit(state))


def mean_by(df: DataFrame, keys: Sequence[str], value: str, name: str = "mean") -> DataFrame:
    """Mean of ``value`` per key, from a decimal sum and a count (order independent)."""
    return df.groupBy(*keys).agg(exact_mean(value).alias(name))


def sort_desc(df: DataFrame, by: str, ties: Sequence[str] = ()) -> DataFrame:
    """Global sort, largest ``by`` first, ties in ascending ``ties`` order (range-partitioned)."""
    return df.orderBy(F.desc(by), *[F.asc(t) for t in ties])


def sort_asc(df: DataFrame, by: str, ties: Sequence[str] = ()) -> DataFrame:
    """Global sort, smallest ``by`` first, ties in ascending ``ties`` order (range-partitioned)."""
    return df.orderBy(F.asc(by), *[F.asc(t) for t in ties])


def with_series_key(df: DataFrame, title: str = "title", year: str = "year", name: str = "series") -> DataFrame:
    """Add the series key ``title#year`` (neither part trimmed)."""
    return df.withColumn(name, series_key(title, year))


def with_tokens(df: DataFrame, column: str = "value", name: str = "tokens") -> DataFrame:
    """Add the space-separated tokens of ``column`` as an array (see ``functions.space_tokens``)."""
    return df.withColumn(name, space_tokens(column))


def explode_tokens(df: DataFrame, column: str = "value", name: str = "token",
                   position: str | None = None) -> DataFrame:
    """One row per token of ``column``; with ``position``, also its 1-based place in the line.
    Other columns are kept; a line of only spaces gives no row."""
    others = [c for c in df.columns if c != column]
    if position is None:
        return df.select(*others, F.explode(space_tokens(column)).alias(name))
    exploded = df.select(*others, F.posexplode(space_tokens(column)).alias("_pos", name))
    return exploded.withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos")
