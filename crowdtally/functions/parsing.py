"""Column expressions that read the landed text fields.

Every function here returns a ``Column`` built only from Spark SQL functions, so the work stays in
whole-stage generated code next to the scan.  The rules:

* numbers: the text is trimmed and read as a finite decimal number (an exponent is allowed;
  ``NaN``, ``Infinity`` and other text are not numbers);
* half-up rounding goes toward plus infinity (``2.5`` gives 3, ``-2.5`` gives -2);
* dates: the text before the first space, as year-month-day or day-month-year with a four-digit
  year, and only when it is a real calendar date;
* campaign length: whole 30-day periods between launch and deadline, truncated toward zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# 20 digits before the point hold every bigint; half a unit can be added without losing a digit.
_PARSE_TYPE = "decimal(37,17)"
# Digits after the 15th say only whether a number is above or below a rounding limit: one stands for all.
_LATE_DIGITS = r"(\.[0-9]{15})[0-9]*[1-9][0-9]*"

_DECIMAL_SPELLING = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_DAY_FIRST_DATE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_number(c: Column | str) -> Column:
    """The trimmed text read as a finite decimal number, else NULL."""
    text = F.trim(_col(c))
    short = F.when(F.length(text) > 17, F.regexp_replace(text, _LATE_DIGITS, "$11")).otherwise(text)
    return short.try_cast(_PARSE_TYPE)


def whole_units(c: Column | str, default: int | None = 0) -> Column:
    """Text rounded half up to a whole number as bigint; ``default`` when it is not a number."""
    rounded = F.floor(decimal_number(c) + F.lit(Decimal("0.5"))).try_cast("bigint")
    return rounded if default is None else F.coalesce(rounded, F.lit(default).cast("bigint"))


def cents(c: Column | str, default: Decimal | int | None = None) -> Column:
    """Text rounded half up to cents as decimal(18,2); ``default`` when it is not a number."""
    value = F.floor(decimal_number(c) + F.lit(Decimal("0.005")), F.lit(2)).try_cast("decimal(18,2)")
    return value if default is None else F.coalesce(value, F.lit(Decimal(default)).cast("decimal(18,2)"))


def finite_double(c: Column | str) -> Column:
    """The trimmed text read as a finite double, else NULL ('NaN', 'Infinity', 'n/a', '' give NULL).

    Only decimal spellings count: '7.5f', '7d' and '0x1p3' are not numbers."""
    text = F.trim(_col(c))
    d = F.when(text.rlike(_DECIMAL_SPELLING), text.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def whole_number(c: Column | str) -> Column:
    """Text that is an optionally signed run of digits, as bigint; else NULL."""
    t = _col(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def landed_date(c: Column | str) -> Column:
    """The text before the first space as a real date, year-month-day or day-month-year."""
    head = F.substring_index(_col(c), " ", 1)
    return F.coalesce(
        F.when(head.rlike(_ISO_DATE), F.try_to_date(head, "yyyy-M-d")),
        F.when(head.rlike(_DAY_FIRST_DATE), F.try_to_date(head, "d-M-yyyy")),
    )


def duration_bucket(start: Column | str, end: Column | str, days: int = 30) -> Column:
    """Whole ``days``-long periods from ``start`` to ``end`` (dates), truncated toward zero; 0 if
    either date is NULL."""
    periods = F.datediff(_col(end), _col(start)).cast("bigint") / F.lit(days)
    return F.coalesce(periods.cast("bigint"), F.lit(0).cast("bigint"))


def is_successful(state: Column | str = "state") -> Column:
    """State equals 'successful' exactly: case and surrounding spaces count.

    A plain comparison, so a filter on it reaches the Parquet scan; NULL state gives NULL, which
    a filter or ``count_if`` treats as false.  Use ``successful_flag`` for an output column."""
    return _col(state) == F.lit("successful")


def successful_flag(state: Column | str = "state") -> Column:
    """``is_successful`` as a non-NULL boolean."""
    return F.coalesce(is_successful(state), F.lit(False))


def series_key(title: Column | str = "title", year: Column | str = "year") -> Column:
    """The series key ``title#year``, without trimming either part."""
    return F.concat(_col(title), F.lit("#"), _col(year))


def real_episode(episode: Column | str = "episode") -> Column:
    """The episode label, or NULL when it is NULL, empty or the text 'null'."""
    e = _col(episode)
    return F.when(e.isNotNull() & (e != F.lit("")) & (e != F.lit("null")), e)
