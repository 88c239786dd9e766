"""Scalar rules of the text-field parsers, on small hand-made columns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from crowdtally.functions import (
    cents,
    duration_bucket,
    finite_double,
    landed_date,
    real_episode,
    series_key,
    source_kind,
    space_tokens,
    tuple_line,
    whole_number,
    whole_units,
)


def _column(spark, values, fn, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_whole_units_rounds_half_toward_plus_infinity(spark):
    values = ["2.5", "-2.5", "0.495", "1e3", " 7 ", "16777217", "1000.50", "12.0", "1.2e+03",
              "abc", "", "NaN", "Infinity", "n/a", None]
    expected = [3, -2, 0, 1000, 7, 16777217, 1001, 12, 1200, 0, 0, 0, 0, 0, 0]
    assert _column(spark, values, whole_units) == expected


def test_rounding_looks_at_every_digit(spark):
    values = ["2.4999999999", "2.49999999999999999999999", "-2.5000000000000000000001", "2.50000000000000000000000", "24.9999999999999999999e-1", "9223372036854775807"]
    assert _column(spark, values, whole_units) == [2, 2, -3, 3, 2, 9223372036854775807]
    assert _column(spark, ["1.004999999", "1.00499999999999999999999", "1.005", "-1.005"], cents) == [Decimal("1.00"), Decimal("1.00"), Decimal("1.01"), Decimal("-1.00")]


def test_whole_units_without_default_keeps_null(spark):
    assert _column(spark, ["x", "3.5"], lambda c: whole_units(c, default=None)) == [None, 4]


def test_cents_rounds_half_up_and_rejects_non_numbers(spark):
    values = ["1000.555", " 12 ", "1.5e2", "NaN", "", None, "0.004"]
    expected = [Decimal("1000.56"), Decimal("12.00"), Decimal("150.00"), None, None, None, Decimal("0.00")]
    assert _column(spark, values, cents) == expected


def test_landed_date_accepts_two_orders_and_real_dates_only(spark):
    values = ["2017-02-15", "2017-02-15 10:00:00", "15-02-2017", "15-2-2017 7:30", "2017-2-5",
              "31-02-2017", "unknown", "1000", "02017-01-01", " 2017-01-01", "2017/02/15", None,
              "1970-01-01 01:00:00"]
    d = dt.date(2017, 2, 15)
    expected = [d, d, d, d, dt.date(2017, 2, 5), None, None, None, None, None, None, None,
                dt.date(1970, 1, 1)]
    assert _column(spark, values, landed_date) == expected


def test_duration_bucket_truncates_toward_zero(spark):
    df = spark.createDataFrame([(n,) for n in [29, 30, 59, 60, -29, -30, -59, None]], "n int")
    start = F.lit(dt.date(2017, 1, 1))
    end = F.when(F.col("n").isNotNull(), F.date_add(start, F.col("n")))
    got = [r[0] for r in df.select(duration_bucket(start, end)).collect()]
    assert got == [0, 1, 1, 2, 0, -1, -1, 0]


def test_finite_double(spark):
    values = ["7.5", " 0.0 ", "", "n/a", "NaN", "-", "Infinity", "-Infinity", "10", None]
    assert _column(spark, values, finite_double) == [7.5, 0.0, None, None, None, None, None, None, 10.0, None]


def test_whole_number(spark):
    assert _column(spark, ["123", "-4", "+5", "1.0", "", "x1", None, "99999999999999999999"],
                   whole_number) == [123, -4, 5, None, None, None, None, None]


def test_space_tokens_split_rules(spark):
    lines = ["a b a", "A a,", " b", "a  b  ", "", "   ", "a\tb", "x y z"]
    got = _column(spark, lines, space_tokens)
    assert got == [["a", "b", "a"], ["A", "a,"], ["", "b"], ["a", "", "b"], [""], [], ["a\tb"],
                   ["x y", "z"]]


def test_space_tokens_match_python_split(spark):
    # Python's str.split(" ") keeps trailing empties; the job's rule drops them.
    lines = ["", " ", "  a", "a ", "a  ", " a b  c ", "\t", "   "]
    expected = []
    for line in lines:
        if line == "":
            expected.append([""])
        elif line.rstrip(" ") == "":
            expected.append([])
        else:
            expected.append(line.rstrip(" ").split(" "))
    assert _column(spark, lines, space_tokens) == expected


def test_episode_series_and_source_helpers(spark):
    assert _column(spark, ["Pilot", "", "null", None], real_episode) == ["Pilot", None, None, None]
    df = spark.createDataFrame([("Harbor ", "2001")], "title string, year string")
    assert df.select(series_key()).first()[0] == "Harbor #2001"
    assert _column(spark, ["text/updates/a.txt", "a/b", "plain", "a/b/c/d"], source_kind) == \
        ["updates", "a/b", "plain", "b"]


def test_tuple_line_writes_null_and_keeps_commas(spark):
    df = spark.createDataFrame([("a,b", 3), (None, 4)], "k string, v bigint")
    got = [r[0] for r in df.select(tuple_line("k", "v")).collect()]
    assert got == ["(a,b,3)", "(null,4)"]
