"""Reusable operators on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest

from crowdtally.operators import (
    best_with_ties,
    cast_numbers,
    clean_dates,
    count_by,
    dense_rank_within,
    filter_state,
    global_positions,
    mean_by,
    rank_desc_within,
    rank_within,
    share_of_total,
    sort_asc,
    sort_desc,
    sum_by,
    top_k,
    top_k_per_group,
    whole_unit_columns,
    with_duration_bucket,
)
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def scores(spark):
    rows = [("a", "x1", 3.0), ("a", "x2", 3.0), ("a", "x3", 1.0), ("b", "y1", 0.0), ("b", "y2", float("nan")),
            ("c", "z1", None)]
    return spark.createDataFrame(rows, "k string, label string, score double")


def test_casts_lenient_and_strict(spark):
    df = spark.createDataFrame([(" 7 ", "x")], "a string, b string")
    assert cast_numbers(df, {"a": "bigint", "b": "double"}).first() == (7, None)
    with pytest.raises(Exception):
        cast_numbers(df, {"b": "double"}, strict=True).collect()
    odd = spark.createDataFrame([(v,) for v in ("7.5f", "0x1p3", "NaN", "Infinity", "1e999", "1e3", None)], "a string")
    assert [r.a for r in cast_numbers(odd, {"a": "double"}).collect()] == [None] * 5 + [1000.0, None]
    assert [r.a for r in cast_numbers(odd.where("a = '1e3' or a is null"), {"a": "double"}, strict=True).collect()] == [1000.0, None]


def test_dates_units_and_buckets(spark):
    df = spark.createDataFrame([("2017-01-01 10:00", "31-01-2017", "2.5")], "l string, d string, g string")
    out = with_duration_bucket(clean_dates(whole_unit_columns(df, ["g"]), ["l", "d"]), "l", "d").first()
    assert out.l == dt.date(2017, 1, 1) and out.g == 3 and out.duration_bucket == 1


def test_grouping_and_ordering(spark, scores):
    assert {r.k: r.n for r in count_by(scores, ["k"]).collect()} == {"a": 3, "b": 2, "c": 1}
    assert {r.k: r.s for r in sum_by(scores.fillna(0.0), ["k"], "score", "s").collect()}["a"] == 7.0
    assert {r.k: r.mean for r in mean_by(scores.filter("k = 'a'"), ["k"], "score").collect()} == {"a": 7 / 3}
    best_two = top_k(scores.filter("k = 'a'"), 2, [F.desc("score"), F.asc("label")])
    assert [r.label for r in best_two.collect()] == ["x1", "x2"]
    assert [r.label for r in sort_desc(scores.filter("k = 'a'"), "score", ["label"]).collect()] == ["x1", "x2", "x3"]
    assert [r.label for r in sort_asc(scores.filter("k = 'a'"), "score", ["label"]).collect()] == ["x3", "x1", "x2"]
    assert filter_state(spark.createDataFrame([("ok",), ("OK",)], "state string"), "ok").count() == 1


def test_ranks_and_group_top_k(scores):
    clean = scores.filter("k = 'a'")
    assert sorted((r.label, r.rank) for r in dense_rank_within(clean, ["k"], [F.desc("score")]).collect()) == \
        [("x1", 1), ("x2", 1), ("x3", 2)]
    assert sorted((r.label, r.rank) for r in rank_within(clean, ["k"], [F.desc("score")]).collect()) == \
        [("x1", 1), ("x2", 1), ("x3", 3)]
    top = top_k_per_group(scores.fillna(-1.0), ["k"], 1, [F.desc("score"), F.asc("label")]).collect()
    assert sorted((r.k, r.label) for r in top) == [("a", "x1"), ("b", "y1"), ("c", "z1")]  # fillna also fills NaN


def test_best_with_ties_skips_null_and_nan(scores):
    got = sorted((r.k, r.label, r.best_score) for r in best_with_ties(scores, "k", "score").collect())
    assert got == [("a", "x1", 3.0), ("a", "x2", 3.0), ("b", "y1", 0.0)]


def test_share_of_total(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3)], "k string, v bigint")
    assert {r.k: r.pct for r in share_of_total(df, "v").collect()} == {"a": 25.0, "b": 75.0}


def test_global_positions_dense_over_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("g"), F.col("id")).repartition(13)
    got = global_positions(df, [F.desc("g"), F.asc("id")]).collect()
    assert sorted(r.position for r in got) == list(range(1, 5001))
    expected = sorted(((r.g, r.id) for r in got), key=lambda t: (-t[0], t[1]))
    assert [(r.g, r.id) for r in sorted(got, key=lambda r: r.position)] == expected


def test_rank_desc_within_matches_a_window_rank(spark):
    from pyspark.sql import Window
    rows = [(f"g{i % 3}", float((i * 7) % 5), f"s{i}") for i in range(300)]
    rows += [("hot", 1.0, f"h{i}") for i in range(200)]
    rows += [(None, 2.0, "n1"), (None, None, "n2"), ("g0", None, "n3")]
    df = spark.createDataFrame(rows, "g string, v double, s string").repartition(7)
    got = {(r.g, r.s): r.rank for r in rank_desc_within(df, "g", "v", "s").collect()}
    window = Window.partitionBy("g").orderBy(F.desc("v"))
    want = {(r.g, r.s): r.rank for r in df.withColumn("rank", F.rank().over(window)).collect()}
    assert got == want


def test_line_tables_are_read_without_a_shuffle(spark, sf001):
    from crowdtally.sources.tables import load_project_csv, load_text_lines

    for load in (load_project_csv, load_text_lines):
        assert "Exchange" not in load(spark, sf001)._jdf.queryExecution().executedPlan().toString()


def test_mean_is_exact_for_any_finite_number(spark):
    from crowdtally.operators.relational import exact_mean

    groups = {"large": [1e13, 2e13], "small": [0.0000004, 0.0000004], "digits": [1.2345678, 1.2345679], "huge": [1e200, 1e200],
              "tied": [7.1, 7.3], "even": [7.2, 7.2]}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v double")
    means = dict(df.groupBy("k").agg(exact_mean("v")).collect())
    assert means == {"large": 1.5e13, "small": 0.0000004, "digits": 1.23456785, "huge": 1e200, "tied": 7.2, "even": 7.2}


def test_series_key_and_token_steps(spark):
    from crowdtally.operators import explode_tokens, with_series_key, with_tokens
    df = spark.createDataFrame([("Harbor ", "2001", " a  b ")], "title string, year string, value string")
    assert with_series_key(df).first().series == "Harbor #2001"
    assert with_tokens(df).first().tokens == ["", "a", "", "b"]
    rows = explode_tokens(df, position="position").select("position", "token").collect()
    assert [(r.position, r.token) for r in rows] == [(1, ""), (2, "a"), (3, ""), (4, "b")]
    assert explode_tokens(df.withColumn("value", F.lit("   "))).count() == 0
