"""Bucketed tables: rows laid beside stored ones, and which buckets an update changes."""

from __future__ import annotations

from pyspark.sql import functions as F

from crowdtally.sources.bucketed import add_to_buckets, create_buckets, read_buckets, update_buckets


def test_many_additions_to_a_bucket_are_merged_into_one_version(spark, tmp_path):
    root, schema = str(tmp_path / "sums"), "id bigint, n bigint"

    def added_up(rows):
        return rows.groupBy("bucket", "id").agg(F.sum("n").alias("n"))

    create_buckets(spark.createDataFrame([(1, 1), (1, 1), (2, 5)], schema), root, "id", 1, added_up)
    stored = []
    for n in (10, 100, 1000):
        assert add_to_buckets(spark.createDataFrame([(1, n)], schema), root, "id", added_up, most_parts=2) == [0]
        stored.append(sorted(map(tuple, read_buckets(spark, root, schema).collect())))
    assert stored == [[(1, 2), (1, 10), (2, 5)], [(1, 112), (2, 5)], [(1, 112), (1, 1000), (2, 5)]]
    assert add_to_buckets(spark.createDataFrame([], schema), root, "id", added_up) == []


def test_a_value_that_moves_to_another_column_changes_its_bucket(spark, tmp_path):
    root, schema = str(tmp_path / "texts"), "id bigint, a string, b string"
    create_buckets(spark.createDataFrame([(1, "x", None)], schema), root, "id", 1)
    moved = spark.createDataFrame([(1, None, "x")], schema)
    assert update_buckets(moved, root, "id", lambda _: moved) == [0]
    assert update_buckets(moved, root, "id", lambda _: moved) == []
    assert [tuple(r) for r in read_buckets(spark, root, schema).collect()] == [(1, None, "x")]
