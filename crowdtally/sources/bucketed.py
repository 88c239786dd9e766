"""A table of one row per key, kept in buckets of keys, so that an update writes only the buckets it changes.

The rows of bucket b lie in ``<root>/rows/version=<v>/bucket=<b>``, and ``<root>/commits`` says which
version of each bucket counts.  An update writes the changed buckets to a new version and then adds
one small commit, so readers see all of it or nothing, and a stop part-way leaves the table as it
was.  Nothing is changed in place or removed.  One writer at a time.

``update_buckets`` writes the changed buckets anew.  ``add_to_buckets`` writes only the new rows and
lets a bucket consist of several versions, so a key can have several rows, which readers merge.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64
MOST_PARTS = 8
Merge = Callable[[DataFrame], DataFrame]
_COMMITS = "number bigint, bucket int, version string, buckets int"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _commits(spark: SparkSession, root: str) -> dict[int, tuple[int, str, int]]:
    """Number, versions (comma-joined) and bucket count of each bucket's newest commit: one row per bucket."""
    newest = spark.read.schema(_COMMITS).parquet(f"{root}/commits").groupBy("bucket").agg(F.max(F.struct("number", "version", "buckets")).alias("c"))
    return {r["bucket"]: tuple(r["c"]) for r in newest.collect()}


def _commit(spark: SparkSession, root: str, number: int, versions: dict[int, str], buckets: int) -> None:
    rows = [(number, b, version, buckets) for b, version in versions.items()]
    spark.createDataFrame(rows, _COMMITS).coalesce(1).write.mode("append").parquet(f"{root}/commits")


def _write(df: DataFrame, root: str, key: str, buckets: int, merge: Merge | None = None) -> tuple[str, DataFrame]:
    """Write ``df`` as a new version; returns it as read back, with its ``bucket``.

    ``merge`` gets the rows dealt out by ``bucket``: grouping by it and the key shuffles nothing again.
    """
    version = uuid.uuid4().hex[:16]
    path = f"{root}/rows/version={version}"
    dealt = df.withColumn("bucket", _bucket(key, buckets)).repartition("bucket")
    (merge(dealt) if merge else dealt).select(*df.columns, "bucket").write.partitionBy("bucket").parquet(path)
    return version, df.sparkSession.read.schema(f"{df._jdf.schema().toDDL()}, bucket int").parquet(path)


def create_buckets(df: DataFrame, root: str, key: str, buckets: int = BUCKETS, merge: Merge | None = None) -> DataFrame:
    """Start a bucketed table at ``root`` with the rows of ``df``, which must have one row per ``key``.

    Otherwise ``merge`` makes them one, as in ``add_to_buckets``.
    """
    if path_exists(df.sparkSession, f"{root}/commits"):
        raise FileExistsError(f"{root} holds a bucketed table already")
    version, _ = _write(df, root, key, buckets, merge)
    _commit(df.sparkSession, root, 1, dict.fromkeys(range(buckets), version), buckets)
    return read_buckets(df.sparkSession, root, df._jdf.schema().toDDL())


def read_buckets(spark: SparkSession, root: str, schema: str, only: Iterable[int] | None = None) -> DataFrame:
    """The current rows, or those of the buckets in ``only``; only current folders are listed."""
    commits = _commits(spark, root)
    wanted = sorted(commits if only is None else only)
    folders = [f"{root}/rows/version={version}/bucket={b}" for b in wanted for version in commits[b][1].split(",")]
    there = [f for f in folders if path_exists(spark, f)]  # a bucket without rows has no folder
    return spark.read.schema(schema).parquet(*there) if there else spark.createDataFrame([], schema)


def rows_beside(changes: DataFrame, root: str, key: str, schema: str) -> DataFrame:
    """The stored rows of the buckets that hold, or would hold, the keys of ``changes``."""
    buckets = next(iter(_commits(changes.sparkSession, root).values()))[2]
    touched = [r[0] for r in changes.select(_bucket(key, buckets)).distinct().collect()]  # at most ``buckets`` rows
    return read_buckets(changes.sparkSession, root, schema, touched)


def _digests(rows: DataFrame) -> dict[int, tuple]:
    """Number of rows and two sums of their hashes per ``bucket``; only these sums are shuffled."""
    cols = [c for c in rows.columns if c != "bucket"]
    values = [*cols, *(F.isnull(c) for c in cols)]  # a hash passes over nulls
    sums = [F.sum(h.cast("decimal(20,0)")) for h in (F.xxhash64(*values), F.xxhash64(F.lit("second"), *values))]
    return {r[0]: tuple(r[1:]) for r in rows.groupBy("bucket").agg(F.count(F.lit(1)), *sums).collect()}  # one row per bucket


def add_to_buckets(rows: DataFrame, root: str, key: str, merge: Merge, most_parts: int = MOST_PARTS) -> list[int]:
    """Lay ``rows`` beside the stored ones, which stay as they are, and return the buckets that got any.

    ``merge`` gets rows with their ``bucket`` and makes one of those that are equal in it and the key.
    Only a bucket that has ``most_parts`` versions already is read, merged and written as one.
    """
    spark, schema, commits = rows.sparkSession, rows._jdf.schema().toDDL(), _commits(rows.sparkSession, root)
    number, buckets = max(c[0] for c in commits.values()), next(iter(commits.values()))[2]
    version, added = _write(rows, root, key, buckets, merge)
    touched = sorted(r[0] for r in added.select("bucket").distinct().collect())  # at most ``buckets`` rows
    versions = {b: f"{commits[b][1]},{version}" for b in touched}
    full = [b for b in touched if versions[b].count(",") >= most_parts]
    if full:
        stored = read_buckets(spark, root, schema, full).unionByName(added.where(F.col("bucket").isin(full)).drop("bucket"))
        versions |= dict.fromkeys(full, _write(stored, root, key, buckets, merge)[0])
    if touched:
        _commit(spark, root, number + 1, versions, buckets)
    return touched


def update_buckets(changes: DataFrame, root: str, key: str, merge: Merge) -> list[int]:
    """Merge ``changes`` into the table and return the buckets that changed.

    ``merge`` gets the stored rows of the touched buckets together with the changes, and returns
    one row per key.  Applying the same changes again changes no bucket.
    """
    spark, schema = changes.sparkSession, changes._jdf.schema().toDDL()
    commits = _commits(spark, root)
    number, buckets = max(c[0] for c in commits.values()), next(iter(commits.values()))[2]
    touched = [r[0] for r in changes.select(_bucket(key, buckets)).distinct().collect()]  # at most ``buckets`` rows
    if not touched:
        return []
    stored = read_buckets(spark, root, schema, touched)
    version, merged = _write(merge(stored.unionByName(changes)).select(*changes.columns), root, key, buckets)
    before, after = _digests(stored.withColumn("bucket", _bucket(key, buckets))), _digests(merged)
    changed = sorted(b for b in after if after[b] != before.get(b))
    if changed:
        _commit(spark, root, number + 1, dict.fromkeys(changed, version), buckets)
    return changed
