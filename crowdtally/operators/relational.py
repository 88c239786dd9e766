"""Reusable DataFrame steps: de-duplication, grouped counts and sums, means, top-k and ranks.

Scale notes that hold for every step here:

* de-duplication is a distinct over the projected columns (copies of a row share its id), so
  copies collapse in the map-side partial aggregate before the shuffle, even when one id has a
  very large number of copies;
* grouped counts and sums are partial + final hash aggregates, safe for a hot group key;
* top-k uses ``orderBy(...).limit(k)`` (``TakeOrderedAndProject``: a per-partition top-k and one
  small merge) and per-group top-k filters a ``row_number`` window, which the optimizer turns
  into a partial per-group limit before the shuffle;
* global positions and ranks within a large group come from a range-partitioned sort, never
  from a window that moves a whole group (or everything) into one task;
* ``compute_once`` keeps expensive expressions from being re-evaluated by pushed-down filters;
* nothing collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtally.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number within a partition in 33 bits


def distinct_by_key(df: DataFrame, key: str | Sequence[str], *cols: str | Column) -> DataFrame:
    """One row per key over the key and ``cols``.

    Rows that share a key are copies of each other, so the distinct rows of the projection are
    one row per key.  Selecting the needed columns first keeps the shuffle narrow, and a plain
    ``distinct`` is a hash aggregate with no buffers: copies collapse map-side, where a
    keep-one-per-key aggregate over text columns would fall back to sorting every row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.select(*keys, *cols).distinct()


def compute_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns whose (expensive) expressions are evaluated exactly once per row.

    The optimizer pushes a filter below the projection that defines the columns it tests and
    substitutes their expressions, so a regular expression or a CSV parse used by both a filter
    and the output runs again for every use.  A one-element generator is a boundary filters do
    not cross: its input is evaluated once and later steps read the result.
    """
    once = F.struct(*[c.alias(name) for name, c in cols.items()])
    return df.select("*", F.inline(F.array(once)))


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str | Column], value: str | Column, name: str) -> DataFrame:
    """64-bit (or decimal) sum of ``value`` per key."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.sum(v).alias(name))


def exact_mean(value: str | Column, weight: str | Column | None = None) -> Column:
    """Mean as a double, the same for every row order and partitioning.

    A sum of doubles depends on its order, so the values are summed as decimals, which hold every
    number of up to 20 digits before and 18 after the point exactly (10 and 17 with a ``weight``:
    how many rows a row stands for).  Groups with other numbers are averaged as doubles.
    """
    v = F.col(value) if isinstance(value, str) else value
    if weight is None:
        exact = v.try_cast("decimal(38,18)")
        total, n, plain = F.try_sum(exact), F.count(v), F.avg(v)
    else:
        w = F.col(weight) if isinstance(weight, str) else weight
        exact = v.try_cast("decimal(27,17)")
        total, n, plain = F.try_sum(exact * w.cast("decimal(10,0)")), F.sum(w), F.sum(v * w) / F.sum(w)
    fits = F.bool_and(F.coalesce(exact.cast("double") == v, v.isNull())) & total.isNotNull()
    return F.when(fits, total.cast("double") / n).otherwise(plain)


def success_counts(ok: str | Column = "ok") -> list[Column]:
    """``n_projects``, ``n_successful`` and ``success_rate`` aggregate columns."""
    flag = F.col(ok) if isinstance(ok, str) else ok
    return [
        F.count(F.lit(1)).alias("n_projects"),
        F.count_if(flag).alias("n_successful"),
        (F.count_if(flag) / F.count(F.lit(1))).alias("success_rate"),
    ]


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; the order must be total for a stable answer."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
            .filter(F.col(rank_col) <= k))


def dense_rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                      rank_col: str = "rank") -> DataFrame:
    """Dense rank (equal values share a rank, no gaps) within each group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.dense_rank().over(w).cast("bigint"))


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank") -> DataFrame:
    """Rank with gaps (1, 1, 3) within each group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w).cast("bigint"))


def share_of_total(df: DataFrame, value: str, pct_col: str = "pct") -> DataFrame:
    """Add ``100 * value / sum(value)`` as a double, NULL when the grand total is 0.

    The grand total is a scalar subquery, computed once by its own job and inlined as a
    constant: no cross join and no single-task window over the rows.
    """
    grand = df.select(F.sum(value).cast("double")).scalar()
    return df.withColumn(pct_col, F.try_divide(F.col(value).cast("double") * F.lit(100.0), grand))


def global_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Number all rows 1..N in one global ``order`` (which must be total), without gaps.

    The rows are range-partitioned and sorted, tagged with their partition and place inside it,
    and checkpointed so the numbering cannot change if a task is re-run.  Per-partition counts
    (one row per partition) give each partition its offset; that small table is broadcast.  No
    step moves all rows to one task.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_row"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = F.col("_row") - F.shiftleft(part, _ROW_BITS)
    return (tagged.join(F.broadcast(offsets.select("_part", "_offset")), part == F.col("_part"))
            .withColumn(position_col, F.col("_offset") + within + F.lit(1))
            .drop("_row", "_part", "_offset"))


def running_count(df: DataFrame, order: Sequence[Column], counted: Column, name: str) -> DataFrame:
    """Add how many ``counted`` rows come up to and including each row in one global ``order``.

    As in ``global_positions``, rows are range-partitioned, and each partition starts from the
    total of those before it; the window works on one such partition at a time.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.withColumn("_counted", counted.cast("bigint")).orderBy(*order).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_part", F.shiftright("_row", _ROW_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.groupBy("_part").agg(F.sum("_counted").alias("_total"))  # one row per partition
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    within = F.sum("_counted").over(Window.partitionBy("_part").orderBy("_row"))
    return (tagged.withColumn(name, within).join(offsets, "_part").withColumn(name, F.col(name) + F.col("_offset"))
            .drop("_counted", "_row", "_part", "_offset"))


def rank_desc_within(df: DataFrame, group: str, value: str, unique: str, rank_col: str = "rank") -> DataFrame:
    """``rank()`` of ``value``, largest first, within each ``group`` (ties share the lowest rank
    and the next rank skips: 1, 1, 3) -- without putting any group in one task.

    Rows get global positions in (group, value descending, ``unique``) order from a range
    partitioned sort, so a group with a third of all rows is spread over many tasks.  A row's
    rank is the first position of its (group, value) tie minus the first position of its group,
    plus one; both come from grouped minimums, which aggregate partially before the shuffle.
    """
    positioned = global_positions(df, [F.asc(group), F.desc(value), F.asc(unique)], "_pos")
    firsts = positioned.groupBy(group).agg(F.min("_pos").alias("_group_first"))
    ties = positioned.groupBy(group, value).agg(F.min("_pos").alias("_tie_first"))
    firsts = firsts.withColumnRenamed(group, "_g")
    ranks = (ties.join(firsts, ties[group].eqNullSafe(firsts["_g"]))
             .select(F.col(group).alias("_g"), F.col(value).alias("_v"),
                     (F.col("_tie_first") - F.col("_group_first") + F.lit(1)).alias(rank_col)))
    same = positioned[group].eqNullSafe(ranks["_g"]) & positioned[value].eqNullSafe(ranks["_v"])
    return positioned.join(ranks, same).drop("_pos", "_g", "_v")


def best_with_ties(df: DataFrame, key: str, score: str) -> DataFrame:
    """Rows whose ``score`` equals the largest ``score`` of their ``key``, with ``best_<score>``.

    The per-key maximum is a partial aggregate; rows are matched back on ``(key, score)``, so a
    key with very many rows is spread over its distinct scores instead of landing in one task.
    NULL and NaN scores never win.
    """
    clean = df.filter(F.col(score).isNotNull() & ~F.isnan(score))
    best = clean.groupBy(key).agg(F.max(score).alias(f"best_{score}"))
    return clean.join(best, (clean[key] == best[key]) & (clean[score] == best[f"best_{score}"])
                      ).drop(best[key])
