"""Series figures that are kept current from new, corrected and withdrawn ratings only.

Two bucketed tables lie under one folder.  ``titles`` holds what counts of each title: its series,
episode and rating.  ``episodes`` holds how many titles there are per series, rating and episode.
A batch of changes takes the old version of each changed title out of the counts and puts the new
one in.  It writes only these changes, beside the rows that are there: the newest row of a title
holds, and counts add up.  Means and best episodes follow from the counts, so ratings can also be
taken back.

The counts are written before the titles, all at once, and know their batch.  A batch that stopped
part-way is simply applied again.  One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.functions.parsing import finite_double, real_episode, series_key
from crowdtally.operators.relational import exact_mean
from crowdtally.plans.ratings import episode_rows
from crowdtally.session import checkpoint_root
from crowdtally.sources.bucketed import BUCKETS, add_to_buckets, create_buckets, path_exists, read_buckets, rows_beside

_TITLES = "title_id string, batch bigint, series string, episode string, rating double"
_EPISODES = "part bigint, series string, rating double, episode string, batch bigint, n bigint"


def _folders(path: str) -> tuple[str, str]:
    root = path.rstrip("/")
    return f"{root}/titles", f"{root}/episodes"


def _counted(titles: DataFrame) -> DataFrame:
    """What each title adds to the counts.  A series is spread over buckets by its ratings."""
    return titles.where("series is not null").select(F.xxhash64("series", "rating").alias("part"), "series", "rating", "episode", "batch",
                                                     F.col("n").cast("bigint").alias("n"))


def _added_up(counts: DataFrame) -> DataFrame:
    """One row per series, rating and episode.  Counts of 0 stay, as they know their batch."""
    return counts.groupBy("bucket", "part", "series", "rating", "episode").agg(F.max("batch").alias("batch"), F.sum("n").alias("n"))


def start_series_figures(ratings: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Start the stored figures at ``path`` with all episodes in ``ratings``; more ``buckets`` suit larger tables."""
    spark, (titles, episodes) = ratings.sparkSession, _folders(path)
    rows = episode_rows(ratings).select("title_id", F.lit(0).cast("bigint").alias("batch"), "series", "episode", "rating")
    if not path_exists(spark, f"{titles}/commits"):
        create_buckets(rows, titles, "title_id", buckets)
    stored = read_buckets(spark, titles, _TITLES)
    create_buckets(_counted(stored.withColumn("n", F.lit(1))), episodes, "part", buckets, _added_up)


def update_series_figures(changes: DataFrame, path: str, batch: int) -> None:
    """Apply ``changes``: rows of the ratings table, new or corrected, with a ``withdrawn`` flag.

    A row replaces what was stored for its ``title_id``; a withdrawn one, or one that is no rated
    episode, takes it away.  If versions of a title differ within a batch, withdrawal wins, then the
    higher rating.  ``batch`` numbers count from 1 and never fall; a batch that failed must be applied
    again before the next one, and applying one twice changes nothing.
    """
    spark, (titles, episodes) = changes.sparkSession, _folders(path)
    checkpoint_root(spark)
    started = read_buckets(spark, episodes, _EPISODES).agg(F.max("batch")).first()[0] or 0
    finished = read_buckets(spark, titles, _TITLES).agg(F.max("batch")).first()[0] or 0
    if batch < max(started, finished, 1) or (started > finished and batch != started):
        raise ValueError(f"batch {batch} does not follow: {started} was started last, and {finished} finished")

    withdrawn = F.coalesce("withdrawn", F.lit(False))
    episode, rating = real_episode(), finite_double("rating")
    counts = ~withdrawn & (F.col("kind") == "TV_SERIES") & series_key().isNotNull() & episode.isNotNull() & rating.isNotNull()
    version = F.struct(withdrawn.alias("withdrawn"), *(F.when(counts, c).alias(name) for name, c in
                                                       (("rating", rating), ("series", series_key()), ("episode", episode))))
    known = changes.where("title_id is not null")
    new = known.groupBy("title_id").agg(F.max(version).alias("v")).select("title_id", F.struct("v.series", "v.episode", "v.rating").alias("new"))
    stored = rows_beside(known, titles, "title_id", _TITLES).select("title_id", F.struct("batch", "series", "episode", "rating").alias("old"))
    both = new.join(stored, "title_id", "left").groupBy("title_id").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    same = F.lit(True)
    for c in ("series", "episode", "rating"):
        same &= F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    # Read twice below, and the titles change in between.
    changed = both.where(~same & (F.coalesce("old.batch", F.lit(-1)) < batch)).withColumn("batch", F.lit(batch).cast("bigint")).checkpoint()

    if batch > started:
        moves = changed.select("batch", F.inline(F.array(*(F.struct(f"{v}.series", f"{v}.episode", f"{v}.rating", F.lit(n).alias("n"))
                                                           for v, n in (("new", 1), ("old", -1))))))
        add_to_buckets(_counted(moves), episodes, "part", _added_up)
    add_to_buckets(changed.select("title_id", "batch", "new.*"), titles, "title_id", _newest_titles)


def _newest_titles(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("bucket", "title_id").agg(F.max(F.struct("batch", "series", "episode", "rating")).alias("r"))
    return newest.select("bucket", "title_id", "r.*")


def series_figures(spark: SparkSession, path: str) -> DataFrame:
    """Episodes, best episodes (joined by '|', in code-point order), best and mean rating per series."""
    counts = read_buckets(spark, _folders(path)[1], _EPISODES)
    of_ratings = counts.groupBy("series", "rating").agg(F.sum("n").alias("n")).where("n > 0")
    of_series = of_ratings.groupBy("series").agg(F.sum("n").alias("n_episodes"), F.max("rating").alias("rating"), exact_mean("rating", "n").alias("avg_rating"))
    best = counts.join(of_series, ["series", "rating"]).groupBy("series", "rating", "n_episodes", "avg_rating", "episode").agg(F.sum("n").alias("n")).where("n > 0")
    labels = F.sort_array(F.flatten(F.collect_list(F.array_repeat("episode", F.col("n").cast("int")))))
    return best.groupBy("series", "n_episodes", F.col("rating").alias("best_rating"), "avg_rating").agg(F.array_join(labels, "|").alias("best_episodes")).select(
        "series", "n_episodes", "best_episodes", "best_rating", "avg_rating")
