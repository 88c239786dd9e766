"""TV series rating jobs over the ``ratings`` table.

``ratings`` holds one row per rated title with every field as landed text.  A row can arrive more
than once (copies share their ``title_id``).  An *episode row* has kind exactly 'TV_SERIES', a
real episode label (not NULL, empty or the text 'null') and a rating that reads as a finite
number.  A series is ``title#year`` with neither part trimmed.

Means are computed from a decimal sum and a count, so they do not depend on row order or on the
number of partitions.  One series can hold a large share of all rows; every per-series step is a
partial aggregate, and the best-episode match is a join on (series, rating) so that series is
spread over its distinct ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtally.functions.parsing import finite_double, real_episode, series_key, whole_number
from crowdtally.functions.text import tuple_line
from crowdtally.operators.relational import best_with_ties, distinct_by_key, exact_mean, rank_desc_within, top_k
from crowdtally.plans._output import emit_table, emit_tuple_lines
from crowdtally.sources.tables import RATING_COLUMNS, load_ratings, write_lines

# An episode label ending in "(#S.E)": season S and episode E as digits.
SEASON_PATTERN = r"\(#([0-9]+)\.[0-9]+\)$"


def _is_accepted() -> F.Column:
    return F.col("kind").isNotNull() & finite_double("rating").isNotNull()


def read_ratings_of(ratings: DataFrame) -> DataFrame:
    """Typed rating rows: short rows (NULL kind) and non-numeric ratings are left out."""
    return ratings.filter(_is_accepted()).select(
        "title_id", whole_number("votes").alias("votes"), finite_double("rating").alias("rating"),
        "title", "year", "genres", "kind", real_episode("episode").alias("episode"),
        series_key().alias("series"))


def rating_rejects_of(ratings: DataFrame) -> DataFrame:
    """Rows that are short or whose rating is not a finite number, all fields unchanged."""
    return ratings.filter(~_is_accepted()).select(*RATING_COLUMNS)


def episode_rows(ratings: DataFrame, with_episode: bool = True, deduplicated: bool = False) -> DataFrame:
    """Distinct episode rows as (title_id, series, [episode,] rating).

    Rows are filtered and typed before de-duplication, and only the needed columns are kept, so
    the shuffle carries no rating text and, without ``with_episode``, no episode labels.  Every
    series plan takes ``deduplicated``: pass True when ``ratings`` is already one row per
    ``title_id`` to skip that shuffle."""
    typed = (ratings.filter(F.col("kind") == F.lit("TV_SERIES"))
             .select("title_id", series_key().alias("series"), real_episode("episode").alias("episode"),
                     finite_double("rating").alias("rating"))
             .filter(F.col("episode").isNotNull() & F.col("rating").isNotNull()))
    cols = ["series", "episode", "rating"] if with_episode else ["series", "rating"]
    return typed.select("title_id", *cols) if deduplicated else distinct_by_key(typed, "title_id", *cols)


def series_episodes_of(ratings: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct episode rows as (title_id, series, episode, rating)."""
    return episode_rows(ratings, deduplicated=deduplicated)


def series_average_rating_of(ratings: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Unweighted mean episode rating per series."""
    episodes = episode_rows(ratings, with_episode=False, deduplicated=deduplicated)
    return episodes.groupBy("series").agg(exact_mean("rating").alias("avg_rating"))


def best_episodes_of(ratings: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Every episode row at its series' best rating, ties kept, one row each."""
    best = best_with_ties(series_episodes_of(ratings, deduplicated), "series", "rating")
    return best.select("series", "title_id", "episode", "best_rating")


def series_summary_of(ratings: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per series: the '|'-joined, code-point-sorted labels of every episode at the best rating,
    that rating and the mean rating."""
    episodes = series_episodes_of(ratings, deduplicated)
    stats = episodes.groupBy("series").agg(F.max("rating").alias("best_rating"),
                                           exact_mean("rating").alias("avg_rating"))
    tied = episodes.join(stats, (episodes["series"] == stats["series"])
                         & (episodes["rating"] == stats["best_rating"])).drop(stats["series"])
    return tied.groupBy("series").agg(
        F.array_join(F.sort_array(F.collect_list("episode")), "|").alias("best_episodes"),
        F.max("best_rating").alias("best_rating"), F.max("avg_rating").alias("avg_rating"))


def season_of() -> F.Column:
    """The season number in an episode label, else NULL."""
    digits = F.regexp_extract(F.col("episode"), SEASON_PATTERN, 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def series_episode_counts_of(ratings: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Episodes and distinct season numbers per series, longest-running first."""
    counts = series_episodes_of(ratings, deduplicated).groupBy("series").agg(
        F.count(F.lit(1)).alias("n_episodes"), F.count_distinct(season_of()).alias("n_seasons"))
    return counts.orderBy(F.desc("n_episodes"), F.asc("series"))


def top_rated_series_of(ratings: DataFrame, k: int = 20, min_episodes: int = 10,
                        deduplicated: bool = False) -> DataFrame:
    """The ``k`` best series by mean rating among those with ``min_episodes`` or more."""
    stats = episode_rows(ratings, with_episode=False, deduplicated=deduplicated).groupBy("series").agg(
        F.count(F.lit(1)).alias("n_episodes"), exact_mean("rating").alias("avg_rating"))
    return top_k(stats.filter(F.col("n_episodes") >= min_episodes), k,
                 [F.desc("avg_rating"), F.desc("n_episodes"), F.asc("series")])


def _season_means(ratings: DataFrame, deduplicated: bool) -> DataFrame:
    return (series_episodes_of(ratings, deduplicated).withColumn("season", season_of())
            .filter(F.col("season").isNotNull())
            .groupBy("series", "season").agg(F.count(F.lit(1)).alias("n_episodes"),
                                             exact_mean("rating").alias("avg_rating")))


def season_rating_trend_of(ratings: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Mean rating per (series, season) and its change from the season before, to spot decline.

    The season before is the next lower one with episodes; a series' first season has no change."""
    before = F.lag("avg_rating").over(Window.partitionBy("series").orderBy("season"))
    return _season_means(ratings, deduplicated).withColumn("change", F.round(F.col("avg_rating") - before, 9))


def season_averages_of(ratings: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Mean rating per (series, season), with the best season(s) of each series flagged.

    The flag is a window over the per-season rows, a handful per series."""
    seasons = _season_means(ratings, deduplicated)
    best = F.max("avg_rating").over(Window.partitionBy("series"))
    return seasons.withColumn("is_best", F.col("avg_rating") == best)


def rating_histogram_of(ratings: DataFrame) -> DataFrame:
    """Rated titles per (kind, rating value)."""
    rows = distinct_by_key(ratings, "title_id", "kind", "rating")
    typed = rows.select("kind", finite_double("rating").alias("rating"))
    return (typed.filter(F.col("kind").isNotNull() & F.col("rating").isNotNull())
            .groupBy("kind", "rating").agg(F.count(F.lit(1)).alias("n")))


def series_rating_spread_of(ratings: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Lowest, highest and sample standard deviation of episode ratings per series."""
    return episode_rows(ratings, with_episode=False, deduplicated=deduplicated).groupBy("series").agg(
        F.count(F.lit(1)).alias("n_episodes"), F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"), F.stddev_samp("rating").alias("stddev_rating"))


def approx_series_median_rating_of(ratings: DataFrame, accuracy: int = 10000,
                                   deduplicated: bool = False) -> DataFrame:
    """Approximate median rating per series from a mergeable quantile summary (rank error about
    1/accuracy), so even the largest series costs one partial aggregate."""
    return episode_rows(ratings, with_episode=False, deduplicated=deduplicated).groupBy("series").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"))


def series_rank_by_year_of(ratings: DataFrame) -> DataFrame:
    """Rank of each series' mean rating within its start year (1, 1, 3 on ties).

    Ranked from a global sort rather than a per-year window, so a year holding a large share of
    all series is not ranked in one task."""
    typed = (ratings.filter((F.col("kind") == F.lit("TV_SERIES")) & real_episode("episode").isNotNull())
             .select("title_id", "title", "year", finite_double("rating").alias("rating"))
             .filter(F.col("rating").isNotNull()))
    episodes = distinct_by_key(typed, "title_id", "title", "year", "rating")
    stats = episodes.groupBy("title", "year").agg(F.count(F.lit(1)).alias("n_episodes"),
                                                  exact_mean("rating").alias("avg_rating"))
    per_series = stats.select("year", series_key().alias("series"), "n_episodes", "avg_rating")
    ranked = rank_desc_within(per_series, "year", "avg_rating", "series")
    return ranked.select("year", "series", "n_episodes", "avg_rating", "rank")


def series_summary_lines_of(ratings: DataFrame) -> DataFrame:
    """The series summary as '(series,episodes,best,avg)' text, no quoting or escaping."""
    summary = series_summary_of(ratings)
    return summary.select(tuple_line(F.col("series"), F.col("best_episodes"),
                                     shortest_double_text(F.col("best_rating")),
                                     shortest_double_text(F.col("avg_rating"))).alias("value"))


def shortest_double_text(c: F.Column) -> F.Column:
    """Shortest decimal text that reads back as the same double, always with a decimal point.

    Spark renders doubles with Java's shortest-digits rule; values in scientific notation keep
    their exponent.  A whole number gains '.0'.
    """
    text = c.cast("string")
    return F.when(c.isNull(), F.lit(None)).when(text.rlike(r"[.EeNI]"), text).otherwise(F.concat(text, F.lit(".0")))


# --- jobs -----------------------------------------------------------------------------------

def run_read_ratings(spark: SparkSession, data_dir: str, out: str | None = None,
                     rejects_out: str | None = None) -> DataFrame:
    """Typed ratings; given ``rejects_out``, the rejected rows are quarantined there."""
    ratings = load_ratings(spark, data_dir)
    if rejects_out is not None:
        rating_rejects_of(ratings).write.mode("errorifexists").parquet(rejects_out)
    return emit_table(read_ratings_of(ratings), out)


def run_rating_rejects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_table(rating_rejects_of(load_ratings(spark, data_dir)), out)


def run_series_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_episodes_of(load_ratings(spark, data_dir))


def run_series_average_rating(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The series-average job; given ``out``, writes '(series,avg)' lines there."""
    return emit_tuple_lines(series_average_rating_of(load_ratings(spark, data_dir)), out,
                            ["series", "avg_rating"])


def run_series_summary(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The series-summary job; given ``out``, writes '(series,episodes,best,avg)' lines there."""
    summary = series_summary_of(load_ratings(spark, data_dir))
    if out is not None:
        write_lines(summary.select(tuple_line(
            F.col("series"), F.col("best_episodes"), shortest_double_text(F.col("best_rating")),
            shortest_double_text(F.col("avg_rating"))).alias("value")), out)
    return summary.select("series", "best_episodes", "best_rating", "avg_rating")


def run_best_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_episodes_of(load_ratings(spark, data_dir))


def run_series_episode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_episode_counts_of(load_ratings(spark, data_dir))


def run_top_rated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_series_of(load_ratings(spark, data_dir))


def run_season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_averages_of(load_ratings(spark, data_dir))


def run_season_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_rating_trend_of(load_ratings(spark, data_dir))


def run_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram_of(load_ratings(spark, data_dir))


def run_series_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_rating_spread_of(load_ratings(spark, data_dir))


def run_approx_series_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_series_median_rating_of(load_ratings(spark, data_dir))


def run_series_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_rank_by_year_of(load_ratings(spark, data_dir))


def run_series_summary_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Given ``out``, writes the lines there as text files."""
    lines = series_summary_lines_of(load_ratings(spark, data_dir))
    if out is not None:
        write_lines(lines, out)
    return lines
