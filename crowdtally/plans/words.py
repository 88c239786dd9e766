"""Word jobs over ``text_lines`` (and over campaign names).

Tokens come from splitting a line at the single space U+0020 only (see
``crowdtally.functions.text.space_tokens``): case, punctuation, tabs, no-break spaces and
Unicode form are all kept, so 'A', 'a', 'a,' and a decomposed 'café' are different tokens.

Counting is an ``explode`` and a grouped count; the most common token ('the') is a hot key, which
the map-side partial count absorbs before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtally.functions.batch import misra_gries_summaries, nfkc_series
from crowdtally.functions.parsing import successful_flag
from crowdtally.functions.text import source_kind, space_tokens
from crowdtally.operators.relational import distinct_by_key, top_k
from crowdtally.plans._output import emit_tuple_lines
from crowdtally.session import checkpoint_root
from crowdtally.sources.tables import load_projects, load_text_lines

# Letters, combining marks, decimal digits and the apostrophe make up a normalized word.
NORMALIZED_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}']+"


def tokenize_lines_of(lines: DataFrame) -> DataFrame:
    """One row per token: source, line_no, 1-based position and the exact token text."""
    return lines.select("source", "line_no", F.posexplode(space_tokens("value")).alias("pos", "token")) \
        .select("source", "line_no", (F.col("pos") + 1).alias("position"), "token")


def word_count_of(lines: DataFrame) -> DataFrame:
    """Occurrences of each token over all lines, the empty token included."""
    words = lines.select(F.explode(space_tokens("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words_of(lines: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent non-empty tokens, numbered 1..k."""
    counts = word_count_of(lines).filter(F.col("word") != F.lit(""))
    order = [F.desc("n"), F.asc("word")]
    best = top_k(counts, k, order)
    # The window runs over the k rows that the top-k step already gathered.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "n")


def word_count_per_source_of(lines: DataFrame) -> DataFrame:
    """Occurrences of each token per source file, to compare vocabularies across files; summed
    over sources they give the word count."""
    words = lines.select("source", F.explode(space_tokens("value")).alias("word"))
    return words.groupBy("source", "word").agg(F.count(F.lit(1)).alias("n"))


def line_stats_of(lines: DataFrame) -> DataFrame:
    """Per source: lines, empty lines, lines of only spaces, tokens and the longest line in code
    points."""
    value = F.col("value")
    return lines.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(value == F.lit("")).alias("n_empty"),
        F.count_if((value != F.lit("")) & (F.rtrim(value) == F.lit(""))).alias("n_blank"),
        F.sum(F.size(space_tokens(value))).cast("bigint").alias("n_tokens"),
        F.max(F.char_length(value)).cast("int").alias("max_chars"))


def name_word_count_of(projects: DataFrame) -> DataFrame:
    """Token counts over campaign names, split by whether the campaign succeeded."""
    rows = distinct_by_key(projects.filter(F.col("name").isNotNull()), "id", "name", "state")
    words = rows.select(successful_flag().alias("successful"), F.explode(space_tokens("name")).alias("word"))
    return words.groupBy("successful", "word").agg(F.count(F.lit(1)).alias("n"))


def nfkc(text: F.Column) -> F.Column:
    """Unicode NFKC normal form (Spark SQL has no built-in for it): an Arrow-batched pandas UDF."""
    return F.pandas_udf(nfkc_series, "string")(text)


def normalized_words(text: F.Column) -> F.Column:
    """The words of a text after NFKC normalization and lower-casing, in order."""
    return F.regexp_extract_all(F.lower(nfkc(text)), F.lit(NORMALIZED_WORD_PATTERN), 0)


def word_count_normalized_of(lines: DataFrame) -> DataFrame:
    """Word counts after NFKC normalization and lower-casing; words are runs of letters, marks,
    digits and apostrophes, and everything else separates them."""
    words = lines.select(F.explode(normalized_words(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_words_of(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and HyperLogLog++ distinct-token estimates per source kind."""
    tokens = lines.select(source_kind("source").alias("source_kind"),
                          F.posexplode_outer(space_tokens("value")).alias("pos", "token"))
    first_of_line = F.col("pos").isNull() | (F.col("pos") == 0)
    return tokens.groupBy("source_kind").agg(
        F.count_if(first_of_line).alias("n_lines"),
        F.approx_count_distinct("token", rsd).alias("approx_distinct"))


# --- heavy hitters in bounded memory ----------------------------------------------------------

def approx_top_words_of(lines: DataFrame, share: float = 0.005, slack: float = 0.0005) -> DataFrame:
    """Tokens making up at least ``share`` of all tokens, with estimated counts.

    Every partition keeps a bounded Misra-Gries summary (``functions.batch``) of
    k = 1 / ``slack`` counters; the summaries are merged by a grouped sum.  The merged estimate of a
    token is at most N / (k + 1) below its true count, so every token at ``share`` or above has an
    estimate of at least ``share - slack``; no token below ``share - 2 * slack`` can reach it.
    """
    checkpoint_root(lines.sparkSession)
    tokens = lines.select(space_tokens("value").alias("words"))
    counters = math.ceil(1 / slack)
    summaries = tokens.mapInArrow(misra_gries_summaries(counters), "word string, n bigint")
    # At most counters + 1 rows per partition; checkpointed so that the total below
    # and the filter read the same summaries without running the Python step twice.
    merged = summaries.groupBy("word").agg(F.sum("n").alias("n_est")).checkpoint(eager=True)
    total = merged.filter(F.col("word").isNull()).select(F.sum("n_est")).scalar()
    return (merged.filter(F.col("word").isNotNull()
                          & (F.col("n_est") >= F.lit(share - slack) * total))
            .select("word", "n_est"))


# --- jobs -----------------------------------------------------------------------------------

def run_word_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The word-count job; given ``out``, writes '(word,count)' lines there."""
    return emit_tuple_lines(word_count_of(load_text_lines(spark, data_dir)), out, ["word", "n"])


def run_tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_lines_of(load_text_lines(spark, data_dir))


def run_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_of(load_text_lines(spark, data_dir))


def run_word_count_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_per_source_of(load_text_lines(spark, data_dir))


def run_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_stats_of(load_text_lines(spark, data_dir))


def run_name_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_word_count_of(load_projects(spark, data_dir))


def run_word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_normalized_of(load_text_lines(spark, data_dir))


def run_approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_words_of(load_text_lines(spark, data_dir))


def run_approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_words_of(load_text_lines(spark, data_dir))
