"""Which words belong together, and which ones tell a text file apart from the others.

Words are those of the normalized word count.  Counts are reduced before they are joined, so a word
that makes up a large share of all text is one row among the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.operators.relational import top_k_per_group
from crowdtally.plans._output import emit_table
from crowdtally.plans.words import normalized_words
from crowdtally.session import checkpoint_root
from crowdtally.sources.tables import load_text_lines

MIN_PAIRS = 5
MIN_SCORE = 3.84  # pairs of unrelated words exceed it in 5 of 100 cases
KEYWORDS = 10
MAX_COMMON_WORDS = 200_000  # small enough to send to every task
MAX_COMMON_CHARS = 50


def word_pairs_of(lines: DataFrame, min_pairs: int = MIN_PAIRS, min_score: float = MIN_SCORE) -> DataFrame:
    """Successive words of a line that follow each other more often than chance, by log-likelihood ratio."""
    checkpoint_root(lines.sparkSession)
    words = lines.select(normalized_words(F.col("value")).alias("words")).where(F.size("words") > 1)
    rest = F.slice("words", F.lit(2), F.size("words") - 1)
    pairs = words.select(F.inline(F.arrays_zip(F.slice("words", F.lit(1), F.size("words") - 1).alias("first_word"), rest.alias("second_word"))))
    counts = pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("n")).checkpoint()
    firsts = counts.groupBy("first_word").agg(F.sum("n").alias("n_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("n").alias("n_second"))
    common = counts.where(F.col("n") >= min_pairs).join(firsts, "first_word").join(seconds, "second_word")
    total = F.lit(counts.select(F.sum("n")).first()[0])

    def part(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (row * column / total))).otherwise(0.0)

    n, row, column = F.col("n"), F.col("n_first"), F.col("n_second")
    score = 2 * (part(n, row, column) + part(row - n, row, total - column)
                 + part(column - n, total - row, column) + part(total - row - column + n, total - row, total - column))
    scored = common.select("first_word", "second_word", "n", score.alias("score"), (row * column / total).alias("expected"))
    return scored.where((F.col("n") > F.col("expected")) & (F.col("score") >= min_score)).drop("expected")


def source_keywords_of(lines: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` words of each source that are frequent in it and rare among the other sources."""
    checkpoint_root(lines.sparkSession)
    words = lines.select("source", F.explode(normalized_words(F.col("value"))).alias("word"))
    counts = words.groupBy("source", "word").agg(F.count("*").alias("n")).checkpoint()
    holders = counts.groupBy("word").agg(F.count("*").alias("n_sources")).checkpoint()
    sources = counts.select(F.count_distinct("source")).first()[0]
    telling = _with_holders(counts, holders).where(F.col("n_sources") < sources)
    scored = telling.select("source", "word", "n", (F.col("n") * F.log(F.lit(float(sources)) / F.col("n_sources"))).alias("score"))
    return top_k_per_group(scored, ["source"], k, [F.desc(F.round("score", 9)), F.asc("word")]).select("source", "rank", "word", "n", "score")


def _with_holders(counts: DataFrame, holders: DataFrame, max_common: int = MAX_COMMON_WORDS) -> DataFrame:
    """``counts`` (a row per source and word) with the ``n_sources`` that hold the word.

    Most rows belong to common words, whose ``n_sources`` go to where the counts are.  A word is common if it has
    at least one in ``max_common`` of all rows, so at most ``max_common`` words are, however much text there is.
    Only the rows of the other words are shuffled.
    """
    rows = holders.select(F.sum("n_sources")).first()[0] or 0
    is_common = (F.col("n_sources") >= rows / max_common) & (F.length("word") <= MAX_COMMON_CHARS)
    common = F.broadcast(holders.where(is_common))
    return counts.join(common, "word").unionByName(counts.join(common, "word", "left_anti").join(holders.where(~is_common), "word"))


def run_word_pairs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_table(word_pairs_of(load_text_lines(spark, data_dir)), out)


def run_source_keywords(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_table(source_keywords_of(load_text_lines(spark, data_dir)), out)
