"""Quality rules whose cutoffs are chosen from labelled texts with a limit on false rejections.

Fixed rules reject very short and mostly repetitive texts.  Further rules reject texts above a
cutoff on a measure.  Each cutoff is chosen per stratum (the language) from labelled texts: starting
from the most lenient, a stricter cutoff is accepted only while an exact binomial test shows that it
rejects at most the allowed share of good texts.  The error level is divided among all measures and
strata (Bonferroni); within one of them the cutoffs are tested in a fixed order, which needs no
further correction.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.llm.tables import load, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_FALSE_REJECTION = 0.02  # of the good texts of a stratum, over all measures together
ERROR_LEVEL = 0.05          # chance that any cutoff breaks that limit
COST_OF_GOOD = 20           # rejecting this share of bad texts is worth rejecting one such share of good ones
STEPS = 100
# Measure and the value of its highest cutoff.
MEASURES = {"symbols_per_word": 5.0, "repeated_line_share": 1.0, "repeated_word_share": 1.0, "chars_per_word": 25.0}


def text_counts(text: str) -> tuple[int, ...]:
    """The ``COUNTS`` of one text."""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated, len(lines))


def count_documents(docs: DataFrame, stratum: Column | None = None) -> DataFrame:
    """(doc_id, stratum, ``COUNTS``) of every whole text; a NULL text has no words.

    The stratum is the language by default; unknown ones share a stratum.
    """
    stratum = F.col("lang") if stratum is None else stratum
    source = docs.select("doc_id", F.coalesce(stratum.cast("string"), F.lit("")).alias("stratum"), "text")
    kind = source.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_counts(t.as_py() or "") for t in batch.column(2)]
            columns = zip(*rows) if rows else [[] for _ in COUNTS]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", "stratum", *COUNTS])

    return source.mapInArrow(count, f"doc_id {kind}, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))


def _measures() -> dict[str, Column]:
    def per(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))

    return {"symbols_per_word": per("n_symbols", "n_words"), "repeated_line_share": per("n_dup_lines", "n_lines"),
            "repeated_word_share": per("n_repeat_words", "n_words"), "chars_per_word": per("word_chars", "n_words")}


def base_failed() -> Column:
    """Very short texts and those of which most words repeat."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def binomial_tail(rejected: int, n: int, share: float) -> float:
    """Chance of at most ``rejected`` of ``n`` when each is rejected with probability ``share``."""
    logs = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(share) + (n - k) * math.log1p(-share)
            for k in range(rejected + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def choose_cutoff(good: list[int], bad: list[int], max_share: float, level: float) -> int | None:
    """Step above which to reject, from histograms of good and bad texts by step; None: reject nothing."""
    n_good, n_bad = sum(good), sum(bad)
    best, worth, rejected_good, rejected_bad = None, 0.0, 0, 0
    for step in range(len(good) - 2, -1, -1):
        rejected_good += good[step + 1]
        rejected_bad += bad[step + 1]
        if not n_good or binomial_tail(rejected_good, n_good, max_share) > level:
            break
        gain = rejected_bad / max(n_bad, 1) - COST_OF_GOOD * rejected_good / n_good
        if gain > worth:
            best, worth = step, gain
    return best


def fit_cutoffs(counted: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                error_level: float = ERROR_LEVEL) -> DataFrame:
    """One row for each stratum with a cutoff per measure, NULL where none is safe or useful.

    All labelled texts that pass the fixed rules count; a missing label does not.  What is gathered
    are histograms of ``STEPS`` + 1 steps per stratum and measure.
    """
    labelled = (counted.where(~base_failed()).join(labels.select("doc_id", "quality").where("quality is not null"), "doc_id"))
    steps = [F.struct(F.lit(name).alias("measure"), F.least(F.ceil(value / top * STEPS), F.lit(STEPS)).cast("int").alias("step"))
             for (name, top), value in zip(MEASURES.items(), _measures().values(), strict=True)]
    histograms = stored(
        labelled.select("stratum", "quality", F.inline(F.array(*steps))).groupBy("stratum", "measure", "step")
        .agg(F.sum((F.col("quality") == 1).cast("long")).alias("good"), F.sum((F.col("quality") == 0).cast("long")).alias("bad")),
        "quality-histograms")
    tests = max(1, histograms.select("stratum", "measure").distinct().count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        by_step = rows.set_index("step").reindex(range(STEPS + 1), fill_value=0)
        measure = rows["measure"].iloc[0]
        step = choose_cutoff(by_step["good"].tolist(), by_step["bad"].tolist(), max_false_rejection / len(MEASURES), error_level / tests)
        return pd.DataFrame({"stratum": [rows["stratum"].iloc[0]], "measure": [measure],
                             "cutoff": [None if step is None else step * MEASURES[measure] / STEPS]}).astype({"cutoff": "float64"})

    chosen = histograms.groupBy("stratum", "measure").applyInPandas(choose, "stratum string, measure string, cutoff double")
    return chosen.groupBy("stratum").pivot("measure", list(MEASURES)).agg(F.first("cutoff"))


def judge_documents(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept``.  A stratum without cutoffs is held to the fixed rules alone."""
    limits = cutoffs.select("stratum", *(F.col(m).alias(f"max_{m}") for m in MEASURES))
    above = F.lit(False)
    for measure, value in _measures().items():
        limit = F.col(f"max_{measure}")
        above = above | F.coalesce((value > limit) & ~F.isnan(limit), F.lit(False))
    return (counted.join(limits, "stratum", "left").withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~above))


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count, choose cutoffs and judge: (doc_id, stratum, ``COUNTS``, base_failed, kept, cutoffs)."""
    counted = stored(count_documents(docs), "text-counts")
    return judge_documents(counted, stored(fit_cutoffs(counted, labels), "quality-cutoffs"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the fixed rules and by the cutoffs that the labels support."""
    judged = apply_quality_rules(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "stratum")
