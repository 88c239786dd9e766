"""Word pairs and keywords against plain counting."""

from __future__ import annotations

import itertools
import math
import unicodedata
from collections import Counter

import regex

from crowdtally.plans import word_statistics as W
from crowdtally.sources.tables import load_text_lines


def words(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{Nd}']+", unicodedata.normalize("NFKC", text).lower())


def test_pairs_equal_plain_counting(spark, sf001):
    lines = load_text_lines(spark, sf001)
    pairs = Counter(p for r in lines.collect() for p in itertools.pairwise(words(r.value)))
    total, first, second = pairs.total(), Counter(), Counter()
    for (x, y), n in pairs.items():
        first[x] += n
        second[y] += n
    expected = {}
    for (x, y), n in pairs.items():
        cells = [(n, first[x], second[y]), (first[x] - n, first[x], total - second[y]), (second[y] - n, total - first[x], second[y]),
                 (total - first[x] - second[y] + n, total - first[x], total - second[y])]
        score = 2 * sum(o * math.log(o * total / (a * b)) for o, a, b in cells if o)
        if n >= 5 and n * total > first[x] * second[y] and score >= 3.84:
            expected[x, y] = (n, score)
    got = {(r.first_word, r.second_word): (r.n, r.score) for r in W.word_pairs_of(lines).collect()}
    assert got.keys() == expected.keys() and expected
    assert all(got[p][0] == n and math.isclose(got[p][1], s, rel_tol=1e-6, abs_tol=1e-6) for p, (n, s) in expected.items())


def test_keywords_equal_plain_counting(spark, sf001):
    lines = load_text_lines(spark, sf001)
    counts: dict[str, Counter] = {}
    for r in lines.collect():
        if found := words(r.value):
            counts.setdefault(r.source, Counter()).update(found)
    holders = Counter(w for c in counts.values() for w in c)
    expected = set()
    for source, c in counts.items():
        scored = sorted((-round(n * math.log(len(counts) / holders[w]), 9), w, n) for w, n in c.items() if holders[w] < len(counts))
        expected |= {(source, rank, w, n) for rank, (_, w, n) in enumerate(scored[:10], 1)}
    got = {(r.source, r["rank"], r.word, r.n) for r in W.source_keywords_of(lines).collect()}
    assert got == expected and expected


def test_only_counts_of_rare_words_are_shuffled_for_their_sources(spark):
    long = "x" * 60
    rows = [(f"s{i}", w, i + 1) for i in range(9) for w in ("the", "a", long)] + [("s0", "once", 5), ("s1", "twice", 1), ("s2", "twice", 2), (None, "the", 1)]
    counts = spark.createDataFrame(rows, "source string, word string, n long").checkpoint()
    holders = counts.groupBy("word").count().withColumnRenamed("count", "n_sources").checkpoint()
    expected = Counter(w for _, w, _ in rows)
    for most in (1, 4, 1000):  # no word is common, two are, or all but the long one
        got = W._with_holders(counts, holders, most).select("source", "word", "n", "n_sources").collect()
        assert Counter(map(tuple, got)) == Counter((s, w, n, expected[w]) for s, w, n in rows)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = spark.createDataFrame([("a", 1, "one two two"), ("b", 1, "two three"), ("c", 1, None)], "source string, line_no long, value string")
        keywords = W.source_keywords_of(lines)
        assert {(r.source, r.word, r.n) for r in keywords.collect()} == {("a", "one", 1), ("b", "three", 1)}
        assert "BroadcastHashJoin" in keywords._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
