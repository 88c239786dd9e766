"""Importance sampling, ranked search and vector search against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtally.llm import importance_sampling, ranked_search, vector_search


def words(pattern: str, text: str | None) -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeé1", k=rng.randint(1, 4))) for _ in range(300)]
    made = {i: " ".join(rng.choices(vocabulary[:rng.choice([20, 300])], k=rng.randint(1, 80))) for i in range(400)}
    made |= {i: made[7] for i in range(400, 440)}  # many equal scores
    return made | {440: None, 441: "", 442: "- : \n", 443: "A b-C d" * 2000, 444: "Ünï ÜNÏ x2"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "other") for i, t in texts.items()], "doc_id long, text string, score string").repartition(5)


@pytest.fixture(scope="module")
def items(spark, texts):
    rows = [(i, texts[i * 9][:200]) for i in range(30)] + [(30, None), (31, "no such terms: zzzz"), (32, texts[7]), (33, texts[7] + " " + texts[7]), (34, "")]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_sample_equals_a_plain_draw(docs, items, texts):
    def features(text):
        there = words("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return len(there), [crc32(f.encode()) % 10000 for f in there + [f"{a} {b}" for a, b in zip(there, there[1:])]]

    found, target = {i: features(t) for i, t in texts.items()}, Counter()
    for row in items.collect():
        target.update(features(row.text)[1])
    raw = Counter(f for _, all_features in found.values() for f in all_features)
    s, t = sum(raw.values()), sum(target.values())
    gain = [math.floor(1000 * math.log((target[b] + 1) * (s + 10000) / ((raw[b] + 1) * (t + 10000)))) for b in range(10000)]
    expected = {}
    for i, (_, f) in found.items():
        h, weight = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16), sum(gain[b] for b in f) // max(len(f), 1)
        expected[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((-expected[i][2], i) for i, (n, _) in found.items() if n >= 20)
    for rank, (_, i) in enumerate(able[:len(able) // 4], 1):
        expected[i][3] = rank
    assert {r[0]: list(r[1:]) for r in importance_sampling.sample_like(docs, items).collect()} == expected


def test_draw_handles_ties_and_repeated_rows(spark):
    rows = [(i, 5, True) for i in range(50)] + [(3, 5, True)] * 9 + [(99, 7, False), (None, None, False), (60, 6, True)]
    drawn = importance_sampling.draw_highest(spark.createDataFrame(rows, "doc_id long, score long, eligible boolean"), 8).where("rank is not null").orderBy("rank").collect()
    assert [(r.doc_id, r["rank"]) for r in drawn] == list(zip([60, 0, 1, 2, 3, 3, 3, 3], range(1, 9)))


def test_sampling_without_rows(spark, docs, items):
    assert importance_sampling.sample_like(docs.limit(0), items).count() == 0
    assert importance_sampling.sample_like(docs, items.limit(0)).where("rank is not null").count() > 0


def best_documents(texts, items):
    def terms(text):
        return Counter(words("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))

    found = {i: c for i, t in texts.items() if (c := terms(t))}
    n_docs, total = len(found), sum(c.total() for c in found.values())
    holders = Counter(t for c in found.values() for t in c)
    for item in items:
        scores = Counter()
        for i, c in found.items():
            m = 25 + 75 * c.total() * n_docs // total
            for term, n in terms(item.text).items():
                if c[term]:
                    scores[i] += n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1))) * (10**9 * c[term] // (1000 * c[term] + 8 * m))
        top = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        yield from ((item.item_id, rank, i, -s) for rank, (s, i) in enumerate(top, 1))


@pytest.mark.parametrize("block_items, leaf", [(500, 32), (4, 3)])
def test_ranked_search_equals_scoring_everything(docs, items, texts, monkeypatch, block_items, leaf):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block_items)
    monkeypatch.setattr(ranked_search, "LEAF_DOCUMENTS", leaf)
    got = ranked_search.search_documents(docs, items).collect()
    assert sorted(map(tuple, got)) == sorted(best_documents(texts, items.collect()))


def test_ranked_search_without_rows(docs, items):
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0


def test_whole_batches_are_passed_over():
    rng = np.random.default_rng(1)
    vocabulary = {bytes([i]): i for i in range(200)}
    tree = ranked_search.ItemTree([Counter({bytes([i]): 1}) for i in range(100)], vocabulary, np.full(200, 1000))
    search, scored = ranked_search.Search(tree, np.zeros(100, np.int64), 4000, 16000, 10), []
    score = search._score
    search._score = lambda asked, ids, *rest: (scored.append(len(asked) * len(ids)), score(asked, ids, *rest))
    terms = rng.integers(0, 200, 16000).reshape(4000, 4)
    terms = np.concatenate([np.unique(row) for row in terms]), np.array([len(np.unique(row)) for row in terms])
    search.add(np.arange(4000), np.full(4000, 4), np.concatenate([[0], np.cumsum(terms[1])]), terms[0], np.ones(len(terms[0]), np.int64))
    assert sum(scored) < 0.5 * 100 * 4000  # most pairs are never scored


def test_nearest_vectors_mostly_equal_the_true_ones(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.standard_normal((40, 24))[rng.integers(0, 40, 3000)] + 0.7 * rng.standard_normal((3000, 24))).tolist()
    vectors[100:160] = [vectors[50]] * 60  # more copies than any list can hold
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, same string")
    got: dict[int, list] = {}
    for row in vector_search.search_vectors(rows.union(rows.where("vec_id = 9")), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    unit = np.array(vectors)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    right = 0
    assert set(got) == set(range(0, 3000, 10))
    for query, found in got.items():
        cosines = unit @ unit[query]
        assert [r for r, _, _ in found] == [1, 2, 3, 4, 5] and query not in [v for _, v, _ in found]
        assert all(abs(cosines[v] - s) < 1e-12 for _, v, s in found)
        cosines[query] = -2
        right += len({v for _, v, _ in found} & set(np.lexsort((np.arange(3000), -cosines.round(12)))[:5].tolist()))
    assert right >= 0.95 * 5 * len(got)
    assert [v for _, v, _ in got[120]] == [50, 100, 101, 102, 103]


def test_vector_search_in_tiny_tables(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None)], "vec_id long, embedding array<float>")
    found = vector_search.search_vectors(few, F.col("vec_id") >= 0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(0, 1, 1), (1, 1, 0)]
    assert vector_search.search_vectors(few.limit(0), F.lit(True)).count() == 0
