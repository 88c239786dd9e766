"""The stages from raw documents to packed sequences, and texts that are hard on hashes or on memory."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pytest
import tiktoken

import corpus_pipeline
from crowdtally.llm import byte_bpe, jaccard_join, quality_classifier, repeated_passages, secret_scan
from crowdtally.llm.tables import hash_sample, tokenizer_file
from crowdtally.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with a near copy, a shared passage, junk and a credential, all made up for the test."""
    texts = {i: sentence(i, 120) for i in range(20)}
    texts |= {20: texts[3] + " end", 21: "junk " * 100, 22: None, 23: "é " + texts[5][:300] + " " + sentence(50, 100),
              24: sentence(60, 80) + " password: q7w3kd82mxp1z " + sentence(61, 30)}
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "en", f"s{i % 7}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_every_stage_changes_what_it_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r.text for r in docs.collect()}
    texts, kept = before, docs
    for (name, stage), expected in zip(corpus_pipeline.STAGES, [{21, 22}, {20}, set(), set()]):
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
        after = {r.doc_id: r.text for r in kept.collect()}
        assert texts.keys() - after.keys() == expected and after.keys() <= texts.keys(), name
        texts = after
    shared = before[5][:300]
    assert shared not in texts[5] and shared not in texts[23] and texts[23].startswith("é ")
    assert texts[24] == before[24].replace("q7w3kd82mxp1z", "[secret]")
    assert all(texts[i] == before[i] for i in texts if i not in (5, 23, 24))
    assert {r.doc_id for r in corpus_pipeline.pack(spark, kept, folder).collect()} == texts.keys()


def test_no_readable_secret_stays_on_disk(spark, folder):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    there = set(root.iterdir())
    assert corpus_pipeline.run(spark, folder).count() > 0
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    secret_scan.scan_documents(docs).collect()
    for path in set(root.iterdir()) - there:
        if any(path.rglob("*.parquet")):
            rows = spark.read.parquet(str(path)).collect()
            assert "q7w3kd82mxp1z" not in str(rows), path.name


def test_texts_that_share_a_polynomial_hash_stay_apart(spark):
    one = "a"
    for _ in range(10):  # a Thue-Morse word: each half is the other with the letters swapped
        one += one.translate(str.maketrans("ab", "ba"))
    two = one.translate(str.maketrans("ab", "ba"))
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read().splitlines())
    library = tiktoken.Encoding("test", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    for merge in (byte_bpe.PairMerger(ranks), byte_bpe.library_merge(tokenizer_file("byte_bpe_50k.json"))):
        ids, ends = byte_bpe.TextEncoder(merge).encode([one, two, "<|endoftext|>"])
        assert ids[:ends[1]].tolist() == library.encode_ordinary(one) + library.encode_ordinary(two)
        assert ends[2] - ends[1] > 1  # the name of a special token is ordinary text
    docs = spark.createDataFrame([(1, one), (2, two), (2, two), (3, two)], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in jaccard_join.group_documents(docs).collect()) == [(1, 1), (2, 2), (2, 2), (3, 2)]
    words = {m: len(re.findall(f"(?={one[m:m + 200]})", one + " " + two)) for m in range(len(one) - 199)}
    lone = spark.createDataFrame([(1, one), (2, two)], "doc_id long, text string")
    gone = {i for m, n in words.items() if n > 1 for i in range(m, m + 200)}
    assert {r.doc_id: r.n_removed for r in repeated_passages.cut_repeats(lone).collect()}[1] == len(gone)


def test_a_sample_gathers_few_rows_from_many_partitions(spark):
    rows = spark.range(100_000).repartition(50)
    expected = [r.id for r in rows.selectExpr("id", "xxhash64(id) as h").orderBy("h").limit(500).collect()]
    sample = hash_sample(rows, "id", 500, 100_000)
    assert [r.id for r in sample.collect()] == expected
    assert quality_classifier.MAX_TRAINING_ROWS < 100_000 and hash_sample(rows, "id", 200_000, 100_000).count() == 100_000
