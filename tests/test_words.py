"""Word jobs on hand-made lines and against plain Python counting."""

from __future__ import annotations

import unicodedata
from collections import Counter

import regex

from crowdtally.plans import words as W
from fixtures import TEXT_LINES, text_lines_df


def python_tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


def test_word_count_fixture(spark):
    got = {r.word: r.n for r in W.word_count_of(text_lines_df(spark)).collect()}
    assert got == {"a": 3, "b": 3, "": 3, "A": 1, "a,": 1, "a\tb": 1}


def test_tokenize_law_join_gives_line_without_trailing_spaces(spark):
    lines = TEXT_LINES + [" x  y ", " z", "café café"]
    toks = W.tokenize_lines_of(text_lines_df(spark, lines)).collect()
    per_line = {}
    for t in sorted(toks, key=lambda t: (t.line_no, t.position)):
        per_line.setdefault(t.line_no, []).append(t.token)
    for i, line in enumerate(lines, start=1):
        assert " ".join(per_line.get(i, [])) == line.rstrip(" ") or (line.strip(" ") == "" and i not in per_line)


def test_word_count_matches_python_on_real_lines(spark, sf001):
    lines = W.load_text_lines(spark, sf001)
    expected = Counter(tok for r in lines.select("value").collect() for tok in python_tokens(r.value))
    got = {r.word: r.n for r in W.word_count_of(lines).collect()}
    assert got == dict(expected)


def test_top_words_and_line_stats(spark):
    df = text_lines_df(spark)
    top = [(r.rank, r.word, r.n) for r in W.top_words_of(df).collect()]
    assert top == [(1, "a", 3), (2, "b", 3), (3, "A", 1), (4, "a\tb", 1), (5, "a,", 1)]
    stats = W.line_stats_of(df).first()
    assert (stats.n_lines, stats.n_empty, stats.n_blank, stats.n_tokens, stats.max_chars) == (7, 1, 1, 12, 6)


def test_normalized_word_count_matches_python(spark, sf001):
    # Letters, marks, digits and apostrophes after NFKC and lower-casing.
    lines = W.load_text_lines(spark, sf001)
    pattern = regex.compile(r"[\p{L}\p{M}\p{Nd}']+")
    expected = Counter()
    for r in lines.select("value").collect():
        expected.update(pattern.findall(unicodedata.normalize("NFKC", r.value).lower()))
    got = {r.word: r.n for r in W.word_count_normalized_of(lines).collect()}
    diff = {w for w in set(got) | set(expected) if got.get(w) != expected.get(w)}
    assert not diff, sorted(diff)[:10]


def test_normalized_word_count_ignores_case_space_and_form(spark):
    # Made-up lines: the same words in different case, spacing and Unicode forms.
    df = text_lines_df(spark, ["Café  the,THE", "café\tthe ﬁne"])
    got = {r.word: r.n for r in W.word_count_normalized_of(df).collect()}
    assert got == {"café": 2, "the": 3, "fine": 1}


def test_name_word_count(spark):
    from fixtures import projects_df
    got = {(r.successful, r.word): r.n for r in W.name_word_count_of(projects_df(spark)).collect()}
    assert got[(True, "Dice")] == 1 and got[(False, "Base")] == 2 and got[(True, "Paper")] == 1
