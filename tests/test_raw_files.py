"""Building the landed tables from raw files: exact line numbers, CSV and TSV fields."""

from __future__ import annotations

import pytest

from crowdtally.plans import project_loads as L
from crowdtally.sources import (
    load_project_csv,
    projects_from_export_lines,
    ratings_from_tsv_lines,
    read_numbered_lines,
)
from crowdtally.sources.tables import load_ratings
from oracle import normalized


def write_text(path, lines):
    path.write_text("".join(line + "\n" for line in lines), encoding="utf-8")


@pytest.mark.parametrize("split_bytes", ["128MB", "2KB"])
def test_line_numbers_are_exact_even_when_files_are_split(spark, tmp_path, split_bytes):
    # Made-up text: numbered lines, empty lines and lines of spaces, in two files.
    first = [f"line {i} " + "x" * (i % 50) for i in range(400)] + ["", "   ", "last"]
    second = ["", "only three", "lines"]
    write_text(tmp_path / "a.txt", first)
    write_text(tmp_path / "b.txt", second)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = read_numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in got:
        by_file.setdefault(r.file.rsplit("/", 1)[-1], {})[r.line_no] = r.value
    assert by_file["a.txt"] == {i + 1: v for i, v in enumerate(first)}
    assert by_file["b.txt"] == {i + 1: v for i, v in enumerate(second)}


def test_export_files_give_the_landed_lines_and_projects(spark, sf001, tmp_path):
    landed = load_project_csv(spark, sf001).collect()
    folder = tmp_path / "exports"
    folder.mkdir()
    for name in sorted({r.file for r in landed}):
        rows = sorted((r for r in landed if r.file == name), key=lambda r: r.line_no)
        write_text(folder / name.replace("/", "_"), [r.value for r in rows])
    lines = read_numbered_lines(spark, str(folder))
    got = sorted((r.line_no, r.value) for r in lines.collect())
    assert got == sorted((r.line_no, r.value) for r in landed)
    projects = projects_from_export_lines(lines)
    expected = L.latest_records(L.accepted_records(load_project_csv(spark, sf001))).drop("file", "line_no")
    assert normalized(projects.collect()) == normalized(expected.collect())


def test_tsv_lines_give_the_ratings_table(spark, sf001, tmp_path):
    # Rebuild a dump from the landed rows: a short row ends after its last present field; rows
    # with a missing field in the middle cannot be written as text and are skipped.
    lines, expected = [], []
    for r in load_ratings(spark, sf001).collect():
        fields = list(r)
        while fields and fields[-1] is None:
            fields.pop()
        if any(f is None for f in fields):
            continue
        lines.append("\t".join(fields))
        expected.append(tuple(fields + [None] * (8 - len(fields))))
    write_text(tmp_path / "ratings.tsv", lines)
    got = ratings_from_tsv_lines(read_numbered_lines(spark, str(tmp_path / "ratings.tsv"))).collect()
    assert normalized(got) == normalized(expected)


def test_land_tables_then_run_a_job(spark, tmp_path):
    from crowdtally.plans import projects as P
    from crowdtally.sources import land_tables
    from fixtures import PROJECTS_CSV
    raw = tmp_path / "raw"
    raw.mkdir()
    (raw / "export.csv").write_text(PROJECTS_CSV, encoding="utf-8")
    out = str(tmp_path / "landed")
    assert land_tables(spark, out, csv_exports=str(raw)) == ["project_csv", "projects"]
    top = [(r.category, r.n_successful) for r in P.run_top_categories(spark, out).collect()]
    assert top == [("Indie", 2), ("Tabletop", 2), ("Product Design", 1)]


def test_land_ratings_and_text_then_run_jobs(spark, tmp_path):
    from crowdtally.plans import ratings as R
    from crowdtally.plans import words as W
    from crowdtally.sources import land_tables
    # Made-up rating dump and text file.
    dump = ["rt1\t10\t9.0\tHarbor\t2001\tDrama\tTV_SERIES\tPilot (#1.1)",
            "rt2\t10\t9.0\tHarbor\t2001\tDrama\tTV_SERIES\tFinale (#1.3)",
            "rt3\t10\t6.0\tHarbor\t2001\tDrama\tTV_SERIES\tFog (#1.2)",
            "rt4\t3\t7.0\tShort"]
    (tmp_path / "ratings").mkdir()
    write_text(tmp_path / "ratings" / "dump.tsv", dump)
    (tmp_path / "text").mkdir()
    write_text(tmp_path / "text" / "notes.txt", ["a b a", "", " b"])
    out = str(tmp_path / "landed")
    assert land_tables(spark, out, rating_dumps=str(tmp_path / "ratings"),
                       text_files=str(tmp_path / "text")) == ["ratings", "text_lines"]
    summary = R.run_series_summary(spark, out).collect()
    assert [(r.series, r.best_episodes, r.best_rating, r.avg_rating) for r in summary] == \
        [("Harbor#2001", "Finale (#1.3)|Pilot (#1.1)", 9.0, 8.0)]
    assert R.run_rating_rejects(spark, out).count() == 1
    counts = {r.word: r.n for r in W.run_word_count(spark, out).collect()}
    assert counts == {"a": 2, "b": 2, "": 2}


def test_a_campaign_in_two_exports_is_landed_once(spark):
    record = "{},Lamp,Design,Design,USD,2017-02-01,10.0,2017-01-01 10:00:00,{},{},3,US,5.0,5.0,10.0"
    lines = spark.createDataFrame([("jan.csv", 2, record.format(7, "5.0", "live")), ("feb.csv", 2, record.format(8, "1.0", "live")),
                                   ("mar.csv", 2, record.format(7, "9.0", "successful"))], "file string, line_no long, value string")
    landed = {r.id: (r.pledged, r.state) for r in projects_from_export_lines(lines).collect()}
    assert landed == {7: ("9.0", "successful"), 8: ("1.0", "live")}
