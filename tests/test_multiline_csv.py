"""Export records that span lines, against a reader that goes character by character."""

from __future__ import annotations

import csv
import io
import random

import pytest

from crowdtally.plans import project_loads as L
from crowdtally.sources.multiline_csv import multiline_records
from crowdtally.sources.tables import PROJECT_COLUMNS
from fixtures import HEADER, PROJECTS_CSV, export_lines_df
from oracle import normalized


def records(lines: list[str]):
    """(first line, lines, fields) of each record."""
    text, at, line, start, fields, field = "\n".join(lines) + "\n", 0, 1, 1, [], ""
    while at < len(text):
        quoted = text[at] == '"'
        at += quoted
        while quoted and at < len(text):
            if text[at] == '"':
                if text[at + 1] != '"':
                    at, quoted = at + 1, False
                    break
                at += 1
            line += text[at] == "\n"
            field, at = field + text[at], at + 1
        if quoted:  # the end of the file closes the field
            yield start, line - start, [*fields, field[:-1]]
            return
        while text[at] not in ",\n":
            field, at = field + text[at], at + 1
        fields, field = [*fields, field], ""
        if text[at] == "\n":
            yield start, line - start + 1, fields
            line, fields = line + 1, []
            start = line
        at += 1


def expected(file: str, lines: list[str]):
    for start, n, fields in records(lines):
        if (lines[start - 1] or n > 1) and fields != PROJECT_COLUMNS:
            yield (file, start, n, len(fields), *[(fields + [""] * 15)[i] or None for i in range(15)])


@pytest.mark.parametrize("block_lines", [3, 50_000])
def test_random_quotes_equal_a_character_reader(spark, block_lines):
    rng = random.Random(12)
    files = {f"f{i}": ["".join(rng.choices('",ab ', [3, 4, 4, 1, 1], k=rng.choice([0, 1, 2, 5, 9]))) for _ in range(rng.randint(1, 30))] for i in range(60)}
    files["plain"] = [HEADER, "1,a,b", "", HEADER, "2"]
    lines = spark.createDataFrame([(f, i, v) for f, rows in files.items() for i, v in enumerate(rows, 1)], "file string, line_no bigint, value string")
    got = multiline_records(lines.repartition(7), block_lines).collect()
    assert normalized(got) == normalized([r for f, rows in files.items() for r in expected(f, rows)])


def test_one_written_file_is_read_back(spark, tmp_path):
    rng = random.Random(3)
    rows = [[str(i), *("".join(rng.choices('a,"\n é', k=rng.randint(1, 12))) for _ in range(14))] for i in range(300)]
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows([PROJECT_COLUMNS, *rows])
    (tmp_path / "export.csv").write_text(out.getvalue(), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # several tasks read the file
    try:
        got = L.run_multiline_export_files(spark, str(tmp_path / "export.csv"), str(tmp_path / "out")).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [list(r[4:]) for r in got] == rows
    assert spark.read.parquet(str(tmp_path / "out" / "rejects")).count() == 0


def test_without_quotes_every_record_is_a_line(spark):
    lines = export_lines_df(spark, [line for line in PROJECTS_CSV.splitlines() if '"' not in line] + ["12,cut short"])
    got = multiline_records(lines).collect()
    assert [r.n_lines for r in got] == [1] * len(got) and len(got) == lines.count() - 1
