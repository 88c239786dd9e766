"""Export-line classification and parsing, checked line by line against Python's csv module."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from crowdtally.plans import project_loads as L
from crowdtally.sources import classify_lines
from crowdtally.sources.tables import current_table, replace_rows
from fixtures import HEADER, export_lines_df, projects_df

GOOD = "11,Plain,Tabletop,Games,USD,2017-01-31,100,2017-01-01 10:00:00,120,successful,3,US,120,120.00,100.00"
# Made-up export lines, one per case the reader must tell apart.
LINES = [
    HEADER,
    GOOD,
    '12,"Rock, Paper",Indie,Music,USD,2017-06-30,2000,2017-05-01 10:00:00,2500,successful,40,US,2500,2500.00,2000.49',
    '13,"A ""Lamp"", Mk2",Product Design,Design,USD,2017-08-30,800,2017-07-01,900,failed,12,US,900,900.00,800.00',
    "",
    "14,Short,Indie",
    '15,"Unclosed,Indie,Music,USD,2017-06-30,2000,2017-05-01,2500,successful,40,US,2500,2500.00,2000.49',
    "16,Comma, Inside,Indie,Music,USD,2017-06-30,2000,2017-05-01,2500,successful,40,US,2500,2500.00,2000.49",
    "x17,Bad Id,Indie,Music,USD,2017-06-30,2000,2017-05-01,2500,successful,40,US,2500,2500.00,2000.49",
    HEADER,
    GOOD,
    "18,Empty Fields,,Music,,,,,,Successful,,,,,",
    "x20,Bad Id But Kept,Indie,Music,USD,2017-06-30,2000,2017-05-01,2500,successful,40,US,2500,2500.00,2000.49",
    '"19",Quoted Id,Indie,Music,USD,2017-06-30,2000,2017-05-01,2500, successful,40,US,2500,2500.00,2000.49',
]


def python_kind(line: str) -> str:
    """What a strict CSV reader makes of one line."""
    if line == HEADER:
        return "header"
    if line == "":
        return "empty"
    if line.count('"') % 2:
        return "rejected"
    fields = next(csv.reader([line], strict=True))
    if len(fields) != 15 or not fields[0].lstrip("+-").isdigit():
        return "rejected"
    return "accepted"


@pytest.fixture(scope="module")
def lines(spark):
    return export_lines_df(spark, LINES)


def test_classification_matches_python_csv(lines):
    got = {r.line_no: r.line_kind for r in classify_lines(lines).collect()}
    assert got == {i + 1: python_kind(v) for i, v in enumerate(LINES)}


def test_classification_matches_python_csv_on_real_exports(spark, sf001):
    got = {(r.file, r.line_no): r.line_kind for r in classify_lines(L.load_project_csv(spark, sf001)).collect()}
    raw = L.load_project_csv(spark, sf001).collect()
    assert got == {(r.file, r.line_no): python_kind(r.value) for r in raw}


def test_parsed_fields_match_python_csv(lines):
    for r in L.read_projects_of(lines).collect():
        fields = next(csv.reader([LINES[r.line_no - 1]]))
        assert r.name == (fields[1] or None)
        assert r.state == (fields[9] or None)
        assert r.category == (fields[2] or None)


def test_typed_values(lines):
    typed = {r.line_no: r for r in L.read_projects_of(lines).collect()}
    assert typed[3].name == "Rock, Paper"
    assert typed[4].name == 'A "Lamp", Mk2'
    assert str(typed[3].usd_goal_real) == "2000.49" and typed[3].backers == 40
    assert typed[12].backers == 0 and typed[12].deadline is None and typed[12].goal is None
    assert typed[14].id == 19


def test_rejects_and_audit_account_for_every_line(lines):
    rejects = {r.line_no: r.reason for r in L.project_csv_rejects_of(lines).collect()}
    assert rejects == {6: "too few fields", 7: "unclosed quote", 8: "too many fields",
                       9: "id not a whole number", 13: "id not a whole number"}
    audit = L.project_csv_load_audit_of(lines).first()
    assert (audit.n_lines, audit.n_header, audit.n_empty, audit.n_accepted, audit.n_rejected, audit.n_ids) == \
        (14, 2, 1, 6, 5, 5)


def test_extract_keeps_exact_successful_lines(spark, lines, tmp_path):
    kept = sorted(r.line_no for r in L.successful_projects_extract_of(lines).collect())
    assert kept == [2, 3, 9, 11, 13]  # a bad id does not stop a 15-field line from being copied
    out = str(tmp_path / "extract")
    L.successful_projects_extract_of(lines).select("value").write.text(out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted([GOOD, LINES[2], LINES[8], GOOD, LINES[12]])


def test_extract_job_refuses_existing_output(spark, sf001, tmp_path):
    out = str(tmp_path / "extract")
    kept = L.run_successful_projects_extract(spark, sf001, out).count()
    assert spark.read.text(out).count() == kept
    with pytest.raises(Exception):
        L.run_successful_projects_extract(spark, sf001, out)


def test_merge_keeps_latest_record_and_is_idempotent(spark, tmp_path):
    stored = projects_df(spark)
    newer = GOOD.replace("11,Plain", "2,Card Quest v2").replace("successful", "live")
    exports = export_lines_df(spark, [HEADER, newer, GOOD, "2,bad"], "exports/b.csv").unionByName(
        export_lines_df(spark, [HEADER, GOOD.replace("Plain", "Older")], "exports/a.csv"))
    merged = {r.id: r for r in L.merge_project_snapshot_of(stored, exports).collect()}
    assert sorted(merged) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11]
    assert merged[2].name == "Card Quest v2" and merged[2].state == "live"
    assert merged[11].name == "Plain"
    assert merged[1].name == "Dice Tower"
    changes = {r.id: (r.old_state, r.new_state) for r in L.project_state_changes_of(stored, exports).collect()}
    assert changes == {2: ("successful", "live"), 11: (None, "successful")}

    stored.write.saveAsTable("merge_test_campaigns")
    once = sorted(tuple(r) for r in L.merge_exports_into_table(
        spark, "merge_test_campaigns", exports, "merge_test_quarantine").collect())
    twice = sorted(tuple(r) for r in L.merge_exports_into_table(
        spark, "merge_test_campaigns", exports, "merge_test_quarantine").collect())
    assert once == twice and len(once) == 10
    assert spark.table("merge_test_quarantine").count() == 1


def test_a_merge_that_stops_while_writing_leaves_the_table_whole(spark):
    stored = projects_df(spark)
    stored.write.saveAsTable("stopped_merge_campaigns")
    before = sorted(map(str, spark.table("stopped_merge_campaigns").collect()))
    exports = export_lines_df(spark, [HEADER, GOOD], "exports/b.csv")
    merged = L.merge_project_snapshot_of(current_table(spark, "stopped_merge_campaigns"), exports)
    failing = merged.withColumn("name", F.when(F.col("id") == 11, F.raise_error(F.lit("stopped"))).otherwise(F.col("name")))
    with pytest.raises(Exception, match="stopped"):
        replace_rows(failing, "stopped_merge_campaigns").collect()
    assert sorted(map(str, current_table(spark, "stopped_merge_campaigns").collect())) == before
    assert L.merge_exports_into_table(spark, "stopped_merge_campaigns", exports).count() == 10
