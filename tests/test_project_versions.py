"""Adding exports to a version history."""

from __future__ import annotations

from pyspark.sql import functions as F

from crowdtally.plans import project_loads as L
from crowdtally.plans import project_versions as V
from crowdtally.sources.bucketed import create_buckets
from crowdtally.sources.tables import PROJECT_COLUMNS, load_project_csv, load_projects
from oracle import normalized


def test_exports_added_one_by_one_give_the_whole_history(spark, sf001, tmp_path):
    projects, lines, path = load_projects(spark, sf001), load_project_csv(spark, sf001), str(tmp_path / "history")
    create_buckets(V.project_version_history_of(projects, lines.limit(0)), path, "id", buckets=8)
    places = sorted(lines.select("file", "line_no").collect())
    file, line_no = places[len(places) // 2]
    early = F.struct("file", "line_no") < F.struct(F.lit(file), F.lit(line_no).cast("bigint"))
    for part in (lines.where(early), lines.where(~early)):
        assert V.extend_history(part, path)
        assert V.extend_history(part, path) == []  # a rerun adds nothing
    history = V.current_history(spark, path)
    assert normalized(history.collect()) == normalized(V.project_version_history_of(projects, lines).collect())
    merged = L.merge_project_snapshot_of(projects, lines)
    current = merged.select("id", *(F.nullif(F.col(c), F.lit("")).alias(c) for c in PROJECT_COLUMNS[1:]))
    assert normalized(history.where("is_current").select(*PROJECT_COLUMNS).collect()) == normalized(current.collect())
