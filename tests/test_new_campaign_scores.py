"""Calibration of the success classifier and scoring of campaigns that only the exports hold."""

from __future__ import annotations

import pytest

from crowdtally.plans import models as M
from crowdtally.plans import project_loads as L
from crowdtally.sources.tables import load_project_csv, load_projects


def test_calibration_groups_are_even_and_ordered(spark):
    # Made-up predictions: 23 later campaigns, one earlier and one without a label.
    rows = [(i, "2016-05-01", float(i % 2), i / 100) for i in range(23)] + [(90, "2015-05-01", 1.0, 0.5), (91, "2016-05-01", None, 0.5)]
    scored = spark.createDataFrame(rows, "id long, launch_date string, label double, p_success double").selectExpr(
        "id", "cast(launch_date as date) launch_date", "label", "p_success")
    got = sorted(M.success_calibration_of(scored).collect())
    assert [r.n_projects for r in got] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    assert [r.decile for r in got] == list(range(1, 11)) and sum(r.n_successful for r in got) == 11
    assert got[0].avg_predicted == pytest.approx(0.01) and got[9].avg_predicted == pytest.approx(0.215)
    few = sorted(M.success_calibration_of(scored.where("id < 3")).collect())
    assert [(r.decile, r.n_projects) for r in few] == [(1, 1), (2, 1), (3, 1)]
    assert M.success_calibration_of(scored.where("id < 0")).count() == 0


def test_new_campaigns_are_scored_once_by_the_saved_model(spark, sf001, tmp_path):
    M.run_project_success_classifier(spark, sf001, str(tmp_path / "model"))
    scores = {r.id: r.p_success for r in M.run_score_new_projects(spark, sf001, saved_model=str(tmp_path / "model")).collect()}
    known = {r.id for r in load_projects(spark, sf001).select("id").collect()}
    exported = {r.id for r in L.accepted_records(load_project_csv(spark, sf001)).select("id").collect()}
    assert set(scores) == exported - known and all(0 <= p <= 1 for p in scores.values())
