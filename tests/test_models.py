"""Model jobs: held-out quality of the classifier, fixed-point property of the segments."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from crowdtally.plans import models as M
from crowdtally.sources.tables import load_projects


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Area under the ROC curve from ranks (ties get their mean rank)."""
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_classifier_scores_every_id_and_beats_chance_on_later_years(spark, sf001, tmp_path):
    scored = M.run_project_success_classifier(spark, sf001, str(tmp_path / "model")).toPandas()
    projects = load_projects(spark, sf001)
    ids = {r.id for r in projects.select("id").distinct().collect()}
    assert len(scored) == len(ids) and set(scored["id"]) == ids
    assert scored["p_success"].between(0, 1).all()
    labels = M.launch_features(projects).filter("label is not null and launch_date >= date'2016-01-01'") \
        .select("id", "label").toPandas().merge(scored, on="id")
    assert auc(labels["p_success"].to_numpy(), labels["label"].to_numpy()) >= 0.60
    held_out = spark.read.parquet(str(tmp_path / "model" / "metrics")).first().held_out_auc
    assert held_out >= 0.60
    assert (tmp_path / "model" / "model").is_dir()


def test_classifier_is_repeatable(spark, sf001):
    first = M.fit_success_classifier(load_projects(spark, sf001))[2].toPandas().sort_values("id")
    second = M.fit_success_classifier(load_projects(spark, sf001))[2].toPandas().sort_values("id")
    assert np.allclose(first["p_success"].to_numpy(), second["p_success"].to_numpy(), atol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_are_a_lloyd_fixed_point(spark, data_root, folder, tmp_path):
    data = f"{data_root}/{folder}"
    if not os.path.isdir(data):
        pytest.skip(f"no {folder} tables")
    result = M.run_project_clusters(spark, data, str(tmp_path / "centres")).toPandas()
    points = M.segment_points(load_projects(spark, data)).toPandas().merge(result, on="id")
    centres = spark.read.parquet(str(tmp_path / "centres")).toPandas().sort_values("cluster")
    assert len(centres) == 8 and sorted(points["cluster"].unique()) == list(range(8))
    xyz = points[M.SEGMENT_DIMENSIONS].to_numpy()
    c = centres[M.SEGMENT_DIMENSIONS].to_numpy()
    means = points.groupby("cluster")[M.SEGMENT_DIMENSIONS].mean().sort_index().to_numpy()
    assert np.allclose(means, c, atol=1e-9)
    dist = np.sqrt(((xyz[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
    own = dist[np.arange(len(points)), points["cluster"].to_numpy()]
    assert np.all(own <= dist.min(axis=1) + 1e-9)
    assert np.allclose(own, points["distance"].to_numpy(), atol=1e-9)
