"""Accuracy tests for trained trees and forests, on datasets large enough to be meaningful."""

import os

import pytest

from starcast.plans import tree_training


def large() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize(
    "job", [tree_training.tree_rating_rmse, tree_training.forest_rating_rmse]
)
def test_tree_and_forest_jobs_beat_mean_baseline(spark, job):
    rows = job(spark, large()).collect()
    assert rows
    for row in rows:
        assert row.rmse < 0.75 * row.baseline_rmse
        assert row.asDict().get("train_rmse", 0) < 0.9


def test_tuned_depth_generalizes(spark, sample):
    rows = tree_training.tree_depth_tuning(spark, sample).collect()
    results_by_depth = {row.max_depth: row for row in rows}
    (chosen,) = (row for row in results_by_depth.values() if row.chosen)
    assert chosen.test_rmse < 1.15
    assert results_by_depth[30].cv_rmse > results_by_depth[30].train_rmse
