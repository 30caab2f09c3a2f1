"""Tests for the shuffle, write and memory costs of tree training and traversal."""

import re
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from starcast import limits
from starcast.operators.trees import routing
from starcast.staging import stage
from tests.support.compare import assert_rows_equal, to_tuples
from tests.support.sessions import session_with_conf


def noisy_points(spark):
    """Return 400 points with 12 signed features, of which only the first predicts the label."""
    entry_expr = "struct(feature AS feature, hash(id, feature) / 2e9 AS weight)"
    vectors_df = spark.range(400).selectExpr(
        "id AS point_id",
        f"transform(sequence(1, 12), feature -> {entry_expr}) AS features",
    )
    label_expr = "2D + 2 * int(features[0].weight > 0.3) + point_id % 2 AS label"
    return stage(
        vectors_df.selectExpr("*", label_expr, "nullif(point_id % 3, 0) AS part")
    )


def make_root_node_points(n_points: int) -> pa.Table:
    """Build the points of a root node, each with a random label and 25 of 500 features."""
    rng = np.random.default_rng(3)
    features = (rng.integers(20, size=(n_points, 25)) + 20 * np.arange(25)).astype(
        np.int32
    )
    list_columns = {
        "feature": features,
        "rank": features,
        "weight": rng.normal(size=features.shape),
    }
    offsets = np.arange(n_points + 1, dtype=np.int32) * 25
    constant_columns = {
        "tree_no": 1,
        "node_id": 1,
        "tree_level": 0,
        "copies": 1.0,
        "n_features": 500,
    }
    return pa.table(
        {
            name: pa.ListArray.from_arrays(offsets, values.ravel())
            for name, values in list_columns.items()
        }
        | {name: np.full(n_points, value) for name, value in constant_columns.items()}
        | {
            "label": rng.integers(1, 6, n_points) / 1,
            "point_id": rng.permutation(n_points),
        }
    )


def make_binned_root_node_points(n_points: int, decimals: int) -> pa.Table:
    """Like ``make_root_node_points``, but round the weights so they repeat as after binning."""
    points = make_root_node_points(n_points)
    raw_weights = points["weight"].combine_chunks()
    binned_values = raw_weights.values.to_numpy().round(decimals) + 10.0**-decimals / 2
    binned_weights = pa.ListArray.from_arrays(raw_weights.offsets, binned_values)
    return points.drop_columns("weight").append_column("weight", binned_weights)


def test_deep_routing_passes_flat_arrays_and_reaches_same_leaves(spark):
    low_limit_session = session_with_conf(spark, {limits.BROADCAST_NODES.setting: 5})
    internal_nodes = [
        (n, level, level + 1, 0.0, 2 * n, 2 * n + 1)
        for level, n in enumerate((1, 2, 4, 8))
    ]
    leaf_nodes = [
        (n, n.bit_length() - 1, None, None, None, None) for n in (3, 5, 9, 16, 17)
    ]
    schema = "node_id long, tree_level int, feature int, threshold double, left_id long"

    def route_points(session):
        nodes_df = session.createDataFrame(
            internal_nodes + leaf_nodes, f"{schema}, right_id long"
        )
        router = routing.TreeRouter(
            nodes_df.selectExpr("*", "1 AS tree_no", "1D AS prediction")
        )
        return router.route(noisy_points(session)).selectExpr(
            "point_id", "inline(leaves)"
        )

    routed_df = route_points(low_limit_session)
    assert_rows_equal(routed_df, to_tuples(route_points(spark)))
    plan = routed_df._jdf.queryExecution().optimizedPlan().toString()
    (udf_args,) = re.findall(r"finish\((.*?)\)", plan)
    assert "weight#" in udf_args and not re.search(r"\bfeatures#", udf_args)
