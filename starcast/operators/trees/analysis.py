"""Tree analysis: split gains, feature importance and reduced-error pruning."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    try_divide,
    when,
)

from starcast.functions.weighting import drop_zero_entries
from starcast.operators.joins import LookupTable, join_group_stats
from starcast.operators.ordering import add_prefix_sums
from starcast.operators.trees.lineage import SPLIT_COLUMNS, is_inner, with_paths
from starcast.operators.trees.routing import TreeRouter
from starcast.operators.trees.rules import split_gain
from starcast.staging import stage

# Differences of summed errors or impurities below this are floating-point noise.
NOISE_TOLERANCE = 1e-6
RELATIVE_TIE_TOLERANCE = 1e-9

# Pruning processes this many levels at a time, so a task holds fewer than 2 ** 17 nodes.
BAND_LEVELS = 16


def find_best_single_splits(points: DataFrame) -> DataFrame:
    """Return the best ``threshold``, its ``gain`` and ``n_above`` for each non-constant feature.

    Every distinct weight is a candidate threshold. Ties are broken by the lowest threshold.
    """
    totals = points.agg(count("*").alias("n_all"), F.sum("label").alias("sum_all"))
    nonzero_stats = stage(
        points.select("label", inline(drop_zero_entries(col("features"))))
        .groupBy("feature", "weight")
        .agg(count("*").alias("n"), F.sum("label").alias("sum"))
    )
    n_all, sum_all = (lit(total).cast("double") for total in totals.first())
    zero_stats = nonzero_stats.groupBy("feature").agg(
        lit(0.0).alias("weight"),
        (n_all - F.sum("n")).alias("n"),
        (sum_all - F.sum("sum")).alias("sum"),
    )
    histogram = nonzero_stats.unionByName(zero_stats.where(col("n") > 0))
    cumulative = add_prefix_sums(
        histogram, ["feature"], [desc("weight")], {"n_above": "n", "above": "sum"}
    )
    gain = split_gain(col("n_above"), [col("above")], n_all, [sum_all])
    candidates = stage(
        cumulative.where(col("n_above") > 0).select(
            "feature", "weight", "n_above", gain.alias("own")
        )
    )
    best_gains = candidates.groupBy("feature").agg(
        F.max("own").alias("gain"), count("*").alias("n")
    )
    return (
        LookupTable(stage(best_gains), ["feature"], col("n"))
        .join(candidates)
        .where(col("own") >= col("gain") * (1 - RELATIVE_TIE_TOLERANCE))
        .groupBy("feature")
        .agg(
            F.min("weight").alias("threshold"),
            F.max("gain").alias("gain"),
            F.max("n_above").cast("bigint").alias("n_above"),
        )
    )


def _count_labels_by_node(
    points: DataFrame, nodes: DataFrame, paths: DataFrame
) -> DataFrame:
    """Count points as ``n`` per ``node_id`` and ``label``, rolling leaf counts up to ancestors."""
    leaf_counts = (
        TreeRouter(nodes)
        .route(points)
        .select("label", explode("leaves.node_id").alias("node_id"))
        .groupBy("node_id", "label")
        .count()
    )
    return (
        leaf_counts.join(paths.select("node_id", "path"), "node_id")
        .select(explode("path").alias("node_id"), "label", "count")
        .groupBy("node_id", "label")
        .agg(F.sum("count").alias("n"))
    )


def gini_importance(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``n_nodes``, impurity ``decrease`` and normalized ``importance`` per split feature."""
    n = col("n").cast("double")
    impurities = (
        _count_labels_by_node(points, nodes, with_paths(nodes))
        .groupBy("node_id")
        .agg((F.sum(n) - F.sum(n * n) / F.sum(n)).alias("impurity"))
    )
    parent_and_children = posexplode(array("node_id", "left_id", "right_id")).alias(
        "member", "node_id"
    )
    is_parent = col("member") == 0
    decrease = F.sum(when(is_parent, col("impurity")).otherwise(-col("impurity")))
    features = stage(
        nodes.where(is_inner())
        .select("feature", parent_and_children)
        .join(impurities, "node_id", "left")
        .groupBy("feature")
        .agg(
            count_if(is_parent).alias("n_nodes"),
            when(decrease >= NOISE_TOLERANCE, decrease)
            .otherwise(0.0)
            .alias("decrease"),
        )
    )
    importance = coalesce(try_divide("decrease", "total"), lit(0.0))
    return join_group_stats(
        features, features.agg(F.sum("decrease").alias("total")), []
    ).select(*features.columns, importance.alias("importance"))


def prune(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collapse every subtree that predicts the points no better than its root alone.

    Returns the remaining nodes with ``is_leaf``, ``n``, ``own_error`` and ``kept_error``. Bands of
    ``BAND_LEVELS`` levels are processed bottom-up, with each subtree of a band in one group.
    """
    paths = with_paths(nodes)
    residual = col("label") - col("prediction")
    errors = (
        _count_labels_by_node(points, nodes, paths)
        .join(paths.select("node_id", "prediction"), "node_id")
        .groupBy("node_id")
        .agg(
            F.sum("n").alias("n"),
            F.sum(col("n") * residual * residual).alias("own_error"),
        )
    )
    scored_nodes = stage(
        paths.drop("n")
        .join(errors, "node_id", "left")
        .fillna({"n": 0, "own_error": 0.0})
        .withColumn("depth", size("path") - 1)
    )
    decisions = _prune_bands(scored_nodes)
    leaf_ids = decisions.where("is_leaf").select(col("node_id").alias("above"))
    ancestors = scored_nodes.selectExpr(
        "node_id", "explode(slice(path, 1, depth)) AS above"
    )
    pruned_nodes = LookupTable(leaf_ids, ["above"]).join(ancestors, "left_semi")
    return (
        scored_nodes.join(decisions, "node_id")
        .join(pruned_nodes, "node_id", "left_anti")
        .withColumns({name: when(~col("is_leaf"), col(name)) for name in SPLIT_COLUMNS})
        .drop("path", "depth")
    )


def _prune_bands(scored_nodes: DataFrame) -> DataFrame:
    """Compute ``is_leaf`` and ``kept_error`` for every ``node_id``, deepest band first."""
    schema = "node_id bigint, is_leaf boolean, kept_error double"
    decisions = scored_nodes.select(
        "node_id", lit(True).alias("is_leaf"), col("own_error").alias("kept_error")
    ).limit(0)
    max_depth = scored_nodes.agg(F.max("depth")).first()[0] or 0
    for start_depth in reversed(range(0, max_depth + 1, BAND_LEVELS)):
        band = scored_nodes.where(
            col("depth").between(start_depth, start_depth + BAND_LEVELS)
        ).select(
            get("path", start_depth).alias("top_id"),
            "node_id",
            "depth",
            "own_error",
            is_inner().alias("is_inner"),
            *(
                coalesce(child, lit(0)).alias(child)
                for child in ("left_id", "right_id")
            ),
        )
        band_decisions = (
            band.join(decisions.drop("is_leaf"), "node_id", "left")
            .groupBy("top_id")
            .applyInPandas(_prune_subtree, schema)
        )
        decisions = decisions.unionByName(stage(band_decisions))
    return decisions


def _prune_subtree(band: pd.DataFrame) -> pd.DataFrame:
    """Prune a subtree bottom-up; nodes one level below the band already have ``kept_error``."""
    is_processed = band["kept_error"].notna()
    kept_errors = dict(
        zip(band["node_id"][is_processed], band["kept_error"][is_processed])
    )
    decisions = []
    for node in band[~is_processed].sort_values("depth", ascending=False).itertuples():
        subtree_error = (
            kept_errors[node.left_id] + kept_errors[node.right_id]
            if node.is_inner
            else node.own_error
        )
        is_leaf = node.own_error <= subtree_error + NOISE_TOLERANCE
        kept_errors[node.node_id] = node.own_error if is_leaf else subtree_error
        decisions.append((node.node_id, is_leaf, kept_errors[node.node_id]))
    return pd.DataFrame(decisions, columns=["node_id", "is_leaf", "kept_error"])
