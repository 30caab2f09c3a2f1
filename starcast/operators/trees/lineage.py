"""Tree structure helpers: identify internal nodes and compute root-to-node paths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, when

from starcast.operators.joins import null_safe_join
from starcast.staging import stage

SPLIT_COLUMNS = ("feature", "threshold", "left_id", "right_id")


def is_inner() -> Column:
    """Return a predicate for internal nodes; a node with any null split column is a leaf."""
    has_feature, has_threshold, has_left, has_right = (
        col(name).isNotNull() for name in SPLIT_COLUMNS
    )
    return has_feature & has_threshold & has_left & has_right


def with_paths(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the nodes reachable from a root, each with ``path``: the ids from the root to itself.

    Uses pointer jumping: each self-join doubles the known path length, so depth 30 takes five.
    """
    max_depth = nodes.agg(F.max("tree_level")).first()[0] or 0
    keys = [*by, "node_id"]
    roots = nodes.filter(col("tree_level") == 0).select(
        *keys, lit(None).cast("bigint").alias("above")
    )
    children = nodes.filter(is_inner()).select(
        *by, explode(array("left_id", "right_id")).alias("child"), "node_id"
    )
    paths = roots.union(children).withColumn("path", array("node_id"))
    for _ in range(max_depth.bit_length()):
        # A completed path joins to its own node, so that the roots do not become hot keys.
        ancestors = paths.toDF(*by, "next", "upper_above", "upper_path")
        descendants = paths.withColumn("next", coalesce("above", "node_id"))
        extended_path = when(col("above").isNotNull(), concat("upper_path", "path"))
        doubled_paths = null_safe_join(descendants, ancestors, [*by, "next"]).select(
            *keys,
            col("upper_above").alias("above"),
            coalesce(extended_path, "path").alias("path")
        )
        paths = stage(doubled_paths)
    return stage(
        null_safe_join(nodes, paths.filter(col("above").isNull()).drop("above"), keys)
    )
