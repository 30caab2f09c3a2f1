"""Connected components using alternating large-star and small-star steps (Kiveris et al. 2014).

Neither step increases the edge count, and chains shrink geometrically. Adjacency lists are never
collected: the minimum neighbor is computed with partial aggregation, and adaptive query execution
splits the skewed join partitions of high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from starcast.staging import release, stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``input_edges`` must contain distinct ``(high, low)`` pairs. Root nodes have no output row.
    """
    edges = stage(input_edges)
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = stage(_small_star_step(_large_star_step(edges)))
        release(previous_edges)
    return edges.toDF("node", "root")


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined_df = edges.join(min_neighbors, "low", "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined_df = edges.join(min_neighbors, "high")
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    has_extra_edges = (bool_or("is_high") & (count("*") > 1)).alias("tangled")
    return endpoints.groupBy("node").agg(has_extra_edges).filter("tangled").isEmpty()
