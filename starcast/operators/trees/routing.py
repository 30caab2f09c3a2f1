"""Route points through decision trees to their leaf nodes."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from starcast.functions.arrays import array_sum, majority_vote
from starcast.limits import BROADCAST_NODES, TASK_ENTRIES
from starcast.operators.joins import LookupTable, null_safe_join
from starcast.operators.rows import with_struct_fields
from starcast.operators.trees.lineage import SPLIT_COLUMNS, is_inner, with_paths
from starcast.staging import stage

_ENTRY_FIELDS = ("feature", "weight")
_LEAF_FIELDS = ("tree_no", "node_id", "n_splits", "prediction")
_LEAF_SCHEMA = "tree_no int, node_id bigint, n_splits int, prediction double"


class TreeRouter:
    """Routes points through trees that are prepared once and reused across batches.

    The node table should be cheap to scan. Levels that fit within the broadcast limit, normally
    all of them, are traversed map-side. Points that need deeper levels are then shuffled to the
    subtrees they enter.
    """

    def __init__(self, nodes: DataFrame, by: Sequence[str] = ()):
        spark = nodes.sparkSession
        limit = BROADCAST_NODES.of(spark)
        broadcast_nodes = _fill_node_nulls(nodes, model_key(by).alias("model"))
        self._by = list(by)
        self._cut = None
        if nodes.count() > limit:
            self._cut = _max_broadcast_level(nodes, limit)
            self._nodes = with_paths(nodes, by)
            broadcast_nodes = broadcast_nodes.where(col("tree_level") <= self._cut)
        self._find_leaves = _make_leaf_finder(spark, broadcast_nodes.toArrow())

    def route(self, points: DataFrame) -> DataFrame:
        """Add ``leaves``, with one ``struct<tree_no, node_id, n_splits, prediction>`` per tree.

        The array is ordered by tree, and is empty if the point's ``by`` keys have no model.
        """
        leaves = self._find_leaves(model_key(self._by), coalesce("features", array()))
        traversed = with_struct_fields(points, struct(leaves.alias("leaves")))
        if self._cut is None:
            return traversed
        partial_routes = stage(traversed)
        final_leaves = _traverse_subtrees(
            partial_routes, self._nodes, self._cut, self._by
        )
        routed = null_safe_join(
            partial_routes.drop("leaves"), final_leaves, [*self._by, "point_id"], "left"
        )
        return routed.withColumn("leaves", coalesce("leaves", array()))

    def predict_mean(self, points: DataFrame) -> DataFrame:
        """Add ``predicted``, the mean leaf prediction. Points without a model are dropped."""
        values = col("leaves.prediction")
        return self._reached(points).withColumn(
            "predicted", array_sum(values) / F.size(values)
        )

    def predict_vote(self, points: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``n_votes`` by majority vote. Points without a model are dropped."""
        voted = with_struct_fields(
            self._reached(points), majority_vote(col("leaves.prediction"))
        )
        return voted.withColumnRenamed("value", "predicted")

    def _reached(self, points: DataFrame) -> DataFrame:
        return self.route(points).where("size(leaves) > 0")


def _max_broadcast_level(nodes: DataFrame, limit: int) -> int:
    level_sizes = sorted(nodes.groupBy("tree_level").count().collect())
    n_levels = np.sum(np.cumsum([size for _, size in level_sizes]) <= limit)
    if not n_levels:
        raise ValueError(
            f"there are more trees than {BROADCAST_NODES.setting} allows nodes"
        )
    return level_sizes[n_levels - 1].tree_level


def model_key(by: Sequence[str]) -> Column:
    """Serialize the ``by`` columns into the string key that tasks use to look up a model."""
    return to_json(struct(*by)) if by else lit("")


def _fill_node_nulls(nodes: DataFrame, *keys: Column | str) -> DataFrame:
    """Fill null split columns with 0, since nulls would coerce 64-bit ids to floats in NumPy."""
    return nodes.select(
        *keys,
        "tree_no",
        "node_id",
        "tree_level",
        "prediction",
        is_inner().alias("is_inner"),
        *(coalesce(name, lit(0)).alias(name) for name in SPLIT_COLUMNS),
    )


def _build_node_arrays(nodes: pa.Table) -> dict[str, np.ndarray]:
    """Convert node columns to NumPy arrays, with child ids resolved to array indices.

    Traversal stops at a node whose children are not in ``nodes``.
    """
    names = ("tree_no", "node_id", "prediction", "feature", "threshold")
    arrays = {name: nodes[name].to_numpy() for name in names}
    node_index = pd.Index(arrays["node_id"])
    arrays["left"] = node_index.get_indexer(nodes["left_id"].to_numpy())
    arrays["right"] = node_index.get_indexer(nodes["right_id"].to_numpy())
    arrays["goes_on"] = nodes["is_inner"].to_numpy() & (arrays["left"] >= 0)
    level = nodes["tree_level"].to_numpy()
    roots = np.flatnonzero(level == level.min())
    arrays["tops"] = roots[np.argsort(arrays["tree_no"][roots])]
    return arrays


def _traverse_trees(
    trees: dict[str, np.ndarray], vectors: pa.ListArray
) -> pa.StructArray:
    """Return the leaf each vector reaches in each tree, ordered by vector and then by tree.

    The traversal is vectorized: each iteration advances all active paths by one level.
    """
    entries = vectors.flatten()
    row_ids = pc.list_parent_indices(vectors).to_numpy().astype(np.int64)
    entry_keys = np.append(
        (row_ids << 32) + entries.field("feature").to_numpy(), np.iinfo(np.int64).max
    )
    weights = np.append(entries.field("weight").to_numpy(), 0.0)

    current = np.tile(trees["tops"], len(vectors))
    n_splits = np.zeros(len(current), dtype=np.int32)
    active = np.flatnonzero(trees["goes_on"][current])
    while len(active):
        node = current[active]
        lookup_keys = ((active // len(trees["tops"])) << 32) + trees["feature"][node]
        positions = np.searchsorted(entry_keys, lookup_keys)
        weight = np.where(entry_keys[positions] == lookup_keys, weights[positions], 0.0)
        goes_left = weight <= trees["threshold"][node]
        child = np.where(goes_left, trees["left"][node], trees["right"][node])
        current[active] = child
        n_splits[active] += 1
        active = active[trees["goes_on"][child]]
    columns = [
        trees["tree_no"][current],
        trees["node_id"][current],
        n_splits,
        trees["prediction"][current],
    ]
    return pa.StructArray.from_arrays(columns, _LEAF_FIELDS)


def _make_leaf_finder(
    spark: SparkSession, nodes: pa.Table
) -> Callable[[Column, Column], Column]:
    """Broadcast the node arrays and return a UDF that maps a model key and a vector to leaves."""
    rows_by_model = (
        nodes["model"].to_pandas().groupby(nodes["model"].to_numpy()).indices
    )
    models = spark.sparkContext.broadcast(
        {
            key: _build_node_arrays(nodes.take(rows))
            for key, rows in rows_by_model.items()
        }
    )
    leaf_type = pa.struct(
        zip(_LEAF_FIELDS, (pa.int32(), pa.int64(), pa.int32(), pa.float64()))
    )

    @arrow_udf(f"array<struct<{_LEAF_SCHEMA}>>")
    def find_leaves(keys: pa.Array, vectors: pa.Array) -> pa.Array:
        encoded_keys = keys.dictionary_encode()
        codes = encoded_keys.indices.to_numpy()
        chunks = []
        for code, key in enumerate(encoded_keys.dictionary.to_pylist()):
            model_vectors = vectors.filter(codes == code)
            trees = models.value.get(key)
            leaves = (
                _traverse_trees(trees, model_vectors)
                if trees
                else pa.array([], leaf_type)
            )
            offsets = np.arange(len(model_vectors) + 1, dtype=np.int32) * (
                len(leaves) // len(model_vectors)
            )
            chunks.append(pa.ListArray.from_arrays(offsets, leaves))
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(codes, kind="stable"))
        )

    return find_leaves


def _traverse_subtrees(
    partial_routes: DataFrame, nodes: DataFrame, cutoff_level: int, by: Sequence[str]
) -> DataFrame:
    """Resume the traversals that stopped at ``cutoff_level``, cogrouped by subtree and salt.

    To handle skew, each subtree is replicated across as many salt buckets (``shares``) as its
    points' vector entries require. A point that reached a leaf above the cutoff is shuffled
    without its vector.
    """
    subtree_keys = [*by, "top_id"]
    vector = coalesce(when(col("n_splits") >= cutoff_level, col("features")), array())
    traversals = partial_routes.select(
        *by, "point_id", "features", inline("leaves")
    ).select(
        *by,
        col("node_id").alias("top_id"),
        "point_id",
        *(vector[name].alias(name) for name in _ENTRY_FIELDS),
        "n_splits",
    )
    load = F.sum(F.size("feature") + 1)
    salt_counts = stage(
        traversals.groupBy(subtree_keys).agg(
            load.alias("load"),
            ceil(load / TASK_ENTRIES.of(partial_routes.sparkSession)).alias("shares"),
        )
    )
    lookup = LookupTable(salt_counts, subtree_keys, col("load"))
    salted_points = lookup.join(traversals).withColumn(
        "share", pmod(xxhash64("point_id"), "shares")
    )
    root_id = coalesce(get("path", cutoff_level), "node_id").alias("top_id")
    all_salts = expr("explode(sequence(0L, shares - 1))")
    replicated_nodes = stage(
        lookup.join(_fill_node_nulls(nodes, *by, root_id))
    ).withColumn("share", all_salts)

    def traverse_subtree(points: pa.Table, subtree_nodes: pa.Table) -> pa.Table:
        lists = [points[name].combine_chunks() for name in _ENTRY_FIELDS]
        entries = pa.StructArray.from_arrays(
            [values.values for values in lists], _ENTRY_FIELDS
        )
        leaves = _traverse_trees(
            _build_node_arrays(subtree_nodes),
            pa.ListArray.from_arrays(lists[0].offsets, entries),
        )
        columns = dict(zip(_LEAF_FIELDS, leaves.flatten()))
        columns["n_splits"] = pc.add(columns["n_splits"], points["n_splits"])
        return pa.table({name: points[name] for name in (*by, "point_id")} | columns)

    schema = f"{traversals.select(*by, 'point_id').schema.toDDL()}, {_LEAF_SCHEMA}"
    return (
        salted_points.groupBy(*subtree_keys, "share")
        .cogroup(replicated_nodes.groupBy(*subtree_keys, "share"))
        .applyInArrow(traverse_subtree, schema)
        .groupBy(*by, "point_id")
        .agg(sort_array(collect_list(struct(*_LEAF_FIELDS))).alias("leaves"))
    )
