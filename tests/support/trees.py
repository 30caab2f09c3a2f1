"""Brute-force reference implementations of the tree operators, on plain lists of points."""

from collections import Counter
from statistics import fmean


def weight(point: dict, feature: int) -> float:
    return next(
        (e["weight"] for e in point["features"] or [] if e["feature"] == feature), 0.0
    )


def split_points(
    points: list[dict], feature: int, threshold: float
) -> tuple[list, list]:
    left = [point for point in points if weight(point, feature) <= threshold]
    return left, [point for point in points if weight(point, feature) > threshold]


def variance(points: list[dict]) -> float:
    mean = fmean(point["label"] for point in points)
    return fmean((point["label"] - mean) ** 2 for point in points)


def gini(points: list[dict]) -> float:
    counts = Counter(point["label"] for point in points)
    return 1 - sum((count / len(points)) ** 2 for count in counts.values())


def gain(
    points: list[dict], feature: int, threshold: float, impurity=variance
) -> float:
    children = [child for child in split_points(points, feature, threshold) if child]
    return impurity(points) - sum(
        len(child) * impurity(child) for child in children
    ) / len(points)


def best_gain(points: list[dict], impurity=variance) -> float:
    features = {
        entry["feature"] for point in points for entry in point["features"] or []
    }
    splits = {
        (feature, weight(point, feature)) for feature in features for point in points
    }
    return max((gain(points, *split, impurity) for split in splits), default=0.0)


def is_inner(node: dict) -> bool:
    return None not in (
        node["feature"],
        node["threshold"],
        node["left_id"],
        node["right_id"],
    )


def traverse_trees(nodes: list[dict], points: list[dict]):
    """Yield each node of every tree with the points routed to it, parents before children."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    stack = [(node, points) for node in nodes if node["tree_level"] == 0]
    while stack:
        node, node_points = stack.pop()
        yield node, node_points
        if is_inner(node):
            left, right = split_points(node_points, node["feature"], node["threshold"])
            stack += [
                (nodes_by_id[node["left_id"]], left),
                (nodes_by_id[node["right_id"]], right),
            ]


def pruned(nodes: list[dict], points: list[dict]) -> list[tuple]:
    """Return ``(node_id, is_leaf, n, own_error, kept_error)`` for each node left after pruning."""
    pruned_subtrees = {}
    for node, node_points in reversed(list(traverse_trees(nodes, points))):
        leaf_error = float(
            sum((point["label"] - node["prediction"]) ** 2 for point in node_points)
        )
        rows = [(node["node_id"], True, len(node_points), leaf_error, leaf_error)]
        if is_inner(node):
            left = pruned_subtrees[node["left_id"]]
            right = pruned_subtrees[node["right_id"]]
            subtree_error = left[0][-1] + right[0][-1]
            if leaf_error > subtree_error + 1e-6:
                rows = [
                    (
                        node["node_id"],
                        False,
                        len(node_points),
                        leaf_error,
                        subtree_error,
                    ),
                    *left,
                    *right,
                ]
        pruned_subtrees[node["node_id"]] = rows
    return rows
