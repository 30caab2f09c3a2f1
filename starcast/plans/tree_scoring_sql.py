"""DuckDB reference queries for the tree scoring jobs."""

from starcast.plans.shared_sql import VOTES_CTE, build_tree_traversal_ctes


def _build_traversal_ctes(model: str, condition: str) -> str:
    return f"RECURSIVE points AS (SELECT * FROM labelled_points WHERE {condition}), {build_tree_traversal_ctes(model)}"


SAVED_TREE_PREDICT = f"""
WITH {_build_traversal_ctes("tree", "true")}
SELECT point_id, node_id AS leaf_id, n_splits, prediction AS predicted FROM leaves"""

SAVED_FOREST_PREDICT = f"""
WITH {_build_traversal_ctes("forest", "true")}, {VOTES_CTE}
SELECT point_id, predicted, n_votes, mean_vote FROM votes"""

FOREST_SIZE_CURVE = f"""
WITH {_build_traversal_ctes("forest", "split = 'test' AND label IS NOT NULL")},
tallies AS (
    SELECT sizes.tree_no, point_id, label, prediction, count(*) AS n
    FROM leaves JOIN (SELECT DISTINCT tree_no FROM nodes) AS sizes
    ON leaves.tree_no <= sizes.tree_no GROUP BY ALL),
verdicts AS (
    SELECT tree_no, label, first(prediction ORDER BY n DESC, prediction) AS predicted
    FROM tallies GROUP BY tree_no, point_id, label)
SELECT tree_no, count(*) AS n, sqrt(avg((predicted - label) ^ 2)) AS rmse,
       avg((predicted = label)::INT) AS accuracy
FROM verdicts GROUP BY tree_no"""

FOREST_FEATURE_IMPORTANCE = f"""
WITH {_build_traversal_ctes("forest", "split = 'train' AND label IS NOT NULL")},
impurities AS (
    SELECT node_id, sum(n) * (1 - sum(n ^ 2) / sum(n) ^ 2) AS impurity
    FROM (SELECT node_id, label, count(*) AS n FROM visits GROUP BY ALL) GROUP BY node_id),
features AS (
    SELECT feature, count(*) AS n_nodes, sum(
        coalesce(own.impurity, 0) - coalesce(low.impurity, 0) - coalesce(high.impurity, 0)
    ) AS total, if(total < 1e-6, 0, total) AS decrease
    FROM nodes LEFT JOIN impurities AS own USING (node_id)
    LEFT JOIN impurities AS low ON low.node_id = left_id
    LEFT JOIN impurities AS high ON high.node_id = right_id
    WHERE is_inner GROUP BY feature)
SELECT feature, n_nodes, decrease,
       coalesce(decrease / nullif(sum(decrease) OVER (), 0), 0) AS importance
FROM features"""
