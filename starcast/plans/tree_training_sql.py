"""DuckDB reference query for the best single split of each feature."""

FEATURE_SPLIT_GAINS = """
WITH points AS (SELECT * FROM labelled_points WHERE split = 'train' AND label IS NOT NULL),
entries AS (SELECT point_id, unnest(features, recursive := true) FROM points),
cells AS (
    SELECT feature, coalesce(weight, 0) AS threshold, count(*) AS n, sum(label) AS total
    FROM (
        SELECT point_id, label, unnest((SELECT list(DISTINCT feature) FROM entries)) AS feature
        FROM points)
    LEFT JOIN entries USING (point_id, feature) GROUP BY ALL),
sides AS (
    SELECT feature, threshold, sum(n) OVER below AS n_left, sum(n) OVER whole - n_left AS n_right,
           sum(total) OVER below AS in_left, sum(total) OVER whole - in_left AS in_right
    FROM cells
    WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY threshold)),
candidates AS (
    SELECT *, n_left * n_right * (in_left / n_left - in_right / n_right) ^ 2
              / (n_left + n_right) ^ 2 AS own
    FROM sides WHERE n_right > 0 QUALIFY own >= (1 - 1e-9) * max(own) OVER (PARTITION BY feature))
SELECT feature, min(threshold) AS threshold, max(own) AS gain, max(n_right)::BIGINT AS n_above
FROM candidates GROUP BY feature"""
