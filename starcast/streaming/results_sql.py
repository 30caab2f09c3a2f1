"""Expected results of the streaming jobs once caught up, as DuckDB SQL reference queries."""

from starcast.plans.shared_sql import (
    LATEST_EVENTS_CTE,
    EVENT_TEXTS_CTE,
    NGRAMS_CTES,
    LINE_TEXTS_CTE,
    PARSED_VECTORS_CTES,
    RMSE_EXPR,
    STORED_BAYES_CTES,
    VOTES_CTE,
    build_tree_traversal_ctes,
)

STREAM_INGEST_REVIEW_LINES = f"""
WITH {LINE_TEXTS_CTE}
SELECT doc_id AS line_id, category, split, stars, text FROM texts"""

STREAM_FOREST_PREDICT = f"""
WITH RECURSIVE {PARSED_VECTORS_CTES},
points AS (SELECT line_id AS point_id, label, features FROM vectors WHERE status = 'ok'),
{build_tree_traversal_ctes("forest")}, {VOTES_CTE}
SELECT point_id AS line_id, label, predicted, n_votes FROM votes"""

STREAM_PREDICT_RATINGS = f"""
WITH {EVENT_TEXTS_CTE}, {STORED_BAYES_CTES}
SELECT event_id, review_id, stars, predicted FROM predictions WHERE kind <> 'remove'"""

STREAM_DAILY_RMSE = f"""
WITH {EVENT_TEXTS_CTE}, {STORED_BAYES_CTES}
SELECT event_at::DATE AS event_day, count(*) AS n, count(*) FILTER (n_known = 0) AS n_blind,
       {RMSE_EXPR} AS rmse
FROM predictions WHERE kind = 'post' AND stars IS NOT NULL AND event_at IS NOT NULL GROUP BY 1"""

STREAM_BUSINESS_RATINGS = f"""
WITH {LATEST_EVENTS_CTE},
texts AS (SELECT event_id AS doc_id, * FROM deciding WHERE kind <> 'remove'), {STORED_BAYES_CTES}
SELECT business_id, count(*) AS n_reviews, avg(predicted) AS mean_predicted,
       avg(stars) AS mean_stars
FROM predictions WHERE business_id IS NOT NULL GROUP BY business_id"""

STREAM_NEW_TERMS = f"""
WITH {EVENT_TEXTS_CTE}, {NGRAMS_CTES}
SELECT term, count(*) AS occurrences, count(DISTINCT doc_id) AS df, min(event_at)::DATE AS first_day
FROM texts JOIN grams USING (doc_id) ANTI JOIN saved_dictionary USING (term)
WHERE kind = 'post' AND gram_size <= 2 GROUP BY term HAVING count(*) >= 2"""

STREAM_BAYES_UPDATE = f"""
WITH {EVENT_TEXTS_CTE}, {STORED_BAYES_CTES}
SELECT term_id, stars, sum(total) AS total, count(event_id) AS n_added
FROM (
    SELECT term_id, stars, total, NULL AS event_id FROM saved_class_weights
    UNION ALL
    SELECT term_id, stars, weight, event_id FROM texts JOIN tested_weights USING (doc_id)
    WHERE kind = 'post' AND stars IS NOT NULL)
GROUP BY term_id, stars"""
