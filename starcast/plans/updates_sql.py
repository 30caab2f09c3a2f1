"""Expected results of the update jobs, as DuckDB SQL reference queries."""

from starcast.plans.shared_sql import LATEST_EVENTS_CTE, EVENT_TEXTS_CTE, NGRAMS_CTES

_MERGED_REVIEWS_CTES = f"""{LATEST_EVENTS_CTE},
merged AS (
    SELECT review_id, business_id, category, split, stars, text, NULL AS last_event_id
    FROM reviews ANTI JOIN deciding USING (review_id)
    UNION ALL
    SELECT review_id, event.business_id, event.category, split, event.stars, event.text, event_id
    FROM deciding AS event LEFT JOIN reviews USING (review_id) WHERE kind <> 'remove')"""

MERGE_REVIEW_FEED = f"WITH {_MERGED_REVIEWS_CTES} SELECT * FROM merged"

MERGE_DICTIONARY_UPDATE = f"""
WITH {EVENT_TEXTS_CTE}, {NGRAMS_CTES},
posted AS (SELECT * FROM texts JOIN grams USING (doc_id) WHERE kind = 'post' AND gram_size <= 2),
added AS (
    SELECT term, count(*) AS occurrences, count(DISTINCT doc_id) AS df FROM posted GROUP BY 1),
terms AS (
    SELECT term, term_id, false AS is_new, coalesce(saved.df, 0) + coalesce(added.df, 0) AS df
    FROM saved_dictionary LEFT JOIN saved_frequencies AS saved USING (term_id)
    LEFT JOIN added USING (term)
    UNION ALL
    SELECT term, (SELECT coalesce(max(term_id), -1) FROM saved_dictionary)
               + row_number() OVER (ORDER BY term), true, df
    FROM added ANTI JOIN saved_dictionary USING (term) WHERE occurrences >= 2)
SELECT *, (SELECT coalesce(max(n_docs), 0) FROM saved_frequencies)
        + (SELECT count(DISTINCT doc_id) FROM posted JOIN terms USING (term)) AS n_docs
FROM terms"""

REFRESH_DOCUMENT_FREQUENCIES = f"""
WITH {_MERGED_REVIEWS_CTES},
texts AS (
    SELECT 'before ' || review_id AS doc_id, text FROM reviews
    UNION ALL SELECT 'after ' || review_id, text FROM merged),
{NGRAMS_CTES}
SELECT term, count(DISTINCT doc_id) FILTER (doc_id LIKE 'before%') AS df_before,
       count(DISTINCT doc_id) FILTER (doc_id LIKE 'after%') AS df_after
FROM grams WHERE gram_size <= 2 GROUP BY term HAVING df_before <> df_after"""
