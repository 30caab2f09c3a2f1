"""DuckDB reference queries for the Naive Bayes training jobs."""

from starcast.plans.shared_sql import (
    NGRAMS_CTES,
    LINE_TEXTS_CTE,
    IS_RATED_TEST,
    IS_RATED_TRAIN,
    REVIEW_TEXTS_CTE,
    RMSE_EXPR,
    STEMMED_NGRAMS_CTES,
    STORED_CLASS_WEIGHTS_CTES,
    STORED_VOCABULARY_CTE,
    VALID_LINES_SQL,
    build_fitted_bayes_ctes,
    log_weights,
    build_subset_cte,
    build_stem_ctes,
)

_CATEGORY_SPLIT_CTES = f"""
{build_subset_cte("training", IS_RATED_TRAIN, "category")}, {build_subset_cte("tested", IS_RATED_TEST, "category")}"""

BAYES_RATING_RMSE = f"""
WITH {LINE_TEXTS_CTE}, {STEMMED_NGRAMS_CTES}, {_CATEGORY_SPLIT_CTES}, {build_fitted_bayes_ctes()}
SELECT category, count(*) AS n, {RMSE_EXPR} ^ 2 AS mse, {RMSE_EXPR} AS rmse FROM predictions GROUP BY ALL"""

BAYES_RATING_RMSE_LEGACY = f"""
WITH cut AS (SELECT *, lower(string_split(text, ',')[1]) AS word FROM ({VALID_LINES_SQL})),
{build_stem_ctes("cut")},
texts AS (SELECT doc_id, category, split, stars, stem AS text FROM cut JOIN stems USING (word)),
{NGRAMS_CTES}, {_CATEGORY_SPLIT_CTES}, {build_fitted_bayes_ctes(scored_size=1)}
SELECT category, count(*) AS n, {RMSE_EXPR} AS rmse, sqrt(avg((label_id - stars) ^ 2)) AS index_rmse
FROM predictions GROUP BY ALL"""

BAYES_TRAIN = f"""
WITH {REVIEW_TEXTS_CTE}, {NGRAMS_CTES}, {build_subset_cte("training", IS_RATED_TRAIN)}, {build_subset_cte("tested", "false")},
{build_fitted_bayes_ctes()}
SELECT class AS stars, term, label_id, total, standard AS standard_weight,
       complement AS complement_weight
FROM model"""

BAYES_MODEL_ROUNDTRIP = f"""
WITH {STORED_VOCABULARY_CTE}, {STORED_CLASS_WEIGHTS_CTES}, {log_weights()}
SELECT term_id, class AS stars, label_id, term, df, n_docs, total
FROM model JOIN known USING (term, term_id)"""

BAYES_TOP_TERMS = f"""
WITH {REVIEW_TEXTS_CTE}, {NGRAMS_CTES}, {_CATEGORY_SPLIT_CTES}, {build_fitted_bayes_ctes(max_size=1)}
SELECT corpus AS category, class AS stars, row_number() OVER (
           PARTITION BY corpus, class ORDER BY round(standard + complement, 9) DESC, term
       )::INT AS place, term, standard + complement AS lift
FROM model WHERE total > 0 QUALIFY place <= 20"""
