"""DuckDB reference queries for the Naive Bayes experiments.

Each variant is treated as a separate corpus and fitted from scratch.
"""

from starcast.plans.shared_sql import (
    FITTED_CLASS_WEIGHTS_CTES,
    NGRAMS_CTES,
    PREDICTIONS_CTES,
    IS_RATED_TEST,
    IS_RATED_TRAIN,
    REVIEW_TEXTS_CTE,
    RMSE_EXPR,
    STEMMED_WORDS_CTES,
    build_fitted_bayes_ctes,
    build_ngram_ctes,
    log_weights,
    build_subset_cte,
    build_argmax_cte,
)


def _train_test_ctes(corpus_expr: str) -> str:
    return f"{build_subset_cte('training', IS_RATED_TRAIN, corpus_expr)}, {build_subset_cte('tested', IS_RATED_TEST, corpus_expr)}"


STEMMING_COMPARISON = f"""
WITH texts AS (
    SELECT stemmed || ' ' || review_id AS doc_id, *
    FROM (SELECT unnest([false, true]) AS stemmed, * FROM reviews)),
{STEMMED_WORDS_CTES},
either AS (
    SELECT * FROM words WHERE doc_id LIKE 'false%'
    UNION ALL SELECT * FROM stemmed_words WHERE doc_id LIKE 'true%'),
{build_ngram_ctes("either")}, {_train_test_ctes("stemmed")}, {build_fitted_bayes_ctes()}
SELECT stemmed, n_terms, count(*) AS n, {RMSE_EXPR} AS rmse FROM predictions GROUP BY ALL"""

NGRAM_ORDER_COMPARISON = f"""
WITH {REVIEW_TEXTS_CTE}, {NGRAMS_CTES}, {_train_test_ctes("unnest([1, 2, 3])")}, {build_fitted_bayes_ctes(max_size="corpus")}
SELECT corpus AS max_size, n_terms, count(*) AS n, {RMSE_EXPR} AS rmse FROM predictions GROUP BY ALL"""

BAYES_SMOOTHING_SWEEP = f"""
WITH {REVIEW_TEXTS_CTE}, {NGRAMS_CTES}, {_train_test_ctes("unnest([0.25, 1, 4, 16])::DOUBLE")},
{build_fitted_bayes_ctes(alpha="corpus")}
SELECT corpus AS alpha, count(*) AS n, {RMSE_EXPR} AS rmse FROM predictions GROUP BY ALL"""

TERM_PRUNING_SWEEP = f"""
WITH {REVIEW_TEXTS_CTE}, {NGRAMS_CTES},
{_train_test_ctes("unnest(flatten([[[support, llr] FOR llr IN [0, 1, 50]] FOR support IN [2, 5, 20]]))")},
{build_fitted_bayes_ctes(min_support="corpus[1]", min_llr="corpus[2]")}
SELECT corpus[1] AS min_support, corpus[2] AS min_llr, n_terms, count(*) AS n, {RMSE_EXPR} AS rmse
FROM predictions GROUP BY ALL"""

CATEGORY_TRANSFER_RMSE = f"""
WITH {REVIEW_TEXTS_CTE}, {NGRAMS_CTES}, {build_subset_cte("training", IS_RATED_TRAIN, "category")},
{build_subset_cte("tested", IS_RATED_TEST, "unnest((SELECT list(DISTINCT corpus) FROM training))")},
{build_fitted_bayes_ctes(max_size=1)}
SELECT corpus AS train_category, category AS test_category, count(*) AS n, {RMSE_EXPR} AS rmse
FROM predictions WHERE category IS NOT NULL GROUP BY ALL"""

BAYES_CROSS_VALIDATION = f"""
WITH {REVIEW_TEXTS_CTE}, {NGRAMS_CTES}, {build_subset_cte("copies", IS_RATED_TRAIN, "unnest([0, 1, 2, 3, 4])")},
training AS (SELECT * FROM copies WHERE (review_id - corpus) % 5 <> 0),
tested AS (SELECT * FROM copies WHERE (review_id - corpus) % 5 = 0),
{build_fitted_bayes_ctes()}
SELECT corpus AS fold, n_terms, count(*) AS n, {RMSE_EXPR} AS rmse FROM predictions GROUP BY ALL"""

BAYES_YEARLY_BACKTEST = f"""
WITH {REVIEW_TEXTS_CTE}, {NGRAMS_CTES}, {build_subset_cte("tested", "stars IS NOT NULL", "year(posted_at)::INT")},
training AS (
    SELECT later.corpus, doc_id, stars
    FROM tested JOIN (SELECT DISTINCT corpus FROM tested) AS later ON tested.corpus < later.corpus),
{build_fitted_bayes_ctes()}
SELECT corpus AS test_year, n_train, count(*) AS n, {RMSE_EXPR} AS rmse
FROM predictions JOIN (SELECT corpus, count(*) AS n_train FROM training GROUP BY 1) USING (corpus)
GROUP BY ALL"""

BAYES_SCORING_COMPARISON = f"""
WITH texts AS (SELECT point_id AS doc_id, split, label AS stars FROM labelled_points),
{_train_test_ctes("unnest(['none', 'l2', 'log_l2'])")},
entries AS (
    SELECT point_id AS doc_id, feature AS term_id, weight AS raw,
           sqrt(sum(weight ^ 2) OVER (PARTITION BY point_id)) AS l2
    FROM (SELECT point_id, unnest(features, recursive := true) FROM labelled_points)
    WHERE weight <> 0),
tested_weights AS (
    SELECT doc_id, term_id, unnest(['none', 'l2', 'log_l2']) AS corpus,
           unnest([raw, raw / l2, log2(1 + raw) / l2]) AS weight
    FROM entries),
training_weights AS (SELECT * FROM tested_weights), {FITTED_CLASS_WEIGHTS_CTES},
known AS (SELECT DISTINCT corpus, term_id, term_id AS term FROM sums),
{log_weights()}, {PREDICTIONS_CTES}, {build_argmax_cte("by_complement", "scores", "complement_score")}
SELECT corpus AS norm, scoring, count(*) AS n, {RMSE_EXPR} AS rmse,
       avg((predicted = stars)::INT) AS accuracy
FROM (
    SELECT 'standard' AS scoring, * FROM predictions
    UNION ALL SELECT 'complement', * FROM by_complement)
GROUP BY ALL"""
