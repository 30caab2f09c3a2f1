"""DuckDB reference queries for scoring with the stored Naive Bayes model."""

from starcast.plans.shared_sql import (
    REVIEW_TEXTS_CTE,
    RMSE_EXPR,
    STORED_BAYES_CTES,
    build_argmax_cte,
)

BAYES_CLASS_SCORES = f"""
WITH {REVIEW_TEXTS_CTE}, {STORED_BAYES_CTES}
SELECT review_id, class AS class_stars, standard_score, complement_score FROM scores"""

BAYES_PREDICT = f"""
WITH {REVIEW_TEXTS_CTE}, {STORED_BAYES_CTES}
SELECT review_id, predicted, standard_score AS score, n_known AS n_terms FROM predictions"""

BAYES_EXPLAIN_PREDICTIONS = f"""
WITH {REVIEW_TEXTS_CTE}, {STORED_BAYES_CTES},
losers AS (SELECT * FROM scores ANTI JOIN predictions USING (doc_id, class)),
{build_argmax_cte("seconds", "losers")},
pulls AS (
    SELECT best.review_id, best.predicted, seconds.predicted AS runner_up, held.term,
           weight * (pro.standard - contra.standard) AS pull
    FROM predictions AS best JOIN seconds USING (doc_id) JOIN tested_weights AS held USING (doc_id)
    JOIN model AS pro ON pro.term_id = held.term_id AND pro.class = best.predicted
    JOIN model AS contra ON contra.term_id = held.term_id AND contra.class = seconds.predicted)
SELECT review_id,
       row_number() OVER (PARTITION BY review_id ORDER BY round(pull, 9) DESC, term)::INT AS place,
       predicted, runner_up, term, pull
FROM pulls QUALIFY place <= 3"""

BUSINESS_PREDICTED_RATINGS = f"""
WITH {REVIEW_TEXTS_CTE}, {STORED_BAYES_CTES}
SELECT business_id, count(*) AS n_reviews, count(stars) AS n_rated,
       avg(predicted) AS mean_predicted, avg(stars) AS mean_stars,
       avg(coalesce(stars, predicted)) AS mean_filled, {RMSE_EXPR} AS rmse
FROM predictions WHERE business_id IS NOT NULL GROUP BY business_id"""

BAYES_WORST_ERRORS = f"""
WITH {REVIEW_TEXTS_CTE}, {STORED_BAYES_CTES}
SELECT category, row_number() OVER (
           PARTITION BY category ORDER BY abs(predicted - stars) DESC, n_known DESC, review_id
       )::INT AS place, review_id, stars, predicted, n_known AS n_terms
FROM predictions WHERE stars IS NOT NULL AND category IS NOT NULL AND n_known > 0
QUALIFY place <= 20"""
