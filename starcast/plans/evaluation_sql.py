"""DuckDB reference queries for the evaluation jobs that have exact results."""

from starcast.plans.shared_sql import IS_RATED_TEST, IS_RATED_TRAIN, RMSE_EXPR

_PREDICTION_LOG_CTES = """
logged AS (SELECT DISTINCT *, predicted - stars AS error FROM prediction_log),
scored AS (SELECT * FROM logged WHERE error IS NOT NULL)"""

RMSE_BY_MODEL = f"""
WITH {_PREDICTION_LOG_CTES}
SELECT model, count(error) AS n, count(*) - count(error) AS n_unscored, avg(error ^ 2) AS mse,
       {RMSE_EXPR} AS rmse, avg(error) AS bias
FROM logged GROUP BY model"""

RANK_MODELS_BY_CATEGORY = f"""
WITH {_PREDICTION_LOG_CTES}
SELECT *, rank() OVER (PARTITION BY category ORDER BY round(rmse, 9))::INT AS place
FROM (SELECT category, model, count(*) AS n, {RMSE_EXPR} AS rmse FROM scored GROUP BY ALL)"""

CONFUSION_MATRIX = f"""
WITH {_PREDICTION_LOG_CTES}
SELECT *, n / sum(n) OVER (PARTITION BY model, stars) AS share_of_actual,
       n / sum(n) OVER (PARTITION BY model, predicted_class) AS share_of_predicted
FROM (
    SELECT model, stars, floor(predicted + 0.5)::BIGINT AS predicted_class, count(*) AS n
    FROM scored GROUP BY ALL)"""

PAIRED_MODEL_COMPARISON = f"""
WITH {_PREDICTION_LOG_CTES},
pairs AS (
    SELECT a.model AS model_a, b.model AS model_b, a.error ^ 2 AS loss_a, b.error ^ 2 AS loss_b,
           loss_a - loss_b AS gap
    FROM scored AS a JOIN scored AS b USING (doc_id) WHERE a.model < b.model)
SELECT model_a, model_b, count(*) AS n, sqrt(avg(loss_a)) AS rmse_a, sqrt(avg(loss_b)) AS rmse_b,
       count(*) FILTER (gap < -1e-9) AS wins_a, count(*) FILTER (gap > 1e-9) AS wins_b,
       if(stddev_samp(gap) >= 1e-9, avg(gap) / (stddev_samp(gap) / sqrt(count(*))), NULL) AS t_value
FROM pairs GROUP BY ALL"""

RATING_BASELINES = f"""
WITH training AS (SELECT * FROM reviews WHERE {IS_RATED_TRAIN}),
guesses AS (
    SELECT stars, (SELECT avg(stars) FROM training) AS mean,
           unnest(['mean', 'commonest', 'category_mean', 'business_mean']) AS baseline,
           unnest([
               (SELECT avg(stars) FROM training),
               (SELECT stars FROM training GROUP BY stars ORDER BY count(*) DESC, stars LIMIT 1),
               (SELECT avg(stars) FROM training WHERE category = test.category),
               (SELECT avg(stars) FROM training WHERE business_id = test.business_id)]) AS guess
    FROM reviews AS test WHERE {IS_RATED_TEST})
SELECT baseline, count(*) AS n, count(*) - count(guess) AS n_fallback, {RMSE_EXPR} ^ 2 AS mse,
       {RMSE_EXPR} AS rmse
FROM (SELECT *, coalesce(guess, mean) AS predicted FROM guesses WHERE mean IS NOT NULL)
GROUP BY baseline"""
