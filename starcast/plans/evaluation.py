"""Jobs that evaluate rating models from their logged predictions and compute baselines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    percentile_approx,
    rank,
    sqrt,
    struct,
    try_divide,
    when,
)

from starcast.functions.errors import (
    prediction_error,
    mse,
    round_to_class,
    rmse,
    squared_error,
)
from starcast.operators.evaluation import bootstrap_rmse, compare_pairwise, fit_blend
from starcast.operators.joins import join_group_stats
from starcast.operators.rows import explode_variants
from starcast.plans import inputs
from starcast.sources.tables import read_table

ERROR_PERCENTILES = (50, 90, 99)

# The rank error of an approximate quantile is at most row count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _load_prediction_log(spark: SparkSession, source: str) -> DataFrame:
    """Read and deduplicate the prediction log; re-logged rows are exact duplicates."""
    return read_table(spark, source, "prediction_log").distinct()


def _load_scored_predictions(spark: SparkSession, source: str) -> DataFrame:
    return _load_prediction_log(spark, source).filter(
        "stars IS NOT NULL AND predicted IS NOT NULL"
    )


def rmse_by_model(spark: SparkSession, source: str) -> DataFrame:
    """Report each model's number of predictions, mean squared error, RMSE and bias."""
    return (
        _load_prediction_log(spark, source)
        .groupBy("model")
        .agg(
            count(prediction_error()).alias("n"),
            count_if(prediction_error().isNull()).alias("n_unscored"),
            mse().alias("mse"),
            rmse().alias("rmse"),
            avg(prediction_error()).alias("bias"),
        )
    )


def rank_models_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Rank the models by RMSE within each business category; tied models get the same rank."""
    rmse_rank = rank().over(Window.partitionBy("category").orderBy(F.round("rmse", 9)))
    return (
        _load_scored_predictions(spark, source)
        .groupBy("category", "model")
        .agg(count("*").alias("n"), rmse().alias("rmse"))
        .withColumn("place", rmse_rank)
    )


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's confusion matrix; the diagonal shares are recall and precision."""
    cell_counts = (
        _load_scored_predictions(spark, source)
        .groupBy("model", "stars", round_to_class().alias("predicted_class"))
        .agg(count("*").alias("n"))
    )
    share_partition_cols = {
        "share_of_actual": "stars",
        "share_of_predicted": "predicted_class",
    }
    return cell_counts.withColumns(
        {
            name: col("n") / F.sum("n").over(Window.partitionBy("model", partition_col))
            for name, partition_col in share_partition_cols.items()
        }
    )


def paired_model_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare each pair of models with a paired t-test on the documents that both scored."""
    return compare_pairwise(read_table(spark, source, "prediction_log"))


def blend_model_weights(spark: SparkSession, source: str) -> DataFrame:
    """Fit the linear blend of the models' predictions that minimizes RMSE."""
    return fit_blend(read_table(spark, source, "prediction_log"))


def rmse_bootstrap_interval(spark: SparkSession, source: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's RMSE."""
    return bootstrap_rmse(_load_scored_predictions(spark, source))


def approx_error_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and tail percentiles of absolute error per model and category."""
    probabilities = [percentile / 100 for percentile in ERROR_PERCENTILES]
    quantiles = percentile_approx(
        F.abs(prediction_error()), probabilities, QUANTILE_ACCURACY
    )
    labelled_quantiles = arrays_zip(
        lit(list(ERROR_PERCENTILES)).alias("pct"), "abs_error"
    )
    return (
        _load_scored_predictions(spark, source)
        .groupBy("model", "category")
        .agg(count("*").alias("n"), quantiles.alias("abs_error"))
        .select("model", "category", "n", inline(labelled_quantiles))
        .select("model", "category", "pct", "n", "abs_error")
    )


def rating_baselines(spark: SparkSession, source: str) -> DataFrame:
    """Report the test error of baselines that ignore the text, which every model must outperform.

    The baselines are the global mean, mode, category mean and business mean of the training
    ratings. Reviews are pre-aggregated to counts per key and rating, so a skewed business or
    category does not send all of its reviews to one task.
    """
    reviews = read_table(spark, source, "reviews").filter(inputs.IS_RATED)
    stars, n_train, n_test, baseline = map(
        col, ("stars", "n_train", "n_test", "baseline")
    )
    global_stats = (
        reviews.filter(inputs.IS_TRAIN)
        .groupBy("stars")
        .agg(count("*").alias("n_train"))
        .agg(
            (F.sum(stars * n_train) / F.sum(n_train)).alias("mean"),
            min_by(stars, struct(-n_train, stars)).alias("commonest"),
        )
    )
    group_keys = {"category_mean": "category", "business_mean": "business_id"}
    rating_counts = (
        explode_variants(reviews, baseline=["mean", "commonest", *group_keys])
        .withColumns(
            {key: when(baseline == name, col(key)) for name, key in group_keys.items()}
        )
        .groupBy("baseline", *group_keys.values(), "stars")
        .agg(
            count_if(expr(inputs.IS_TRAIN)).alias("n_train"),
            count_if(expr(inputs.IS_TEST)).alias("n_test"),
        )
    )
    key_window = Window.partitionBy("baseline", *group_keys.values())
    has_key = col("category").isNotNull() | col("business_id").isNotNull()
    key_mean = try_divide(
        F.sum(stars * n_train).over(key_window), F.sum(n_train).over(key_window)
    )
    predicted = coalesce(
        when(baseline == "commonest", col("commonest")), "key_mean", "mean"
    )
    uses_fallback = baseline.isin(*group_keys) & col("key_mean").isNull()
    return (
        join_group_stats(
            rating_counts.withColumn("key_mean", when(has_key, key_mean)),
            global_stats,
            [],
        )
        .filter((n_test > 0) & col("mean").isNotNull())
        .groupBy("baseline")
        .agg(
            F.sum(n_test).alias("n"),
            F.sum(when(uses_fallback, n_test).otherwise(0)).alias("n_fallback"),
            (F.sum(n_test * squared_error(predicted)) / F.sum(n_test)).alias("mse"),
        )
        .withColumn("rmse", sqrt("mse"))
    )
