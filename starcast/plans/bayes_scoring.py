"""Jobs that apply the stored Naive Bayes model to the stored reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    posexplode_outer,
    when,
)

from starcast.functions.arrays import double_array
from starcast.functions.errors import prediction_error, rmse
from starcast.operators.ngrams import IS_TERM
from starcast.operators.ordering import quantized_sort_key, top_k
from starcast.operators.portions import Portions
from starcast.plans import inputs
from starcast.sources.versions import publish_table
from starcast.staging import frees_staging, stage


def _predict_with_stored_model(
    spark: SparkSession, source: str, model: str | None, *columns: str
) -> DataFrame:
    stored_model = inputs.StoredBayes.load(spark, source, model)
    return stored_model.score(inputs.reviews(spark, source), ["review_id", *columns])


def bayes_class_scores(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compute standard and complement Naive Bayes scores for every review and rating class.

    A review whose category has no model gets a single row with a null class and null scores.
    """
    stored_model = inputs.StoredBayes.load(spark, source, model)
    scored = stored_model.score(inputs.reviews(spark, source), ["review_id"])
    class_scores = scored.select(
        "*", posexplode_outer("standard").alias("slot", "standard_score")
    )
    is_scored = col("standard_score").isNotNull()
    return class_scores.filter(
        is_scored | expr("predicted IS NULL AND nvl(slot, 0) = 0")
    ).select(
        "review_id",
        when(is_scored, stored_model.classifier.class_at(col("slot"))).alias(
            "class_stars"
        ),
        "standard_score",
        col("complement")[col("slot")].alias("complement_score"),
    )


@frees_staging
def bayes_predict(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict a rating for every review and publish the predictions.

    A review with no known terms gets the lowest rating. A review whose category has no model
    gets a null prediction.
    """
    predictions = _predict_with_stored_model(spark, source, model).select(
        "review_id", "predicted", array_max("standard").alias("score"), "n_terms"
    )
    return publish_table(predictions, output, "predictions")


def bayes_explain_predictions(
    spark: SparkSession, source: str, model: str | None = None, top: int = 3
) -> DataFrame:
    """Return the terms of each review that most favour its predicted rating over the runner-up.

    The top two classes are computed first, because tokenizing the texts again is far cheaper than
    shuffling every term's contribution to every class. Terms are ranked within partitions of
    reviews that are small enough to sort in memory.
    """
    stored_model = inputs.StoredBayes.load(spark, source, model)
    classifier = stored_model.classifier
    reviews = inputs.reviews(spark, source)
    class_indices = range(len(classifier.classes))
    other_scores = double_array(
        f"if(first = {class_idx}, NULL, standard[{class_idx}])"
        for class_idx in class_indices
    )
    top_two = stage(
        stored_model.score(reviews, ["review_id"])
        .withColumn("first", classifier.best_slot("standard"))
        .withColumn("others", other_scores)
        .select("review_id", "first", classifier.best_slot("others").alias("second"))
    )
    portions = Portions.of(reviews, "review_id")
    partitioned_top_two = portions.deal(top_two.dropna()).hint("shuffle_hash")
    documents = stored_model.documents(
        portions.deal(reviews).join(partitioned_top_two, "review_id"), top_two.columns
    )
    contributions = (
        classifier.weighted_terms(documents, stored_model.max_ngram, portions)
        .filter(IS_TERM)
        .withColumn("pull", expr("weight * (standard[first] - standard[second])"))
    )
    sort_order = [quantized_sort_key(col("pull"), 9).desc(), "term"]
    return top_k(contributions, ["review_id"], sort_order, top).select(
        "review_id",
        "place",
        classifier.class_at(col("first")).alias("predicted"),
        classifier.class_at(col("second")).alias("runner_up"),
        "term",
        "pull",
    )


def business_predicted_ratings(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compare actual and predicted ratings per business.

    ``mean_filled`` is the mean rating after imputing missing ratings with predictions.
    """
    return (
        _predict_with_stored_model(spark, source, model, "business_id", "stars")
        .filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            count("*").alias("n_reviews"),
            count("stars").alias("n_rated"),
            avg("predicted").alias("mean_predicted"),
            avg("stars").alias("mean_stars"),
            avg(coalesce("stars", "predicted")).alias("mean_filled"),
            rmse().alias("rmse"),
        )
    )


def bayes_worst_errors(
    spark: SparkSession, source: str, model: str | None = None, top: int = 20
) -> DataFrame:
    """Return each category's largest absolute prediction errors among reviews with known terms."""
    rated = (
        _predict_with_stored_model(spark, source, model, "category", "stars")
        .filter(inputs.IS_RATED)
        .filter("category IS NOT NULL AND n_terms > 0")
    )
    sort_order = [F.abs(prediction_error()).desc(), desc("n_terms"), "review_id"]
    top_errors = top_k(rated, ["category"], sort_order, top)
    return top_errors.select(
        "category", "place", "review_id", "stars", "predicted", "n_terms"
    )
