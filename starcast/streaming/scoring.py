"""Streaming jobs that score the review feed with the stored Naive Bayes model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, to_date, try_divide

from starcast.functions.errors import squared_error
from starcast.operators.feed import get_latest_events, is_live
from starcast.operators.rows import create_empty_df
from starcast.plans import inputs
from starcast.sources.keyed_tables import KeyedTable, read_appended
from starcast.sources.tables import stream_table
from starcast.sources.versions import VersionStore, Version
from starcast.staging import stage
from starcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_deduplicated_events,
    run_stream,
)

PREDICTIONS_SCHEMA = "event_id bigint, review_id bigint, stars int, predicted int"
DAYS_SCHEMA = "event_day date, n bigint, n_blind bigint, n_scored bigint, squared_errors double, rmse double"
LAST_EVENTS_SCHEMA = (
    "review_id bigint, event_id bigint, event_at timestamp_ntz, kind string,"
    " business_id bigint, stars int, predicted int"
)
BUSINESSES_SCHEMA = (
    "business_id bigint, n_reviews bigint, n_scored bigint, sum_predicted bigint, n_rated bigint,"
    " sum_stars bigint, mean_predicted double, mean_stars double"
)


def stream_predict_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Predict a rating for each posted or edited review as it arrives; null without a model."""
    store = VersionStore(spark, output)
    stored_model = inputs.StoredBayes.load(spark, source, model)
    event_columns = ["event_id", "review_id", "stars"]

    def write_predictions(events: DataFrame, version: Version) -> None:
        version.write(
            "predictions",
            stored_model.score(events, event_columns).select(
                *event_columns, "predicted"
            ),
        )

    columns = ["review_id", "stars", "text", *stored_model.keys]
    run_stream(
        read_deduplicated_events(spark, source, pace, "kind != 'remove'", columns),
        store,
        write_predictions,
        pace,
    )
    return read_appended(store, "predictions", PREDICTIONS_SCHEMA)


def stream_daily_rmse(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track the stored model's daily RMSE on new reviews; late events update their event day."""
    store = VersionStore(spark, output)
    stored_model = inputs.StoredBayes.load(spark, source, model)
    daily_metrics = KeyedTable(
        store, "days", ["event_day"], create_empty_df(spark, DAYS_SCHEMA)
    )

    def update_daily_metrics(events: DataFrame, version: Version) -> None:
        batch_metrics = (
            stored_model.score(events, ["event_id", "event_at", "stars"])
            .groupBy(to_date("event_at").alias("event_day"))
            .agg(
                count("*").alias("n"),
                count_if(col("n_terms") == 0).alias("n_blind"),
                count("predicted").alias("n_scored"),
                F.sum(squared_error()).alias("squared_errors"),
            )
        )
        rmse = sqrt(try_divide("squared_errors", "n_scored"))
        daily_metrics.upsert(
            version, daily_metrics.combined(batch_metrics).withColumn("rmse", rmse)
        )

    is_rated_post = "kind = 'post' AND stars IS NOT NULL AND event_at IS NOT NULL"
    columns = ["event_at", "stars", "text", *stored_model.keys]
    run_stream(
        read_deduplicated_events(spark, source, pace, is_rated_post, columns),
        store,
        update_daily_metrics,
        pace,
    )
    return daily_metrics.read().drop("n_scored", "squared_errors")


def stream_business_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each business's predicted rating as its reviews are posted, edited and removed.

    A keyed table stores each review's latest event and prediction, without the text. When a newer
    event arrives, the old one is retracted from its business's totals and the new one is added.
    Stale and redelivered events never supersede the stored one, so the query itself is stateless.
    """
    store = VersionStore(spark, output)
    stored_model = inputs.StoredBayes.load(spark, source, model)
    reviews = KeyedTable(
        store, "reviews", ["review_id"], create_empty_df(spark, LAST_EVENTS_SCHEMA)
    )
    businesses = KeyedTable(
        store, "businesses", ["business_id"], create_empty_df(spark, BUSINESSES_SCHEMA)
    )

    def update_ratings(events: DataFrame, version: Version) -> None:
        scored = stored_model.score(events, reviews.initial.drop("predicted").columns)
        incoming = stage(scored.select(reviews.initial.columns))
        before = reviews.read(matching=incoming)
        after = stage(get_latest_events(incoming.union(before)))
        reviews.upsert(version, after)
        deltas = _business_rating_deltas(after, 1).union(
            _business_rating_deltas(before, -1)
        )
        totals = businesses.combined(deltas).withColumns(
            {
                "mean_predicted": try_divide("sum_predicted", "n_scored"),
                "mean_stars": try_divide("sum_stars", "n_rated"),
            }
        )
        businesses.upsert(version, totals, delete=col("n_reviews") == 0)

    feed = stream_table(spark, source, "review_feed", pace.files_per_batch)
    run_stream(
        feed,
        store,
        update_ratings,
        pace,
        prepare=lambda batch, _: get_latest_events(batch),
    )
    return businesses.read().select(
        "business_id", "n_reviews", "mean_predicted", "mean_stars"
    )


def _business_rating_deltas(latest_events: DataFrame, sign: int) -> DataFrame:
    """Return per-business counts and sums of non-removed reviews, multiplied by ``sign``."""
    return (
        latest_events.filter(is_live() & col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            (sign * count("*")).alias("n_reviews"),
            (sign * count("predicted")).alias("n_scored"),
            (sign * F.sum("predicted")).alias("sum_predicted"),
            (sign * count("stars")).alias("n_rated"),
            (sign * F.sum("stars")).alias("sum_stars"),
        )
    )
