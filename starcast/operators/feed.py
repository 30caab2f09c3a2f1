"""Apply a change feed of review posts, edits and removals, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from starcast.operators.ordering import top_k

# Review columns that an event overwrites.
REVIEW_STATE_COLUMNS = ("business_id", "category", "stars", "text")


def is_live() -> Column:
    """Return a predicate that is true for events that do not delete their review."""
    return col("kind") != "remove"


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return each review's latest event by ``event_at`` (null is oldest), then ``event_id``."""
    newest_first = [desc_nulls_last("event_at"), desc("event_id")]
    return top_k(events, ["review_id"], newest_first, 1).drop("place")


def apply_events(reviews: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Upsert or delete each review according to its latest event, recording ``last_event_id``."""
    if "last_event_id" not in reviews.columns:
        reviews = reviews.withColumn("last_event_id", lit(None).cast("bigint"))
    columns = [
        "review_id",
        "business_id",
        "category",
        "split",
        "stars",
        "text",
        "last_event_id",
    ]
    unchanged = reviews.join(latest_events, "review_id", "left_anti")
    upserts = (
        latest_events.filter(is_live())
        .select(
            "review_id", *REVIEW_STATE_COLUMNS, col("event_id").alias("last_event_id")
        )
        .join(reviews.select("review_id", "split"), "review_id", "left")
    )
    return unchanged.select(columns).union(upserts.select(columns))
