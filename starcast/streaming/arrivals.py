"""Streaming jobs that process incoming review files and vector files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.operators.trees.routing import TreeRouter
from starcast.plans import inputs
from starcast.sources.keyed_tables import read_appended
from starcast.sources.libsvm import split_valid_and_rejected_lines
from starcast.sources.line_files import REJECT, get_rejected_lines
from starcast.sources.review_files import accepted_reviews, parse_review_lines
from starcast.sources.versions import VersionStore, Version
from starcast.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_line_stream

REVIEWS_SCHEMA = "line_id bigint, category string, split string, stars int, text string"
VOTES_SCHEMA = "line_id bigint, label double, predicted double, n_votes int"


def stream_ingest_review_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    on_error: str = REJECT,
) -> DataFrame:
    """Ingest incoming review lines exactly once into a typed table, quarantining invalid ones."""
    store = VersionStore(spark, output)

    def ingest_batch(lines: DataFrame, version: Version) -> None:
        version.write(
            "reviews", accepted_reviews(lines), partition_by=["category", "split"]
        )
        version.write(
            "quarantine", get_rejected_lines(parse_review_lines(lines), on_error)
        )

    run_line_stream(spark, source, "review_lines", store, ingest_batch, pace)
    return read_appended(store, "reviews", REVIEWS_SCHEMA).fillna("", ["category"])


def stream_forest_predict(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    on_error: str = REJECT,
) -> DataFrame:
    """Classify incoming LIBSVM lines with the stored forest and quarantine the invalid ones."""
    store = VersionStore(spark, output)
    forest = TreeRouter(inputs.read_tree_nodes(spark, source, "forest", model))

    def classify_batch(lines: DataFrame, version: Version) -> None:
        points, rejected = split_valid_and_rejected_lines(lines, on_error)
        predictions = forest.predict_vote(points).select(
            col("point_id").alias("line_id"), "label", "predicted", "n_votes"
        )
        version.write_all(predictions=predictions, quarantine=rejected)

    run_line_stream(spark, source, "vector_lines", store, classify_batch, pace)
    return read_appended(store, "predictions", VOTES_SCHEMA)
