"""Streaming jobs that track new terms and incrementally update class weights from review posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from starcast.operators.ngrams import build_postings
from starcast.operators.rows import create_empty_df
from starcast.operators.vectors import Vectorizer, build_stored_vocabulary
from starcast.operators.vocabulary import EXPORT_TERMS
from starcast.plans import inputs
from starcast.sources.keyed_tables import KeyedTable
from starcast.sources.models import BayesTables
from starcast.sources.tables import read_table
from starcast.sources.versions import VersionStore, Version
from starcast.staging import stage
from starcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_deduplicated_events,
    run_stream,
)

NEW_TERMS_SCHEMA = "term string, occurrences bigint, df bigint, first_day date"


def stream_new_terms(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count out-of-vocabulary terms in posted reviews and return those meeting minimum support.

    The state table also keeps terms seen only once, because they may recur in any later batch.
    """
    store = VersionStore(spark, output)
    analyzer = inputs.load_analyzer(spark, source)
    dictionary = read_table(spark, source, "saved_dictionary")
    terms_table = KeyedTable(
        store, "terms", ["term"], create_empty_df(spark, NEW_TERMS_SCHEMA)
    )

    def update_term_counts(events: DataFrame, version: Version) -> None:
        new_terms = (
            build_postings(analyzer.words(events), inputs.STORED_MAX_NGRAM)
            .groupBy("term")
            .agg(
                F.sum("tf").alias("occurrences"),
                count("*").alias("df"),
                to_date(F.min("event_at")).alias("first_day"),
            )
            .join(dictionary, "term", "left_anti")
        )
        terms_table.upsert(version, terms_table.combined(new_terms, first_day=F.min))

    posts = read_deduplicated_events(
        spark, source, pace, "kind = 'post'", ["event_at", "text"]
    )
    run_stream(posts, store, update_term_counts, pace)
    return terms_table.read().filter(col("occurrences") >= EXPORT_TERMS.min_support)


def stream_bayes_update(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update a copy of the class weights from newly posted rated reviews; vocabulary is frozen."""
    store = VersionStore(spark, output)
    analyzer = inputs.load_analyzer(spark, source)
    model_tables = BayesTables.read(spark, source)
    vocabulary = stage(
        build_stored_vocabulary(model_tables.dictionary, model_tables.frequencies)
    )
    vectorizer = Vectorizer(vocabulary, inputs.STORED_MAX_NGRAM)
    initial_weights = model_tables.class_weights.withColumn(
        "n_added", lit(0).cast("bigint")
    )
    weights_table = KeyedTable(
        store, "class_weights", ["term_id", "stars"], initial_weights
    )

    def update_weights(events: DataFrame, version: Version) -> None:
        increments = (
            vectorizer.weights(analyzer.words(events))
            .groupBy("term_id", "stars")
            .agg(F.sum("weight").alias("total"), count("*").alias("n_added"))
        )
        weights_table.upsert(version, weights_table.combined(increments))

    rated_post_filter = "kind = 'post' AND stars IS NOT NULL"
    run_stream(
        read_deduplicated_events(
            spark, source, pace, rated_post_filter, ["stars", "text"]
        ),
        store,
        update_weights,
        pace,
    )
    return weights_table.read()
