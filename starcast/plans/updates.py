"""Jobs that incrementally update stored tables from the review feed.

Input tables are never modified. Each run publishes a new version of its copy at ``output``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starcast.operators.analyzer import Analyzer
from starcast.operators.feed import apply_events, get_latest_events, is_live
from starcast.operators.growing_dictionary import GrowingDictionary
from starcast.operators.ngrams import build_postings
from starcast.operators.rows import ensure_parallelism
from starcast.operators.vocabulary import EXPORT_TERMS
from starcast.plans import inputs
from starcast.sources.tables import read_table
from starcast.sources.versions import VersionStore, Version
from starcast.staging import frees_staging, stage


def _get_applied_events(feed: DataFrame, previous_version: Version | None) -> DataFrame:
    """Return the events applied in the previous version, or an empty DataFrame on the first run."""
    return (
        previous_version.read("applied_events") if previous_version else feed.limit(0)
    )


def merge_review_feed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the feed's posts, edits and removals into a copy of the stored reviews.

    The latest event for each review is stored with the copy, so the merge is idempotent and a
    stale event in a later feed cannot overwrite a newer one.
    """
    store = VersionStore(spark, output)
    feed = read_table(spark, source, "review_feed")
    events = feed.unionByName(_get_applied_events(feed, store.latest()))
    with store.publish() as version:
        latest_events = version.write("applied_events", get_latest_events(events))
        merged = apply_events(read_table(spark, source, "reviews"), latest_events)
        return version.write("reviews", merged)


@frees_staging
def merge_dictionary_update(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extend the stored dictionary and frequencies with posted reviews, preserving term ids.

    Each run resumes from the latest version at ``output`` and processes only uncounted posts, so
    assigned ids stay stable and reruns never double-count a document.
    """
    store = VersionStore(spark, output)
    base_dictionary = GrowingDictionary.starting_from(
        read_table(spark, source, "saved_dictionary"),
        read_table(spark, source, "saved_frequencies"),
    )
    previous_version = store.latest()
    current = (
        GrowingDictionary(*map(previous_version.read, vars(base_dictionary)))
        if previous_version
        else base_dictionary
    )

    posts = read_table(spark, source, "review_feed").filter("kind = 'post'")
    texts = posts.selectExpr("event_id AS doc_id", "text").distinct()
    new_texts = ensure_parallelism(
        stage(texts.join(current.counted, "doc_id", "left_anti"))
    )
    extended = current.extended(
        inputs.load_analyzer(spark, source).words(new_texts), EXPORT_TERMS
    )
    with store.publish() as version:
        published = GrowingDictionary(**version.write_all(**vars(extended)))
    return published.terms().selectExpr(
        "term",
        "term_id",
        f"term_id >= {base_dictionary.next_id} AS is_new",
        "df",
        f"bigint({published.n_docs}) AS n_docs",
    )


@frees_staging
def refresh_document_frequencies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update document frequencies for posted, edited and removed reviews and return the changes.

    Only the first run at ``output`` counts all stored reviews. Later runs analyze only the old
    and new texts of reviews whose latest event changed.
    """
    store = VersionStore(spark, output)
    previous_version = store.latest()
    analyzer = inputs.load_analyzer(spark, source)
    reviews = inputs.reviews(spark, source)
    feed = read_table(spark, source, "review_feed")
    applied_events = _get_applied_events(feed, previous_version)
    if previous_version:
        frequencies = previous_version.read("frequencies")
    else:
        frequencies = stage(
            _document_frequency_deltas(analyzer, reviews, reviews.limit(0)).toDF(
                "term", "df"
            )
        )

    with store.publish() as version:
        latest_events = version.write(
            "applied_events", get_latest_events(feed.unionByName(applied_events))
        )
        new_events = ensure_parallelism(latest_events).join(
            applied_events, "event_id", "left_anti"
        )
        superseded_reviews = apply_events(reviews, applied_events).join(
            new_events, "review_id", "left_semi"
        )
        df_before = coalesce("df", lit(0))
        changes = version.write(
            "changes",
            _document_frequency_deltas(
                analyzer, new_events.filter(is_live()), superseded_reviews
            )
            .join(frequencies, "term", "left")
            .select(
                "term",
                df_before.alias("df_before"),
                (df_before + col("net")).alias("df_after"),
            ),
        )
        merged = frequencies.join(changes, "term", "left_anti").union(
            changes.filter("df_after > 0").select("term", "df_after")
        )
        version.write("frequencies", merged)
    return changes


def _document_frequency_deltas(
    analyzer: Analyzer, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Return each term's nonzero ``net`` change in document frequency (added minus removed)."""
    signed_texts = added.select("review_id", lit(1).alias("sign"), "text").union(
        removed.select("review_id", lit(-1), "text")
    )
    postings = build_postings(analyzer.words(signed_texts), inputs.STORED_MAX_NGRAM)
    return postings.groupBy("term").agg(F.sum("sign").alias("net")).filter("net != 0")
