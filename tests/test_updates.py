"""Applying the feed incrementally or replaying it must give the same result as applying it once."""

import pytest

from starcast.plans import updates, updates_sql
from starcast.plans.shared_sql import NGRAMS_CTES
from starcast.sources.versions import VersionStore
from tests.support.compare import assert_matches_sql
from tests.support.tables import copy_tables, read_rows


@pytest.fixture
def deliveries(awkward, tmp_path) -> list[str]:
    """Return source directories with the feed's first half, its second half, and a full replay."""
    feed = read_rows(awkward, "review_feed")
    halves = feed[: len(feed) // 2], feed[len(feed) // 2 :]
    partial_sources = [
        copy_tables(awkward, tmp_path / str(i), review_feed=half)
        for i, half in enumerate(halves)
    ]
    return [*partial_sources, awkward]


def test_feed_merge_is_incremental_and_idempotent(spark, awkward, deliveries, output):
    _, *full_results = (
        updates.merge_review_feed(spark, source, output) for source in deliveries
    )
    for merged_df in full_results:
        assert_matches_sql(merged_df, updates_sql.MERGE_REVIEW_FEED, awkward)


def test_document_frequency_refresh_matches_full_recount(
    spark, awkward, deliveries, output
):
    *_, replay_df = (
        updates.refresh_document_frequencies(spark, source, output)
        for source in deliveries
    )
    recount_sql = f"""
        WITH texts AS (SELECT review_id AS doc_id, text FROM ({updates_sql.MERGE_REVIEW_FEED})),
        {NGRAMS_CTES}
        SELECT term, count(DISTINCT doc_id) AS df FROM grams WHERE gram_size <= 2 GROUP BY term"""
    assert replay_df.count() == 0
    assert_matches_sql(
        VersionStore(spark, output).current().read("frequencies"), recount_sql, awkward
    )


def test_dictionary_update_adds_terms_and_preserves_existing_ids(
    spark, awkward, deliveries, output
):
    first_df, *full_results = (
        updates.merge_dictionary_update(spark, source, output) for source in deliveries
    )
    sql = updates_sql.MERGE_DICTIONARY_UPDATE
    for terms_df in full_results:
        assert_matches_sql(
            terms_df.drop("term_id"), f"SELECT * EXCLUDE term_id FROM ({sql})", awkward
        )
        assert_matches_sql(
            terms_df.select("term_id"), f"SELECT term_id FROM ({sql})", awkward
        )
        assert first_df.join(terms_df, ["term", "term_id"], "left_anti").count() == 0
