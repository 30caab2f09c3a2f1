"""Check that terms are grouped and ranked in small partitions, shuffling documents, not terms."""

import re

import pytest

from starcast import limits
from starcast.operators import vectors, vocabulary
from starcast.staging import stage
from tests.support.compare import assert_matches_sql, assert_rows_equal, to_tuples
from tests.support.sessions import session_with_conf
from tests.support.statements import JOBS, REFERENCE_SQL


def session_with_size_limits(
    spark, partition_bytes: int = 100, broadcast_rows: int = 10**6
):
    sizes = {
        limits.PARTITION_BYTES: partition_bytes,
        limits.BROADCAST_ROWS: broadcast_rows,
    }
    return session_with_conf(
        spark, {limit.setting: size for limit, size in sizes.items()}
    )


def documents(spark):
    """Build 200 documents of up to three words each; every fourth document is empty."""
    words_expr = (
        "slice(array('good', concat('w', id % 7), 'good'), 1, int(id % 4)) AS words"
    )
    return stage(spark.range(200).selectExpr("id AS doc_id", words_expr))


def get_planned_shuffles(df) -> list[tuple[str, int]]:
    """Return the keys and partition count of each planned hash shuffle, last shuffle first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    matches = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]", plan)
    return [
        (re.sub(r"#\w+", "", keys), int(num_partitions))
        for keys, num_partitions in matches
    ]


@pytest.mark.parametrize("broadcast_rows", [100, 3])
def test_vectors_are_aggregated_within_document_partitions(spark, broadcast_rows):
    session = session_with_size_limits(spark, 400, broadcast_rows)
    terms_df = session.range(7).selectExpr(
        "if(id = 6, 'good', concat('w', id)) AS term",
        "id AS term_id",
        "pow(3, id) df",
        "1D idf",
    )
    vectors_df = vectors.Vectorizer(stage(terms_df), 1).vectors(
        documents(session), "term_id", "tf"
    )
    plan = vectors_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("partial_collect_list")[0]
    assert get_planned_shuffles(vectors_df)[0][1] > 2
    for doc_id, features in (rows := vectors_df.collect()):
        rare_features = [(doc_id % 7, 1)] if doc_id % 4 > 1 and doc_id % 7 < 6 else []
        assert (
            features == rare_features + [[], [(6, 1)], [(6, 1)], [(6, 2)]][doc_id % 4]
        )
    assert len(rows) == 200


def test_top_terms_shuffle_only_by_business_id_without_skew(spark, tmp_path):
    text_expr = "concat('good w', id % 7, ' x', id % 11) AS text"
    reviews_df = spark.range(300).selectExpr(
        "id AS review_id", "id % 50 AS business_id", text_expr
    )
    folder = str(tmp_path / "100% odd name")
    reviews_df.write.parquet(f"{folder}/reviews.parquet")
    top_terms_df = JOBS["business_top_terms"](
        session_with_size_limits(spark, 1000), folder
    )
    assert [keys for keys, _ in get_planned_shuffles(top_terms_df)] == ["business_id"]
    assert top_terms_df.count() == 250


def test_top_terms_match_sql_when_business_exceeds_partition_size(spark, awkward):
    top_terms_df = JOBS["business_top_terms"](
        session_with_size_limits(spark, 400), awkward
    )
    assert "business_id, term" in dict(get_planned_shuffles(top_terms_df))
    assert_matches_sql(top_terms_df, REFERENCE_SQL["business_top_terms"], awkward)


def test_supported_terms_repartition_large_corpus_by_doc_id(spark):
    actual_df, baseline_df = (
        vocabulary.get_supported_terms(documents(session), vocabulary.EXPORT_TERMS)
        for session in (session_with_size_limits(spark), spark)
    )
    assert dict(get_planned_shuffles(actual_df))["doc_id"] > 2 and "doc_id" not in dict(
        get_planned_shuffles(baseline_df)
    )
    assert_rows_equal(actual_df, to_tuples(baseline_df))


def test_explain_predictions_uses_more_partitions_with_lower_size_limit(spark, awkward):
    name = "bayes_explain_predictions"
    coarse_df, fine_df = (
        JOBS[name](session_with_size_limits(spark, size), awkward)
        for size in (10**6, 1000)
    )
    assert (
        get_planned_shuffles(fine_df)[0][0] == "review_id"
        and get_planned_shuffles(fine_df)[0][1] > get_planned_shuffles(coarse_df)[0][1]
    )
    assert_matches_sql(fine_df, REFERENCE_SQL[name], awkward)


def test_ngram_counts_repartition_large_corpus_by_doc_id(spark, monkeypatch):
    session = session_with_size_limits(spark)
    shuffles = []

    def stage_spy(df):
        if df.sparkSession is session:
            shuffles.extend(get_planned_shuffles(df))
        return stage(df)

    monkeypatch.setattr(vocabulary, "stage", stage_spy)
    settings = vocabulary.TermSettings(max_ngram=3, min_llr=1.0)
    actual, baseline = (
        vocabulary.TermCounts.of(documents(s), settings) for s in (session, spark)
    )
    assert dict(shuffles)["doc_id"] > 2
    assert_rows_equal(actual.table, to_tuples(baseline.table))
