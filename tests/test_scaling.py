"""Tests for key skew, large groups and physical query plans."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from starcast.operators.bayes import BayesModel
from starcast.operators.joins import LookupTable, null_safe_join
from starcast.operators.ordering import assign_dense_ids, add_prefix_sums
from starcast.operators.vocabulary import SINGLE_WORDS
from starcast.plans import bayes_scoring, features, text
from starcast.sources.models import BayesTables
from starcast.staging import stage
from tests.support.compare import assert_rows_equal, to_tuples
from tests.support.sessions import session_with_low_limits


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def skewed_rows(spark):
    """Build 3,000 rows, a third of them with key 7 and a third with a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(3000, numPartitions=12).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_matches_null_safe_join_and_avoids_partition_skew(spark, how):
    session = session_with_low_limits(spark)
    skewed_df = skewed_rows(session)
    lookup_df = stage(session.range(400).selectExpr("id AS key", "id * 2 AS value"))
    joined_df = LookupTable(lookup_df, ["key"]).join(skewed_df, how)
    assert_rows_equal(
        joined_df, to_tuples(null_safe_join(skewed_df, lookup_df, ["key"], how))
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 500


def test_dense_ids_and_prefix_sums_span_partitions(spark):
    skewed_df = skewed_rows(session_with_low_limits(spark))
    ids_by_key = {}
    for row in skewed_df.collect():
        ids_by_key.setdefault(row.key, []).append(row.id)
    positions = [
        (key, ids, i) for key, ids in ids_by_key.items() for i in range(len(ids))
    ]
    numbered_df = assign_dense_ids(skewed_df, ["key"], ["id"], "number", first=5)
    assert_rows_equal(numbered_df, [(ids[i], key, i + 5) for key, ids, i in positions])
    prefix_sums_df = add_prefix_sums(skewed_df, ["key"], ["id"], {"before": "id"})
    assert_rows_equal(
        prefix_sums_df, [(ids[i], key, sum(ids[:i])) for key, ids, i in positions]
    )


def test_scoring_prunes_columns_pushes_down_filters_and_avoids_term_shuffle(
    spark, sample, capsys
):
    plan = get_explain_output(bayes_scoring.bayes_worst_errors(spark, sample), capsys)
    assert "struct<review_id:bigint,category:string,stars:int,text:string>" in plan
    assert re.search(
        r"PushedFilters: \[IsNotNull\(stars\), IsNotNull\(category\)\]", plan
    )
    assert "hashpartitioning(term" not in plan
    assert re.search(r"row_number\(\), 20, Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        *(text.word_ngrams, text.remove_stop_words),
        *(features.vectorize_unseen, bayes_scoring.bayes_class_scores),
    ],
)
def test_text_is_tokenized_once_without_python_udfs(spark, sample, capsys, job):
    plan = get_explain_output(job(spark, sample), capsys)
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job", [features.vectorize_unseen, bayes_scoring.bayes_class_scores]
)
def test_large_vocabulary_uses_sort_merge_join_on_pretokenized_text(
    spark, sample, capsys, job
):
    plan = get_explain_output(job(session_with_low_limits(spark), sample), capsys)
    assert "SortMergeJoin" in plan
    assert "regexp_extract_all" not in plan


@pytest.mark.parametrize("job", [features.term_frequencies, features.tfidf_weights])
def test_term_weight_jobs_avoid_extra_join_and_retokenization(
    spark, awkward, capsys, job
):
    assert not re.search(
        "Join|regexp_extract_all", get_explain_output(job(spark, awkward), capsys)
    )


@pytest.mark.parametrize("stored", [False, True])
def test_hot_term_is_excluded_from_shuffle_join(spark, stored):
    words_expr = "array('everywhere', concat('word', id % 100)) AS words"
    documents_df = (
        session_with_low_limits(spark)
        .range(200)
        .selectExpr("id AS doc_id", "int(id % 2) AS stars", words_expr)
    )
    fitted = (BayesTables if stored else BayesModel).fit(documents_df, SINGLE_WORDS)
    weights = (fitted.model() if stored else fitted).classifier().weights
    hot_keys_df, _, _ = weights._parts
    assert weights.table.filter("term = 'everywhere'").isEmpty()
    assert not hot_keys_df.filter("term = 'everywhere'").isEmpty()
