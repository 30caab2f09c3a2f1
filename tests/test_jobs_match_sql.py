"""Check every job that has an exact result against its reference SQL in DuckDB."""

import pytest

from starcast.sources.tables import SCHEMAS
from tests.support.compare import assert_matches_sql
from tests.support.sessions import session_with_low_limits
from tests.support.statements import JOBS, REFERENCE_SQL
from tests.support.tables import copy_tables, read_rows


@pytest.mark.parametrize("source", ["awkward", "sample"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_sql(spark, tables, name, source):
    folder = tables[source]
    assert_matches_sql(JOBS[name](spark, folder), REFERENCE_SQL[name], folder)


@pytest.mark.parametrize(
    "name",
    [
        "remove_stop_words",
        "dictionary_coverage",
        "tfidf_export_shared_dictionary",
        "bayes_rating_rmse",
        "category_transfer_rmse",
        "feature_split_gains",
        "saved_forest_predict",
        "tfidf_weights",
        "merge_dictionary_update",
        "refresh_document_frequencies",
    ],
)
def test_large_scale_code_paths_match_sql(spark, awkward, name):
    assert_matches_sql(
        JOBS[name](session_with_low_limits(spark), awkward),
        REFERENCE_SQL[name],
        awkward,
    )


@pytest.mark.parametrize(
    "name",
    [
        "bayes_rating_rmse",
        "bayes_scoring_comparison",
        "rating_baselines",
        "tfidf_weights",
    ],
)
def test_no_training_rows(spark, awkward, tmp_path, name):
    test_only_tables = {
        table: [row for row in read_rows(awkward, table) if row["split"] == "test"]
        for table in ("reviews", "review_lines", "labelled_points")
    }
    folder = copy_tables(awkward, tmp_path, **test_only_tables)
    assert_matches_sql(JOBS[name](spark, folder), REFERENCE_SQL[name], folder)


@pytest.mark.parametrize(
    "name",
    [
        *(
            "bayes_predict",
            "merge_dictionary_update",
            "saved_tree_predict",
            "stream_new_terms",
        ),
        *("strict_load_files", "convert_legacy_vectors"),
    ],
)
def test_empty_tables(spark, awkward, tmp_path, name):
    folder = copy_tables(awkward, tmp_path, **dict.fromkeys(SCHEMAS, []))
    assert_matches_sql(JOBS[name](spark, folder), REFERENCE_SQL[name], folder)
