"""End-to-end tests from review files to predicted ratings, through the Python API and the CLI."""

from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from starcast import cli
from starcast.functions.errors import rmse
from starcast.plans import (
    bayes_scoring,
    bayes_training,
    export,
    tree_training,
)
from starcast.plans.bayes_experiments_sql import BAYES_SMOOTHING_SWEEP
from starcast.sources.versions import VersionStore
from starcast.streaming import results_sql, scoring
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.tables import read_rows, write_rows, write_text


def copy_test_lines_as_new(source: str, base_dir) -> str:
    """Copy the valid test lines to ``new_review_lines`` in a new source without training data."""
    lines = [
        row | {"has_stars": True}
        for row in read_rows(source, "review_lines")
        if row["split"] == "test"
        and (row["line"] or "")[:2] in ("1,", "2,", "3,", "4,", "5,")
    ]
    write_rows(base_dir / "new", "new_review_lines", lines)
    return str(base_dir / "new")


def test_scoring_preserves_reviews_without_a_model(spark, awkward, output):
    bayes_training.bayes_rating_rmse(spark, awkward, output)
    trained_categories = {
        row[0]
        for row in VersionStore(spark, output).current().read("label_index").collect()
    }
    reviews = read_rows(awkward, "reviews")
    assert {None, "boating"} <= {
        row["category"] for row in reviews
    } - trained_categories

    predictions_df = bayes_scoring.bayes_predict(spark, awkward, model=output)
    expected = [
        (row["review_id"], row["category"] in trained_categories) for row in reviews
    ]
    assert_rows_equal(
        predictions_df.select("review_id", isnotnull("predicted")), expected
    )
    scores_df = bayes_scoring.bayes_class_scores(spark, awkward, model=output)
    assert_rows_equal(
        scores_df.select("review_id", isnotnull("class_stars")).distinct(), expected
    )
    businesses_df = bayes_scoring.business_predicted_ratings(
        spark, awkward, model=output
    )
    n_reviews = sum(row["business_id"] is not None for row in reviews)
    assert businesses_df.agg(F.sum("n_reviews")).first()[0] == n_reviews

    unique_events = {
        row["event_id"]: row for row in read_rows(awkward, "review_feed")
    }.values()
    streamed_df = scoring.stream_predict_ratings(spark, awkward, model=output)
    upsert_events = [row for row in unique_events if row["kind"] != "remove"]
    expected = [
        (row["event_id"], row["category"] in trained_categories)
        for row in upsert_events
    ]
    assert_rows_equal(streamed_df.select("event_id", isnotnull("predicted")), expected)
    for job, sql, columns in (
        (scoring.stream_daily_rmse, results_sql.STREAM_DAILY_RMSE, ["event_day", "n"]),
        (
            scoring.stream_business_ratings,
            results_sql.STREAM_BUSINESS_RATINGS,
            ["n_reviews"],
        ),
    ):
        actual_df = job(spark, awkward, model=output).select(columns)
        assert_matches_sql(
            actual_df, f"SELECT {', '.join(columns)} FROM ({sql})", awkward
        )


def test_trained_model_can_replace_stored_model(spark, awkward, output):
    bayes_training.bayes_train(spark, awkward, output)
    reviews_df = spark.read.parquet(f"{awkward}/reviews.parquet").filter(
        "split = 'test'"
    )
    predictions_df = bayes_scoring.bayes_predict(spark, awkward, model=output)
    report_df = predictions_df.join(reviews_df, "review_id").agg(rmse().alias("rmse"))
    sql = f"SELECT rmse FROM ({BAYES_SMOOTHING_SWEEP}) WHERE alpha = 1"
    assert_matches_sql(report_df, sql, awkward)


def test_tree_trains_on_exported_files(spark, tmp_path, output):
    source = tmp_path / "source"
    write_text(
        source / "train" / "pets" / "a.csv", ["5,loved it", "1,hated it", "3,the"] * 3
    )
    write_text(
        source / "test" / "pets" / "b.csv",
        ["5,Loving!", "2,hates cats", "3,unheard of"],
    )
    export.tfidf_export_shared_dictionary(spark, str(source), output)
    report_df = tree_training.tree_rating_rmse(spark, output).drop(
        "baseline_rmse", "rmse"
    )
    assert_rows_equal(report_df, [("pets", 9, 3, 0.0, 1 / 3)])


def test_cli_trains_on_text_files(spark, tmp_path, output, capsys):
    train_path = write_text(
        tmp_path / "a.csv", ["5,great food", "1,bad food", "3,okay"] * 2
    )
    test_path = write_text(tmp_path / "b.csv", ["stars,text", "5,so great", "2,bad"])
    result_dir = str(tmp_path / "result")
    options = ["--max-ngram", "1", "--scoring", "complement", "--output", output]
    cli.main(
        [
            "bayes_rating_rmse",
            train_path,
            "--test",
            test_path,
            "--result",
            result_dir,
            *options,
        ]
    )
    assert_rows_equal(
        VersionStore(spark, result_dir).current().read("result"),
        [("all", 2, 0.5, sqrt(0.5))],
    )
    assert VersionStore(spark, output).current().read("dictionary").count() == 4
    assert "rmse" in capsys.readouterr().out


def test_cli_options_match_job_parameters():
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in cli.jobs())
    args = parser.parse_args(
        ["tfidf_export", "in", "--norm", "inf", "--no-log-normalize"]
    )
    assert (args.norm, args.log_normalize, args.min_support) == (float("inf"), False, 2)
    assert parser.parse_args(
        ["tree_depth_tuning", "in", "--depths", "3", "6"]
    ).depths == [3, 6]
