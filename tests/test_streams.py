"""Streaming jobs must produce the same table regardless of batching, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path

import pytest

from starcast.plans import bayes_scoring
from starcast.sources.keyed_tables import read_appended
from starcast.sources.tables import SCHEMAS, read_table
from starcast.sources.versions import VersionStore, publish_table
from starcast.staging import staging_scope
from starcast.streaming import arrivals, retraining
from starcast.streaming.runner import TriggerConfig
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.sessions import session_with_low_limits
from tests.support.statements import JOBS, REFERENCE_SQL
from tests.support.tables import read_rows, write_rows, write_text

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
STREAMED_TABLES = ("review_feed", "review_lines", "vector_lines")


def undo_commit(output: str, batch: int) -> None:
    """Delete the batch's commit log entry to simulate a crash just before Spark commits it."""
    for commit_file in Path(output, "_checkpoint", "commits").glob(f"*{batch}*"):
        commit_file.unlink()


@pytest.mark.parametrize(
    "name, large",
    [(name, False) for name in REFERENCE_SQL if name.startswith("stream_")]
    + [("stream_business_ratings", True)],
)
def test_restarts_and_late_files_do_not_affect_results(
    spark, awkward, tmp_path, output, name, large
):
    spark = session_with_low_limits(spark) if large else spark
    job, source = JOBS[name], tmp_path / "source"
    for table in SCHEMAS.keys() - STREAMED_TABLES:
        write_rows(source, table, read_rows(awkward, table))

    def write_chunk_and_run(chunk_index: int):
        for table in STREAMED_TABLES:
            write_rows(source, table, read_rows(awkward, table)[chunk_index::3])
        return job(spark, str(source), output, pace=ONE_FILE_PER_BATCH)

    # Simulate two crashes: the first after the batch's version is complete, the second before.
    write_chunk_and_run(0)
    undo_commit(output, batch=0)
    write_chunk_and_run(1)
    undo_commit(output, batch=1)
    Path(VersionStore(spark, output).current().folder, "_COMPLETE").unlink()

    assert_matches_sql(write_chunk_and_run(2), REFERENCE_SQL[name], awkward)
    assert [version.number for version in VersionStore(spark, output).versions()] == [
        2,
        1,
        0,
    ]


def test_lines_are_ingested_or_quarantined_exactly_once(spark, tmp_path, output):
    source = tmp_path / "source"
    write_text(source / "train" / "pets" / "a.csv", ["5,good", "5,good", "oops"])
    arrivals.stream_ingest_review_lines(spark, str(source), output)
    write_text(source / "test" / "007" / "b.csv", ["stars,text", "1,bad, sadly"])
    reviews_df = arrivals.stream_ingest_review_lines(spark, str(source), output)

    assert reviews_df.select("line_id").distinct().count() == 3
    assert_rows_equal(
        reviews_df.drop("line_id"),
        [("pets", "train", 5, "good")] * 2 + [("007", "test", 1, "bad, sadly")],
    )
    quarantine_df = read_appended(
        VersionStore(spark, output), "quarantine", "line_no bigint, line string"
    )
    assert_rows_equal(quarantine_df, [(3, "oops"), (1, "stars,text")])


def test_stream_rejects_existing_output_without_checkpoint(spark, awkward, output):
    publish_table(spark.range(1), output, "reviews")
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        arrivals.stream_ingest_review_lines(spark, awkward, output)


def test_processing_time_trigger_ingests_files_on_arrival(spark, tmp_path, output):
    session = spark.newSession()
    source = tmp_path / "source"
    source.mkdir()
    with ThreadPoolExecutor(1) as pool:
        args = session, str(source), output, TriggerConfig(interval="1 second")
        future = pool.submit(arrivals.stream_ingest_review_lines, *args)
        for index, line in enumerate(["5,first", "1,second"]):
            Path(write_text(tmp_path / "upload", [line])).rename(
                source / f"{index}.csv"
            )
            while (
                not future.done()
                and len(list(VersionStore(spark, output).versions())) <= index
            ):
                time.sleep(0.5)
        for query in session.streams.active:
            query.stop()
    assert_rows_equal(
        future.result().select("stars", "text"), [(5, "first"), (1, "second")]
    )


def test_retraining_promotes_only_better_models_across_restarts(
    spark, tmp_path, output
):
    def make_reviews(
        start_id: int, n: int, positive_text: str, negative_text: str
    ) -> list[dict]:
        return [
            {
                "review_id": i,
                "event_id": i,
                "kind": "post",
                "split": "train" if i % 5 else "test",
            }
            | (
                {"stars": 5, "text": positive_text}
                if i % 2
                else {"stars": 1, "text": negative_text}
            )
            for i in range(start_id, start_id + n)
        ]

    source = tmp_path / "source"
    write_rows(source, "reviews", make_reviews(0, 40, "great", "awful"))
    write_rows(source, "review_feed", make_reviews(100, 60, "lit", "mid"))
    retraining.stream_retrain_and_swap(spark, str(source), output, ONE_FILE_PER_BATCH)

    # Simulate a crash after the promoted model's batch is complete, but before the model is published.
    model_store = VersionStore(spark, f"{output}/models")
    undo_commit(output, batch=0)
    Path(model_store.current().folder, "_COMPLETE").unlink()
    write_rows(source, "review_feed", make_reviews(200, 2, "lit", "mid"))
    write_rows(source, "review_feed", make_reviews(300, 20, "lit", "mid"))
    retraining.stream_retrain_and_swap(spark, str(source), output, ONE_FILE_PER_BATCH)

    # Simulate another crash after the rejected model is stored, but before its batch is complete.
    undo_commit(output, batch=2)
    Path(VersionStore(spark, output).current().folder, "_COMPLETE").unlink()
    trials_df = retraining.stream_retrain_and_swap(
        spark, str(source), output, ONE_FILE_PER_BATCH
    )

    assert [
        version.read("trial").first().model_version
        for version in model_store.versions()
    ] == [1, 0]
    assert (
        bayes_scoring.bayes_predict(
            spark, str(source), model=model_store.location
        ).count()
        == 40
    )

    assert_rows_equal(
        trials_df.select("model_version", "holdout_rmse", "promoted", "is_live"),
        [(0, 0.0, True, False), (1, 0.0, True, True), (2, 0.0, False, False)],
    )
    schema = "event_id bigint, stars int, predicted int, model_version int"
    predictions_df = read_appended(VersionStore(spark, output), "predictions", schema)
    assert_rows_equal(
        predictions_df.groupBy("model_version", "stars", "predicted").count(),
        [(0, 1, 1, 30), (0, 5, 1, 30), (1, 1, 1, 11), (1, 5, 5, 11)],
    )


def test_retraining_reuses_tokenized_corpus_and_applies_edits_and_deletes(
    spark, tmp_path, output
):
    # Synthetic reviews; holdout reviews 0 and 5 have ratings that contradict their text.
    stored_reviews = [
        {"review_id": i, "split": "train" if i % 5 else "test"}
        | {
            "stars": 3 if i in (0, 5) else 1 + 4 * (i % 2),
            "text": ("awful", "great")[i % 2],
        }
        for i in range(40)
    ]
    feed = [
        {"event_id": 1, "review_id": 0, "kind": "remove"},
        {"event_id": 2, "review_id": 1, "kind": "remove"},
        {"event_id": 3, "review_id": 10, "kind": "edit", "stars": 4, "text": "great"},
        {"event_id": 4, "review_id": 2, "kind": "edit", "stars": 5, "text": "lit"},
        {"event_id": 5, "review_id": 3, "kind": "edit", "stars": 5, "text": "lit"},
    ]
    source = tmp_path / "source"
    write_rows(source, "reviews", stored_reviews)
    write_rows(source, "review_feed", feed)
    with ExitStack() as stack:
        handler = retraining._RetrainingHandler(
            spark, str(source), VersionStore(spark, output), 0.05, stack
        )
        analyzed_counts, scored_counts = [], []
        original_words = handler.analyzer.words
        original_predict = handler.live.predict
        handler.analyzer.words = lambda df: analyzed_counts.append(
            df.count()
        ) or original_words(df)
        handler.live.predict = lambda df: scored_counts.append(
            df.count()
        ) or original_predict(df)
        with staging_scope(), handler.store.publish(0) as version:
            handler.take_batch(read_table(spark, str(source), "review_feed"), version)
        staged_files = handler._stored_corpus.training.inputFiles()
        assert handler._stored_corpus.training.count() == 32

    assert (sum(analyzed_counts), sum(scored_counts)) == (3 + 3, 3 + 1)
    assert staged_files and not any(
        Path(file.removeprefix("file:")).exists() for file in staged_files
    )
    expected_rmse = (5 / 7) ** 0.5
    assert_rows_equal(
        handler.trials(),
        [
            (0, 32, 2, 8, 1.0, None, True),
            (1, 31, 3, 7, expected_rmse, expected_rmse, False),
        ],
    )
