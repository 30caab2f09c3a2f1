"""Tests for versioned storage, staging and keyed tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error

from starcast import limits
from starcast.plans import bayes_training, bayes_training_sql
from starcast.sources.keyed_tables import KeyedTable
from starcast.sources.versions import VersionStore, publish_table
from starcast.staging import frees_staging, get_checkpoint_dir, stage, staging_scope
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.sessions import session_with_conf


def test_failed_publish_is_not_visible_to_readers(spark, output):
    store = VersionStore(spark, output)
    with pytest.raises(FileNotFoundError):
        store.current()
    publish_table(spark.range(2), output, "rows")
    with pytest.raises(Exception, match="disk full"), store.publish() as version:
        failing_df = spark.range(1).select(
            raise_error("disk full").cast("int").alias("id")
        )
        version.write_all(rows=spark.range(5), others=failing_df)
    assert store.current().read("rows").count() == 2
    assert f"{output}/{Path(output, '_CURRENT').read_text()}" == store.current().folder
    assert len(list(Path(output).glob("version=*"))) == 1
    publish_table(spark.range(3), output, "rows")
    assert [version.read("rows").count() for version in store.versions()] == [3, 2]


def test_new_model_fully_replaces_previous_model(spark, sample, awkward, output):
    bayes_training.bayes_model_roundtrip(spark, sample, output)
    loaded_df = bayes_training.bayes_model_roundtrip(spark, awkward, output)
    assert_matches_sql(loaded_df, bayes_training_sql.BAYES_MODEL_ROUNDTRIP, awkward)


def test_staging_scope_deletes_only_its_own_tables(spark):
    outer_df = stage(spark.range(3))
    with staging_scope():
        path = urlparse(stage(outer_df).inputFiles()[0]).path
        assert path.startswith(urlparse(get_checkpoint_dir(spark)).path)
    assert not Path(path).exists()
    assert outer_df.count() == 3


def test_job_retains_only_staged_tables_read_by_its_result(spark):
    staged_files = []

    @frees_staging
    def job():
        first_df = stage(spark.range(3))
        second_df = stage(first_df)
        staged_files.extend(
            Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, second_df)
        )
        return second_df.filter("id > 0")

    with staging_scope():
        assert job().count() == 2
        assert [file.exists() for file in staged_files] == [False, True]
    assert not staged_files[1].exists()


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, output):
    store, schema, expected = (
        VersionStore(spark, output),
        "key string, n bigint",
        {"a": 1, None: 1},
    )
    initial_df = spark.createDataFrame(expected.items(), schema)
    table = KeyedTable(store, "counts", ["key"], initial_df, merge_every=2)
    for deltas in (
        {"b": 2},
        {"a": -1, None: 4},
        {"a": 7, "b": 1},
        {"b": -3},
        {"c": 1, "a": -7},
    ):
        with store.publish() as version:
            totals_df = table.combined(spark.createDataFrame(deltas.items(), schema))
            table.upsert(version, totals_df, delete=col("n") == 0)
        sums = {
            key: expected.get(key, 0) + deltas.get(key, 0) for key in expected | deltas
        }
        expected = {key: n for key, n in sums.items() if n}
        assert_rows_equal(table.read(), list(expected.items()))


def test_keyed_table_prunes_reads_and_writes_only_changed_rows(spark, output):
    session = session_with_conf(spark, {limits.BUCKET_ROWS.setting: 100})
    store = VersionStore(session, output)
    initial_df = session.range(1600).selectExpr("id AS key", "id AS n")
    table = KeyedTable(store, "counts", ["key"], initial_df)
    batch_df = initial_df.filter("key IN (5, 7)")
    for _ in range(2):
        with store.publish() as version:
            table.upsert(version, table.combined(batch_df))
    matched_df = table.read(matching=batch_df)
    assert_rows_equal(matched_df, [(5, 15), (7, 21)])
    assert session.read.parquet(*matched_df.inputFiles()).count() < 300
    assert version.read("counts").count() == 2
    assert table.read().count() == 1600
