"""Helpers for running streaming queries with exactly-once micro-batch semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starcast.filesystem import Path
from starcast.operators.rows import ensure_parallelism
from starcast.sources.line_files import add_file_metadata, assign_line_ids
from starcast.sources.tables import has_table, stream_table
from starcast.sources.versions import VersionStore, Version
from starcast.staging import stage, staging_scope

BatchHandler = Callable[[DataFrame, Version], None]

# Line ids for text file input start at batch_id * LINES_PER_BATCH.
LINES_PER_BATCH = 2**40

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    ``files_per_batch`` limits the size of a micro-batch. With an ``interval`` such as
    ``"1 minute"`` the query polls until it is stopped; without one it terminates after processing
    all available data.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_deduplicated_events(
    spark: SparkSession,
    source: str,
    trigger_config: TriggerConfig,
    condition: str,
    columns: Sequence[str],
) -> DataFrame:
    """Stream deduplicated feed events matching ``condition``, with ``event_id`` and ``columns``.

    Redeliveries can arrive arbitrarily late, so no watermark is used to expire seen ids.
    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the
    shuffle; otherwise a burst of redeliveries of one event would all go to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["event_id"].to_numpy(), return_index=True)[1]
            )

    feed = stream_table(spark, source, "review_feed", trigger_config.files_per_batch)
    events = feed.filter(condition).select("event_id", *columns)
    return events.mapInArrow(deduplicate_batches, events.schema).dropDuplicates(
        ["event_id"]
    )


def run_stream(
    stream: DataFrame,
    store: VersionStore,
    handler: BatchHandler,
    trigger_config: TriggerConfig,
    prepare: Callable[[DataFrame, int], DataFrame] | None = None,
    follow_up: Callable[[], None] | None = None,
) -> None:
    """Call ``handler`` for each micro-batch and publish its output as the batch's version.

    ``prepare`` optionally transforms a batch, given its id, before it is staged for ``handler``.
    ``follow_up`` runs after the version is committed, and again if the batch is replayed.

    On restart, Spark replays the unfinished batch. If its version is already committed, the batch
    is consumed only to rebuild the streaming state; otherwise it is reprocessed on top of the
    previous version.
    """
    checkpoint = f"{store.location}/_checkpoint"
    if store.latest() and not Path(store.spark, checkpoint).exists():
        raise FileNotFoundError(
            f"{store.location} has versions but no checkpoint to continue from"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staging_scope():
            staged_df = stage(
                prepare(batch, batch_id) if prepare else batch, store.spark
            )
            latest = store.latest()
            if latest is None or latest.number < batch_id:
                with store.publish(batch_id) as version:
                    handler(ensure_parallelism(staged_df), version)
            if follow_up:
                follow_up()

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with _use_rocksdb_state_store(store.spark):
        query = writer.start(checkpointLocation=checkpoint)
    query.awaitTermination()


def run_line_stream(
    spark: SparkSession,
    source: str,
    table: str,
    store: VersionStore,
    handler: BatchHandler,
    trigger_config: TriggerConfig,
) -> None:
    """Call ``run_stream`` on a table of lines, falling back to the source's text files."""
    if has_table(spark, source, table):
        run_stream(
            stream_table(spark, source, table, trigger_config.files_per_batch),
            store,
            handler,
            trigger_config,
        )
        return
    reader = spark.readStream.option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    stream = add_file_metadata(reader.text(source, recursiveFileLookup=True), source)

    def add_line_ids(batch: DataFrame, batch_id: int) -> DataFrame:
        return assign_line_ids(batch, batch_id * LINES_PER_BATCH)

    run_stream(stream, store, handler, trigger_config, add_line_ids)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use off-heap RocksDB state for queries started in this context, unless a provider is set."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
