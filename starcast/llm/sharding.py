"""Split a corpus into sorted shards of equal byte size via histogram sort (Kalé and Krishnan 1993).

Row sampling estimates byte sizes poorly under skew. Instead, each round counts the exact bytes
below candidate boundaries and refines the ones still outside tolerance. These rounds read only
keys and sizes; the full rows are shuffled once, after all splitters are known.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from starcast.llm.frames import pack_rows, get_shuffle_partitions, unpack_rows
from starcast.staging import stage, staging_scope

# Each round splits every unresolved key range into up to 2 ** _PROBE_BITS buckets.
_PROBE_BITS = 6


class Splitter(NamedTuple):
    """A partition boundary with the exact byte and row counts for all smaller keys."""

    key: int
    bytes_below: int
    rows_below: int


class _KeyRange(NamedTuple):
    """Statistics for the rows whose minimum key is ``low`` and maximum key is ``high``."""

    low: int
    high: int
    n_bytes: int
    n_rows: int
    bytes_below: int = 0
    rows_below: int = 0

    def nearest_edge(self, target_bytes: float) -> Splitter:
        if target_bytes - self.bytes_below <= self.n_bytes / 2:
            return Splitter(self.low, self.bytes_below, self.rows_below)
        end_offsets = self.bytes_below + self.n_bytes, self.rows_below + self.n_rows
        return Splitter(self.high + 1, *end_offsets)


def stored_size(text: Column) -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus one separator byte."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def content_key() -> Column:
    """Return a pseudorandom sort key that keeps identical texts adjacent.

    The low bits are a hash of ``doc_id``, so a large group of duplicates can still be split.
    """
    text_bits = shiftleft(shiftright(xxhash64("text"), 20), 20)
    return text_bits.bitwiseOR(shiftrightunsigned(xxhash64("doc_id"), 44))


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, the row's 0-based position in its shard in key order.

    ``key`` is any 64-bit integer and defaults to ``content_key``; ``size`` defaults to the
    ``stored_size`` of the text. Null keys sort first, and null or negative sizes count as 0. Each
    boundary is within ``tolerance`` (a fraction of one shard's bytes) of its target, or as close
    as the keys allow: rows with equal keys, such as duplicate rows, share a shard and get
    consecutive slots ordered by ``doc_id``. A shard may be empty if texts are few or very long.
    Other columns are preserved unless an added column has the same name. Empty input returns an
    empty DataFrame.

    Shards are subdivided so the total partition count roughly matches the session's shuffle
    partitions, which avoids sorting a whole shard in one task. This does not affect the result.
    """
    if n_shards < 1:
        raise ValueError("need at least one shard")
    key = coalesce((content_key() if key is None else key).cast("long"), lit(-(2**63)))
    size = (
        stored_size(col("text"))
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    packed_df = pack_rows(docs, key=key, size=size)

    parts_per_shard = math.ceil(get_shuffle_partitions(docs.sparkSession) / n_shards)
    n_parts = n_shards * parts_per_shard
    targets = [
        (
            part / n_parts,
            0.25 / n_parts if part % parts_per_shard else tolerance / n_shards,
        )
        for part in range(n_parts)
    ]
    with staging_scope():
        splitters = find_splitters(stage(packed_df.select("key", "size")), targets)

    routed_df = packed_df.withColumn(
        "route", _assign_partition(col("key"), splitters, splitters[::parts_per_shard])
    )
    part_window = Window.partitionBy("part").orderBy("key", "row.doc_id")
    shuffled_df = routed_df.select("row", "key", "size", "route.*").repartitionById(
        n_parts, "part"
    )
    numbered_df = shuffled_df.withColumn(
        "slot", col("first_slot") + row_number().over(part_window) - 1
    )
    return unpack_rows(numbered_df, "size", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard without shuffling; files hold consecutive slots."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes_df: DataFrame, targets: Sequence[tuple[float, float]]
) -> list[Splitter]:
    """Find a splitter of ``sizes_df(key, size)`` for each ``(byte fraction, tolerance)`` target.

    Runs at most 11 rounds, each collecting at most 64 histogram buckets per unresolved target.
    """
    full_range = _KeyRange(*sizes_df.agg(*_range_aggregates()).first())
    if not full_range.n_rows:
        return [Splitter(0, 0, 0)] * len(targets)
    byte_targets = [
        (fraction * full_range.n_bytes, tolerance * full_range.n_bytes)
        for fraction, tolerance in targets
    ]
    key_ranges = [full_range] * len(targets)
    suffix_bits = ((full_range.low ^ full_range.high) % 2**64).bit_length()
    while unresolved := [
        index
        for index, (key_range, (target, max_error)) in enumerate(
            zip(key_ranges, byte_targets)
        )
        if key_range.low < key_range.high
        and abs(key_range.nearest_edge(target).bytes_below - target) > max_error
    ]:
        buckets = _compute_histogram(
            sizes_df, {key_ranges[index] for index in unresolved}, suffix_bits
        )
        for index in unresolved:
            next_bucket = bisect_right(
                buckets, byte_targets[index][0], key=attrgetter("bytes_below")
            )
            key_ranges[index] = buckets[next_bucket - 1]
        suffix_bits -= _PROBE_BITS
    return [
        key_range.nearest_edge(target)
        for key_range, (target, _) in zip(key_ranges, byte_targets)
    ]


def _range_aggregates() -> list[Column]:
    return [F.min("key"), F.max("key"), F.sum("size"), count("*")]


def _compute_histogram(
    sizes_df: DataFrame, key_ranges: set[_KeyRange], suffix_bits: int
) -> list[_KeyRange]:
    """Split each key range into buckets by the top ``_PROBE_BITS`` bits of the key suffix.

    Keys within a range must differ only in their lowest ``suffix_bits`` bits.
    """
    offsets = {
        key_range.low >> suffix_bits: (key_range.bytes_below, key_range.rows_below)
        for key_range in key_ranges
    }
    if suffix_bits < 64:
        prefix = shiftright("key", suffix_bits)
        sizes_df = sizes_df.filter(
            f"shiftright(key, {suffix_bits}) IN ({', '.join(map(str, offsets))})"
        )
    else:
        prefix = lit(*offsets)
    probe = shiftright("key", max(suffix_bits - _PROBE_BITS, 0))
    histogram_df = sizes_df.groupBy(probe.alias("probe"), prefix.alias("prefix")).agg(
        *_range_aggregates()
    )
    buckets = []
    for _, parent_prefix, *stats in sorted(histogram_df.collect()):
        bucket = _KeyRange(*stats, *offsets[parent_prefix])
        offsets[parent_prefix] = (
            bucket.bytes_below + bucket.n_bytes,
            bucket.rows_below + bucket.n_rows,
        )
        buckets.append(bucket)
    return buckets


def _assign_partition(
    key: Column, part_splitters: Sequence[Splitter], shard_splitters: Sequence[Splitter]
) -> Column:
    """Map a key to its partition (``part``) and that partition's ``shard`` and ``first_slot``."""
    part_splitters, shard_splitters = sorted(
        part for part in part_splitters if part.key < 2**63
    ), sorted(shard_splitters)
    first_keys = np.array([part.key for part in part_splitters])
    shard_ids = np.array(
        [bisect_right(shard_splitters, part) - 1 for part in part_splitters], np.int32
    )
    first_slots = np.array(
        [
            part.rows_below - shard_splitters[shard].rows_below
            for part, shard in zip(part_splitters, shard_ids)
        ]
    )

    @arrow_udf("part int, shard int, first_slot long")
    def route(keys: pa.Array) -> pa.Array:
        part_ids = (
            np.searchsorted(first_keys, keys.to_numpy(), "right").astype(np.int32) - 1
        )
        columns = [part_ids, shard_ids[part_ids], first_slots[part_ids]]
        return pa.StructArray.from_arrays(columns, ["part", "shard", "first_slot"])

    return route(key)
