"""Exact k-nearest-neighbour search on binary codes by multi-index hashing (Norouzi et al. 2014).

Each code is split into ``m`` 16-bit segments, with one hash table per segment. Each step increases
the search radius of one table. By the pigeonhole principle, any code not seen by step ``s`` differs
in more than ``s`` bits, so a query terminates once its k-th verified distance is at most ``s``.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    lpad,
    nanvl,
    octet_length,
    pmod,
    sequence,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from starcast.llm.batches import expand_ranges
from starcast.operators.ordering import top_k
from starcast.staging import stage

_SEGMENT_BITS = 16

# Limits the number of probes and candidates a task holds in memory at once.
_MAX_BATCH_CANDIDATES = 2**18

# Neighbours are ranked by a packed sort key: distance in the high bits, row index in the low bits.
_ROW_BITS = 32
_NO_NEIGHBOUR = np.iinfo(np.int64).max


def sign_code(vector: Column) -> Column:
    """Pack a vector into bytes, one bit per component, set if positive. Null input returns null."""

    def encode_byte(offset: Column) -> Column:
        components = (nanvl(get(vector, offset + bit), lit(0.0)) for bit in range(8))
        bits = (
            when(value > 0, 128 >> bit).otherwise(0)
            for bit, value in enumerate(components)
        )
        return lpad(F.hex(sum(bits)), 2, "0")

    offsets = sequence(lit(0), greatest(size(vector) - 1, lit(0)), lit(8))
    return when(
        vector.isNotNull(), unhex(array_join(transform(offsets, encode_byte), ""))
    )


def find_nearest_codes(
    queries: DataFrame, corpus: DataFrame, k: int, block_rows: int = 2**18
) -> DataFrame:
    """Return the ``k`` nearest corpus rows to each query by Hamming distance.

    The output columns are ``query_id``, ``neighbor_id``, ``distance`` and ``place``.

    Both inputs need an integer ``id`` and a binary ``code``; other columns are ignored. Ties are
    broken by the smaller id, and a query that is in the corpus can match itself. Rows with a null
    id or code are dropped, duplicate ids keep their smallest code, and shorter codes are
    zero-padded. If the corpus has fewer than ``k`` rows, all are returned. An empty input produces
    empty output.

    The corpus is indexed in blocks of up to roughly ``block_rows`` rows, and every query block is
    searched against every corpus block. Among identical codes only the ``k`` smallest ids can
    appear in the result, so the rest are pruned before the blocks are shuffled.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_codes = stage(_deduplicate_codes(queries))
    corpus_codes = stage(
        top_k(_deduplicate_codes(corpus), ["code"], ["id"], k).drop("place")
    )
    size_aggs = count("*"), coalesce(F.max(octet_length("code")), lit(0))
    (n_queries, max_query_bytes), (n_corpus, max_corpus_bytes) = (
        df.agg(*size_aggs).first() for df in (query_codes, corpus_codes)
    )
    n_segments = math.ceil(max(max_query_bytes, max_corpus_bytes, 1) / 2)
    min_blocks = math.ceil(
        math.sqrt(corpus.sparkSession.sparkContext.defaultParallelism)
    )
    n_corpus_blocks = max(min_blocks, math.ceil(n_corpus / block_rows))
    n_query_blocks = max(min_blocks, math.ceil(n_queries * k / (4 * block_rows)))

    def group_by_cell(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ) -> GroupedData:
        bucketed = df.withColumn(
            block_col, pmod(xxhash64("id"), lit(n_blocks)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        # Grid cells are small but compute-heavy, so AQE must not coalesce their partitions.
        return replicated.repartition(
            2 * n_query_blocks * n_corpus_blocks, "down", "across"
        ).groupBy("down", "across")

    def search_cell(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        corpus_block = corpus_block.sort_by("id")
        index = MultiIndex(_split_into_segments(corpus_block["code"], n_segments))
        query_idx, row_idx, distances = index.search(
            _split_into_segments(query_block["code"], n_segments), k
        )
        columns = [
            query_block["id"].take(query_idx),
            corpus_block["id"].take(row_idx),
            distances.astype(np.int32),
        ]
        return pa.table(columns, ["query_id", "neighbor_id", "distance"])

    candidates = (
        group_by_cell(query_codes, "down", n_query_blocks, "across", n_corpus_blocks)
        .cogroup(
            group_by_cell(
                corpus_codes, "across", n_corpus_blocks, "down", n_query_blocks
            )
        )
        .applyInArrow(search_cell, "query_id long, neighbor_id long, distance int")
    )
    return top_k(candidates, ["query_id"], ["distance", "neighbor_id"], k)


class MultiIndex:
    """Index over a block of codes (rows of 16-bit segments), with one hash table per segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(column, kind="stable") for column in codes.T]
        self.sizes = [
            np.bincount(column, minlength=1 << _SEGMENT_BITS) for column in codes.T
        ]
        self.starts = [np.cumsum(sizes) - sizes for sizes in self.sizes]

    def search(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each neighbour's query index, row index and distance; ties favour earlier rows."""
        n_segments = self.codes.shape[1]
        top_keys = np.full((len(queries), min(k, len(self.codes))), _NO_NEIGHBOUR)
        active = np.arange(len(queries) if top_keys.size else 0)
        popcounts = np.bitwise_count(np.arange(1 << _SEGMENT_BITS))
        step = 0
        while len(active):
            radius, segment = divmod(step, n_segments)
            xor_masks = np.flatnonzero(popcounts == radius)
            for query_idx, row_idx in self._candidates(
                queries[:, segment], active, segment, xor_masks
            ):
                segment_distances = np.bitwise_count(
                    queries[query_idx] ^ self.codes[row_idx]
                ).astype(np.int64)
                sort_keys = (segment_distances.sum(axis=1) << _ROW_BITS) | row_idx
                improved = np.flatnonzero(sort_keys < top_keys[query_idx, -1])
                # Deduplicate across tables: count a row only at the first step that finds it.
                first_step = (
                    segment_distances[improved] * n_segments + np.arange(n_segments)
                ).min(axis=1)
                improved = improved[first_step == step]
                _merge_top_k(top_keys, query_idx[improved], sort_keys[improved])
            active = active[top_keys[active, -1] >> _ROW_BITS > step]
            step += 1
        distances, row_idx = np.divmod(top_keys.ravel(), 1 << _ROW_BITS)
        return np.repeat(np.arange(len(queries)), top_keys.shape[1]), row_idx, distances

    def _candidates(
        self,
        query_segments: np.ndarray,
        active: np.ndarray,
        segment: int,
        xor_masks: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, row) indices whose segments differ by one of ``xor_masks``."""
        for batch in np.array_split(
            active, math.ceil(len(active) * len(xor_masks) / _MAX_BATCH_CANDIDATES)
        ):
            probes = (query_segments[batch, None] ^ xor_masks).ravel()
            hits = np.flatnonzero(self.sizes[segment][probes])
            starts = self.starts[segment][probes[hits]]
            sizes = self.sizes[segment][probes[hits]]
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(sizes) // _MAX_BATCH_CANDIDATES)) + 1
            )
            for lo, hi in pairwise([0, *split_points, len(hits)]):
                hit_idx, positions = expand_ranges(starts[lo:hi], sizes[lo:hi])
                yield batch[hits[lo:hi] // len(xor_masks)][hit_idx], self.rows[segment][
                    positions
                ]


def _merge_top_k(
    top_keys: np.ndarray, query_idx: np.ndarray, sort_keys: np.ndarray
) -> None:
    """Merge ``sort_keys`` into ``top_keys`` in place, keeping each query's k smallest in order."""
    updated = np.unique(query_idx)
    k = top_keys.shape[1]
    group_ids = np.r_[np.repeat(updated, k), query_idx]
    sort_keys = np.r_[top_keys[updated].ravel(), sort_keys]
    order = np.lexsort((sort_keys, group_ids))
    group_starts = np.searchsorted(group_ids[order], updated)
    top_keys[updated] = sort_keys[order][group_starts[:, None] + np.arange(k)]


def _deduplicate_codes(df: DataFrame) -> DataFrame:
    valid_df = df.select(col("id").cast("long"), "code").dropna()
    return valid_df.groupBy("id").agg(F.min("code").alias("code"))


def _split_into_segments(codes: pa.ChunkedArray, n_segments: int) -> np.ndarray:
    padded = b"".join(code.ljust(2 * n_segments, b"\0") for code in codes.to_pylist())
    return np.frombuffer(padded, np.uint16).reshape(-1, n_segments)
