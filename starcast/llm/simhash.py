"""Near-duplicate detection with SimHash (Charikar 2002) and an exact anchor-based similarity join.

Fingerprints are deduplicated before comparison, so any number of exact duplicates costs one row.
Each distinct fingerprint is then replicated to its nearby anchors, which act as join keys, and
compared only with the few fingerprints assigned to each of those anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct, to_json

from starcast.llm.batches import limit_arrow_batch_size
from starcast.llm.components import connected_components
from starcast.llm.covering_code import GolayCover
from starcast.llm.frames import (
    document_key,
    pack_rows,
    salted_join,
    get_shuffle_partitions,
    unpack_rows,
)
from starcast.operators.ordering import top_k
from starcast.staging import stage

# Batch sizes for counting shingle hash bits and for replicating fingerprints to anchors.
_SHINGLE_BATCH_SIZE = 2**15
_ANCHOR_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimHash:
    """SimHash over ``shingle``-word shingles, matching within Hamming distance ``max_distance``."""

    shingle: int = 3
    max_distance: int = 2
    seed: int = 42

    def __post_init__(self):
        if self.shingle < 1 or not 0 <= self.max_distance <= 4:
            raise ValueError("need shingle >= 1 and max_distance from 0 to 4")

    def of_bytes(self, text: bytes) -> int:
        """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed integer."""
        words = text.lower().split()
        shingle_size = min(self.shingle, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])

    def of(self, text: Column) -> Column:
        """Fingerprint the full text, lowercasing A-Z and splitting on ASCII whitespace.

        Repeated shingles count each time, and a text with fewer than ``shingle`` words forms one
        shingle. Null texts and texts without words get fingerprint 0, which is matched like any
        other value.
        """

        @arrow_udf("long")
        def fingerprint_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.of_bytes(text.as_py() or b"") for text in texts], pa.int64()
            )

        return fingerprint_texts(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Duplicate rows are preserved, and grouping depends only on the text, even for rows that share
    an id. Null ids are skipped, so ``component_id`` is null only if every id in the group is null.
    See ``SimHash.of`` for how null, empty and long texts are fingerprinted. Other columns are
    ignored and the text is never shuffled. Empty input returns an empty DataFrame.
    """
    fingerprints_df = _compute_fingerprints(docs, simhash)
    representatives_df = _find_group_representatives(
        fingerprints_df, simhash.max_distance
    )
    labels_df = representatives_df.select(
        "fingerprint", col("leader.doc_id").alias("component_id")
    )
    doc_fingerprints_df = fingerprints_df.select("doc_id", "fingerprint")
    labelled_df = salted_join(
        doc_fingerprints_df, labels_df, "fingerprint", col("doc_id")
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last. Ties are broken by a hash of the text and then by the other columns, so
    duplicate rows are kept once. Texts are shuffled once, keyed by row and never by group. All
    texts without words, including nulls, form one group. Empty input returns an empty DataFrame.
    """
    representatives_df = _find_group_representatives(
        _compute_fingerprints(docs, simhash), simhash.max_distance
    )
    retained_keys_df = representatives_df.filter(
        "leader.fingerprint = fingerprint"
    ).select("leader.key")
    tiebreaker = to_json(col("row").dropFields("text"))
    deduplicated_df = top_k(
        pack_rows(docs, key=document_key()), ["key"], [tiebreaker], 1
    )
    return unpack_rows(deduplicated_df.join(retained_keys_df, "key", "left_semi"))


def find_similar_pairs(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair ``high > low`` of distinct fingerprints within ``max_distance`` once."""
    repartitioned_df = distinct_df.select("fingerprint").repartition(
        get_shuffle_partitions(distinct_df.sparkSession), "fingerprint"
    )
    probe_df = _replicate_to_anchors(repartitioned_df, GolayCover(max_distance)).toDF(
        "anchor", "high"
    )
    build_df = _replicate_to_anchors(repartitioned_df, GolayCover(0)).toDF(
        "anchor", "low"
    )
    candidates_df = probe_df.join(build_df.hint("shuffle_hash"), "anchor")
    return candidates_df.filter(
        f"high > low AND bit_count(high ^ low) <= {max_distance}"
    ).drop("anchor")


def _replicate_to_anchors(distinct_df: DataFrame, cover: GolayCover) -> DataFrame:
    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ANCHOR_BATCH_SIZE):
                fingerprints = batch["fingerprint"][
                    start : start + _ANCHOR_BATCH_SIZE
                ].to_numpy()
                row_indices, anchors = cover.anchors(fingerprints)
                yield pa.record_batch(
                    {"anchor": anchors, "fingerprint": fingerprints[row_indices]}
                )

    return distinct_df.mapInArrow(replicate, "anchor long, fingerprint long")


def _compute_fingerprints(docs: DataFrame, simhash: SimHash) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint = simhash.of(col("text")).alias("fingerprint")
    return stage(docs.select("doc_id", document_key().alias("key"), fingerprint))


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the row that sorts first in its group."""
    candidate = struct(
        isnull("doc_id").alias("is_last"), "doc_id", "key", "fingerprint"
    )
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min(candidate).alias("leader"))
    )
    components_df = connected_components(find_similar_pairs(distinct_df, max_distance))
    members_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members_df = members_df.withColumn("root", coalesce("root", "fingerprint"))
    representatives_df = members_df.groupBy("root").agg(F.min("leader").alias("leader"))
    return salted_join(
        members_df.drop("leader"), representatives_df, "root", col("fingerprint")
    )
