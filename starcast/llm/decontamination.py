"""Detect benchmark items in a corpus, including variants with different numbers, names or units.

Items and documents are split into sliding windows of template tokens and joined on the window
hash. Windows that align a document and an item at the same offset form a passage. A passage counts
if its slot values map consistently: values repeated in the item are repeated in the document, and
distinct values stay distinct.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    expr,
    flatten,
    forall,
    from_json,
    isnotnull,
    least,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from starcast.llm.batches import iter_block_slices, limit_arrow_batch_size
from starcast.llm.frames import document_key, pack_rows, unpack_rows
from starcast.llm.question_templates import segment_texts
from starcast.operators.joins import LookupTable
from starcast.staging import stage

_LOG = logging.getLogger(__name__)

_WINDOW_SCHEMA = (
    "key string, n_tokens long, start long, is_templated boolean, hash long,"
    " tokens array<struct<value: string, is_slot: boolean, first: long, last: long>>"
)


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for reporting a benchmark item as leaked.

    Each window has ``window`` tokens. A shorter item forms a single window, and items with fewer
    than ``min_item`` tokens are skipped as too common. A document's consistent passages must cover
    at least ``min_tokens`` tokens or a ``min_coverage`` fraction of the item. A passage is
    consistent if the ratio of distinct slot values (on the side with fewer) to distinct value
    pairs is at least ``min_consistency``.

    All sequences of numbers or names reduce to the same template. A passage with changed values
    therefore needs half a window of non-slot words, or ``min_words`` if it covers the whole item.
    """

    window: int = 8
    min_item: int = 5
    min_tokens: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.8
    min_words: int = 2


class WindowBloomFilter:
    """A 16 MB Bloom filter over the benchmark's window hashes, built with an aggregation.

    It drops nearly all windows of clean documents before the join and has no false negatives.
    A benchmark with many millions of windows only raises the false positive rate.
    """

    WORDS = 2**21
    _SHIFTS = (22, 28, 34)

    def __init__(self, windows: DataFrame):
        word_index = shiftright("hash", 40).bitwiseAND(self.WORDS - 1).alias("word")
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in self._SHIFTS
        )
        word_masks = (
            windows.groupBy(word_index)
            .agg(expr(f"bit_or({mask_sql}) AS bits"))
            .toArrow()
        )
        self._words = word_masks["word"].to_numpy()
        self._bits = word_masks["bits"].to_numpy()

    def table(self) -> np.ndarray:
        bitset = np.zeros(self.WORDS, np.int64)
        bitset[self._words] = self._bits
        return bitset

    def passing(self, bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may belong to a benchmark item."""
        words = bitset[(hashes >> 40) & (self.WORDS - 1)]
        indices = np.flatnonzero(words)
        for shift in self._SHIFTS:
            indices = indices[
                (words[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
            ]
        return indices


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, the ``benchmark(item_id, text)`` items found in the text.

    Each leak holds the ``item_id``, the document's first matching token (``first_token``), the
    item's ``matched_tokens`` and their ``coverage``, and the number of slots with different values
    (``changed_slots``). Leaks are sorted by item. Verbatim copies match regardless of case,
    whitespace and punctuation, and a changed value may differ from the original in word count.
    In scripts without spaces, each letter is a token. A warning is logged with the number of items
    that are too short to search for.

    Each input row is returned once and evaluated independently on its full text, even if its id is
    null or duplicated. Null and empty texts never match, whether documents or items. Items are
    deduplicated, and an empty benchmark marks every document as clean. Existing columns are
    preserved unless an output column has the same name. Empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    item_key = to_json(struct("item_id", xxhash64("text").alias("text")))
    items = benchmark.select(item_key.alias("key"), "text").distinct()
    allowed_widths = range(settings.min_item, settings.window + 1)
    item_windows = _stage_with_source_partitioning(
        benchmark, _extract_windows(items, allowed_widths, settings.window)
    )
    widths, n_searchable = item_windows.agg(
        collect_set(size("tokens")), count_distinct("key")
    ).first()
    if n_too_short := items.count() - n_searchable:
        _LOG.warning(
            "%d of %d benchmark items are too short to seek",
            n_too_short,
            n_too_short + n_searchable,
        )

    texts = docs.select(document_key().alias("key"), "text")
    doc_windows = stage(
        _extract_windows(texts, widths, only=WindowBloomFilter(item_windows))
    )
    passages = _find_aligned_passages(_matches(doc_windows, item_windows), settings)
    item_id = from_json("item", benchmark.select("item_id").schema)["item_id"]
    leaks = _stage_with_source_partitioning(
        doc_windows, _aggregate_leaks(passages, item_id, settings)
    )

    joined = LookupTable(leaks, ["key"], size("leaks")).join(
        pack_rows(docs, key=document_key()), "left"
    )
    output_columns = {
        "contaminated": isnotnull("leaks"),
        "leaks": coalesce("leaks", array()),
    }
    return unpack_rows(joined.withColumns(output_columns), "contaminated", "leaks")


def _stage_with_source_partitioning(source: DataFrame, derived: DataFrame) -> DataFrame:
    """Stage ``derived`` with one file per source partition to avoid many small shuffle files."""
    return stage(derived.coalesce(max(source.rdd.getNumPartitions(), 1)))


def _extract_windows(
    texts: DataFrame,
    widths: Sequence[int],
    full_width: int | None = None,
    only: WindowBloomFilter | None = None,
) -> DataFrame:
    """Extract the token windows of ``texts(key, text)`` that pass the Bloom filter ``only``.

    Without a filter, the texts are treated as benchmark items: each yields its windows of
    ``full_width`` tokens, or a single window over the whole item if it is shorter.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bitset = only.table() if only else None
        for rows in (
            batch[block]
            for batch in batches
            for block in iter_block_slices(batch["text"])
        ):
            for segmentation, width in product(segment_texts(rows["text"]), widths):
                token_row_ids = segmentation.owners
                offsets = segmentation.offsets
                starts, hashes = segmentation.windows(width)
                if only:
                    selected = only.passing(bitset, hashes)
                else:
                    selected = (
                        np.minimum(np.diff(offsets)[token_row_ids[starts]], full_width)
                        == width
                    )
                starts, row_ids = starts[selected], token_row_ids[starts[selected]]
                yield pa.record_batch(
                    {
                        "key": rows["key"].take(row_ids),
                        "n_tokens": np.diff(segmentation.tokens.offsets)[row_ids],
                        "start": starts - offsets[row_ids],
                        "is_templated": np.full(len(starts), segmentation.is_templated),
                        "hash": hashes[selected],
                        "tokens": segmentation.contents(starts, width),
                    }
                )

    return texts.withColumn("text", col("text").cast("string")).mapInArrow(
        extract_partition, _WINDOW_SCHEMA
    )


def _matches(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document and item windows on their hash and add the alignment offset ``shift``.

    Slot-only windows are compared only at alignments anchored by a window that contains a word.
    Every qualifying passage has such an anchor, and this avoids a cross join of number sequences.
    """

    def is_slot_only(tokens_col: str) -> Column:
        return col("is_templated") & forall(tokens_col, lambda token: token.is_slot)

    renamed_windows = item_windows.withColumnsRenamed(
        {
            "key": "item",
            "n_tokens": "item_tokens",
            "start": "item_start",
            "tokens": "asked",
        }
    )
    hash_lookup = LookupTable(renamed_windows.drop("is_templated"), ["hash"])
    anchors = hash_lookup.join(doc_windows.filter(~is_slot_only("tokens")))
    anchors = anchors.withColumn("shift", col("start") - col("item_start"))

    slot_lookup = LookupTable(
        renamed_windows.filter(is_slot_only("asked")).drop("is_templated"), ["item"]
    )
    if not slot_lookup.n_rows:
        return anchors
    alignments = (
        anchors.filter("is_templated").select("key", "item", "shift").distinct()
    )
    expected = slot_lookup.join(slot_lookup.shared(alignments))
    expected = expected.withColumn("start", col("item_start") + col("shift"))
    slot_matches = doc_windows.filter(is_slot_only("tokens")).join(
        expected, ["key", "start", "hash"]
    )
    return anchors.unionByName(slot_matches)


def _find_aligned_passages(matches: DataFrame, settings: MatchSettings) -> DataFrame:
    """Group matches into one passage per document-item alignment and keep the consistent ones.

    The size of a passage's ``tokens`` array is bounded by the item's token count.
    """

    def align_token(item_token: Column, offset: Column) -> Column:
        return struct(
            item_token.first.alias("first"),
            item_token.last.alias("last"),
            when(item_token.is_slot, item_token.value).alias("asked"),
            when(item_token.is_slot, col("tokens")[offset].value).alias("given"),
        )

    passages = matches.groupBy(
        "key", "item", "item_tokens", "is_templated", "shift"
    ).agg(
        F.min(col("tokens")[0].first).alias("first_token"),
        array_distinct(flatten(collect_set(transform("asked", align_token)))).alias(
            "tokens"
        ),
    )
    slots = F.filter("tokens", lambda token: token.asked.isNotNull())
    n_pairs = _count_distinct_elements(arrays_zip(slots.asked, slots.given))
    n_values = least(
        _count_distinct_elements(slots.asked), _count_distinct_elements(slots.given)
    )
    n_words = size("tokens") - size(slots)
    is_full_match = _count_covered_tokens("tokens") == col("item_tokens")
    has_enough_words = (2 * n_words >= settings.window) | (
        is_full_match & (n_words >= settings.min_words)
    )
    candidates = passages.filter(~col("is_templated") | has_enough_words)
    return candidates.filter(n_values >= n_pairs * settings.min_consistency)


def _aggregate_leaks(
    passages: DataFrame, item_id: Column, settings: MatchSettings
) -> DataFrame:
    """Collect, per document, the items whose combined passages meet a coverage threshold."""
    item_matches = passages.groupBy("key", "item", "item_tokens").agg(
        F.min("first_token").alias("first_token"),
        flatten(collect_set("tokens")).alias("tokens"),
    )
    n_matched = _count_covered_tokens("tokens")
    coverage = n_matched / col("item_tokens")
    changed_slots = F.filter("tokens", lambda token: token.asked != token.given)
    leak = struct(
        item_id.alias("item_id"),
        "first_token",
        n_matched.alias("matched_tokens"),
        coverage.alias("coverage"),
        _count_distinct_elements(changed_slots.first).alias("changed_slots"),
    )
    leaked_items = item_matches.filter(
        (n_matched >= settings.min_tokens) | (coverage >= settings.min_coverage)
    )
    return leaked_items.groupBy("key").agg(
        sort_array(collect_list(leak)).alias("leaks")
    )


def _count_covered_tokens(spans_col: str) -> Column:
    """Count the distinct item token positions covered by the spans in ``spans_col``."""
    positions = transform(spans_col, lambda span: sequence(span.first, span.last))
    return _count_distinct_elements(flatten(positions))


def _count_distinct_elements(values: Column) -> Column:
    return size(array_distinct(values))
