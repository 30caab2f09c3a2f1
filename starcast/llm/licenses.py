"""Detect license names and notices, including reworded or truncated ones.

Each text is streamed through a suffix automaton built from all templates, which gives the longest
template match ending at each word. Long matches that appear in the same order in the text and the
template are then chained, and each chain is scored by the fraction of its template that it covers.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starcast.llm.batches import limit_arrow_batch_size, map_text_blocks
from starcast.llm.frames import add_struct_fields
from starcast.llm.license_templates import TEMPLATES, LicenseTemplate
from starcast.llm.suffix_automaton import SuffixAutomaton

# The automaton is shipped to every task and takes about 1 KB per template word.
MAX_TEMPLATE_WORDS = 200_000

_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_SCAN_SCHEMA = (
    "n_words long, spans array<struct<"
    "start: long, end: long, label: string, kind: string, coverage: double>>"
)


class TemplateMatch(NamedTuple):
    """The word span ``[start, end)`` of a text; ``covered`` words match a template in order."""

    start: int
    end: int
    template_end: int
    covered: int


@dataclass(frozen=True)
class ChainingSettings:
    """Thresholds for chaining partial matches into a template match.

    Matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` words.
    A chain must cover at least a ``min_coverage`` fraction of its template and ``min_words`` words.
    Shorter templates must match in full, since every word matters (a version number, for example).
    """

    min_match: int = 4
    max_gap: int = 20
    min_coverage: float = 0.5
    min_words: int = 10


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    chaining: ChainingSettings = ChainingSettings(),
) -> DataFrame:
    """Add ``n_words`` and ``spans``, the license template matches found in each text.

    Each span has ``start``, ``end``, ``label``, ``kind`` and ``coverage``. Words are runs of ASCII
    letters, digits and non-ASCII characters; only A-Z are lowercased. Spans are sorted and use
    zero-based, end-exclusive word offsets. Every full occurrence of a template produces a span, as
    does every chain that meets the thresholds. If two chains of a template overlap, the one with
    higher coverage is kept, or the earlier one on a tie.

    Each row is scanned independently on its full text, without a shuffle. A null or empty text has
    no words and no spans. Duplicate rows and null ids are kept. Existing columns are preserved
    unless an output column has the same name. Empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scanner = _LicenseScanner(templates, chaining)
    return add_struct_fields(
        docs, map_text_blocks(col("text"), scanner.scan, _SCAN_SCHEMA)
    )


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], chaining: ChainingSettings
    ):
        self.templates = list(templates)
        self.chaining = chaining
        words, offsets = _words(
            pa.array([template.text for template in templates], pa.string())
        )
        self.lengths = np.diff(offsets).tolist()
        if sum(self.lengths) > MAX_TEMPLATE_WORDS:
            raise ValueError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")
        if min([chaining.min_match, *self.lengths]) < 2:
            raise ValueError("templates and matches need at least two words")
        self.vocabulary = words.unique()
        word_ids = self._number(words)
        self.pairs = np.unique(self._pairs(word_ids))
        self.automaton = SuffixAutomaton(
            [word_ids[start:end].tolist() for start, end in pairwise(offsets)]
        )

    def scan(self, texts: pa.Array) -> tuple:
        words, offsets = _words(texts)
        matches = defaultdict(list)
        for row_id, segment_start, segment in self._stretches(
            self._number(words), offsets
        ):
            for template_id, match in self._matches(segment, segment_start):
                matches[row_id, template_id].append(match)
        spans = [[] for _ in range(len(texts))]
        for (row_id, template_id), template_matches in matches.items():
            label, kind, _ = self.templates[template_id]
            length = self.lengths[template_id]
            min_covered = max(
                self.chaining.min_coverage * length,
                min(self.chaining.min_words, length),
            )
            spans[row_id] += (
                (chain.start, chain.end, label, kind, chain.covered / length)
                for chain in chain_matches(
                    template_matches, length, self.chaining.max_gap
                )
                if chain.covered >= min_covered
            )
        return np.diff(offsets), list(map(sorted, spans))

    def _number(self, words: pa.Array) -> np.ndarray:
        """Encode words as vocabulary ids; all out-of-vocabulary words share one id."""
        word_ids = pc.index_in(words, self.vocabulary).fill_null(len(self.vocabulary))
        return word_ids.to_numpy().astype(np.int64)

    def _pairs(self, word_ids: np.ndarray) -> np.ndarray:
        return word_ids[:-1] * (len(self.vocabulary) + 1) + word_ids[1:]

    def _stretches(self, word_ids: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield the row index, start offset and word ids of each segment the automaton must scan.

        A match cannot span a bigram that occurs in no template, so the input is split at those
        bigrams and single-word segments are skipped.
        """
        is_known_bigram = np.zeros(len(word_ids) + 1, bool)
        is_known_bigram[1:-1] = np.isin(self._pairs(word_ids), self.pairs)
        is_known_bigram[offsets] = False
        first_idx, last_idx = np.flatnonzero(np.diff(is_known_bigram)).reshape(-1, 2).T
        row_ids = np.searchsorted(offsets, first_idx, "right") - 1
        bounds = np.column_stack(
            [row_ids, first_idx - offsets[row_ids], first_idx, last_idx + 1]
        ).tolist()
        return (
            (row_id, offset, word_ids[start:end].tolist())
            for row_id, offset, start, end in bounds
        )

    def _matches(
        self, segment: list[int], segment_start: int
    ) -> Iterator[tuple[int, TemplateMatch]]:
        """Yield full template matches and right-maximal partial matches of ``min_match``+ words."""
        statistics = [*self.automaton.matching_statistics(segment), (0, 0)]
        for end, ((state, length), (_, next_length)) in enumerate(
            pairwise(statistics), segment_start + 1
        ):
            for template_id in self.automaton.completes[state]:
                if (full_length := self.lengths[template_id]) <= length:
                    yield template_id, TemplateMatch(
                        end - full_length, end, full_length, full_length
                    )
            if length >= self.chaining.min_match and next_length <= length:
                for template_id, template_end in self.automaton.ends[state]:
                    if length < self.lengths[template_id]:
                        yield template_id, TemplateMatch(
                            end - length, end, template_end, length
                        )


def chain_matches(
    matches: Sequence[TemplateMatch], template_length: int, max_gap: int
) -> list[TemplateMatch]:
    """Merge one template's matches, given in order of ``end``, into the highest-coverage chains."""
    active_chains: list[TemplateMatch] = []
    best_by_start: dict[int, TemplateMatch] = {}
    for match in matches:
        active_chains = [
            chain for chain in active_chains if match.start - chain.end <= max_gap
        ]
        best = match
        for chain in active_chains:
            advance = match.template_end - chain.template_end
            gain = min(match.covered, match.end - chain.end, advance)
            if (
                gain > 0
                and advance - gain <= max_gap
                and chain.covered + gain > best.covered
            ):
                best = TemplateMatch(
                    chain.start, match.end, match.template_end, chain.covered + gain
                )
        active_chains.append(best)
        if (
            best.start not in best_by_start
            or best.covered > best_by_start[best.start].covered
        ):
            best_by_start[best.start] = best

    chains: list[TemplateMatch] = []
    for chain in sorted(best_by_start.values()):
        if not chains or chain.start >= chains[-1].end:
            chains.append(chain)
        elif chain.covered > chains[-1].covered:
            chains[-1] = chain
        elif chain.covered == template_length:
            chains.append(chain)
    return chains


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat word array and ``len(texts) + 1`` offsets delimiting each text."""
    normalized = [
        text.translate(_CASE_FOLD_TABLE).strip() or None
        for text in texts.cast("binary").to_pylist()
    ]
    word_lists = pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )
    return word_lists.flatten(), word_lists.offsets.to_numpy()
