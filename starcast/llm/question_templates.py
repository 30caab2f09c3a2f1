"""Convert texts to templates by replacing numbers, names and units with typed slots."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.tokens import DIGIT, HASH_MULTIPLIER, SYMBOL, Tokens

LITERAL, NUMBER, NAME, UNIT = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)

# Units of currency, percentage, length, mass, volume, time, speed and temperature.
UNITS = """dollar dollars cent cents euro euros pound pounds yen percent
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeter
    centimeters inch inches foot feet ft yard yards mile miles
    mg kg gram grams kilogram kilograms ounce ounces oz lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph degree degrees celsius fahrenheit""".split()

# Words that are often capitalized at the start of a sentence but are not proper nouns.
SENTENCE_STARTERS = """the an this that these those each every all some there it he she they we you his her
    their if when what which who why how where then after before in on at for of to with and but
    is are was were do does did find calculate compute solve given suppose let""".split()

# Separators allowed within a single value: Mary Ann, twenty-five, 3/4, 12:30, degrees Celsius.
JOINER_CHARS = " -/:"

_KNOWN_WORD_KINDS = {
    word: kind
    for kind, words in {
        NUMBER: NUMBER_WORDS,
        UNIT: UNITS,
        LITERAL: SENTENCE_STARTERS,
    }.items()
    for word in words
}
_KNOWN_WORD_HASHES = Tokens(pa.array(_KNOWN_WORD_KINDS.keys()), SYMBOL).hashes()


def classify_tokens(tokens: Tokens, hashes: np.ndarray) -> np.ndarray:
    """Return each token's kind, ignoring context so a passage is classified the same anywhere."""
    shape_masks = (
        tokens.classes == DIGIT,
        tokens.classes == SYMBOL,
        tokens.is_capitalized,
    )
    kinds = np.select(shape_masks, np.uint8([NUMBER, UNIT, NAME]), np.uint8(LITERAL))
    vocab_indices = (
        pc.index_in(hashes, pa.array(_KNOWN_WORD_HASHES)).fill_null(-1).to_numpy()
    )
    kinds[vocab_indices >= 0] = np.array([*_KNOWN_WORD_KINDS.values()])[
        vocab_indices[vocab_indices >= 0]
    ]
    return kinds


@dataclass(frozen=True)
class SegmentedTexts:
    """A batch of texts as a flat segment sequence; segment ``i`` starts at token ``bounds[i]``."""

    tokens: Tokens
    is_templated: bool
    bounds: np.ndarray
    codes: np.ndarray
    is_slot: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each segment belongs to."""
        return self.tokens.owners.take(self.bounds[:-1])

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first segment, followed by the total number of segments."""
        return np.searchsorted(self.bounds, self.tokens.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting segment index and hash of each sliding window.

        Templated windows must contain a slot; otherwise they would duplicate a verbatim window.
        """
        n_windows = max(len(self.codes) - width + 1, 0)
        is_valid = self.owners[:n_windows] == self.owners[width - 1 :]
        if self.is_templated:
            cumulative_slots = np.r_[0, np.cumsum(self.is_slot)]
            is_valid &= cumulative_slots[width:] > cumulative_slots[:n_windows]
        hashes = np.zeros(n_windows, np.uint64)
        for offset in range(width):
            hashes += self.codes[offset : offset + n_windows]
            hashes *= HASH_MULTIPLIER
        return np.flatnonzero(is_valid), hashes[is_valid].view(np.int64)

    def contents(self, starts: np.ndarray, width: int) -> pa.Array:
        """Return each window's segments: ``value``, ``is_slot``, ``first`` and ``last`` token index."""
        segment_indices = (starts[:, None] + np.arange(width)).ravel()
        first_tokens = self.bounds[segment_indices]
        last_tokens = self.bounds[segment_indices + 1] - 1
        text_offsets = self.tokens.offsets[self.owners[segment_indices]]
        values = pa.array(self.tokens.strings(first_tokens, last_tokens), pa.string())
        fields = [
            values,
            self.is_slot[segment_indices],
            first_tokens - text_offsets,
            last_tokens - text_offsets,
        ]
        segments = pa.StructArray.from_arrays(
            fields, ["value", "is_slot", "first", "last"]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(segment_indices) + 1, width, np.int32), segments
        )


def segment_texts(texts: pa.Array) -> tuple[SegmentedTexts, SegmentedTexts]:
    """Return the verbatim (case-insensitive, one segment per token) and templated segmentations.

    Templates merge joined tokens of the same kind into one slot, so values can vary in length.
    """
    tokens = Tokens(texts, SYMBOL, split_unspaced=True)
    hashes = tokens.hashes()
    kinds = classify_tokens(tokens, hashes)
    is_slot = kinds != LITERAL
    verbatim = SegmentedTexts(tokens, False, np.arange(len(kinds) + 1), hashes, is_slot)

    merge_candidates = np.flatnonzero(is_slot[:-1] & (kinds[:-1] == kinds[1:]))
    bounds = np.delete(
        verbatim.bounds,
        merge_candidates[tokens.is_joined(merge_candidates, JOINER_CHARS)] + 1,
    )
    codes = np.where(is_slot, kinds, hashes).take(bounds[:-1])
    return verbatim, SegmentedTexts(
        tokens, True, bounds, codes, is_slot.take(bounds[:-1])
    )
