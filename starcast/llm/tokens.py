"""Vectorized tokenization and token hashing that avoids allocating a string per token."""

import unicodedata

import numpy as np
import pyarrow as pa

SPACE, PUNCTUATION, SYMBOL, DIGIT, LETTER, CAPITAL = range(6)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE = 0xC2B2AE3D27D4EB4F

# Unicode name prefixes of letters in scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    *(
        "CJK",
        "IDEOGRAPHIC",
        "HIRAGANA",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "BOPOMOFO",
        "YI ",
    ),
    *("THAI", "LAO", "KHMER", "MYANMAR", "TAI ", "NEW TAI", "JAVANESE", "BALINESE"),
)


def character_class(character: str) -> int:
    """Classify a character. Combining marks are letters; currency and percent signs are symbols."""
    category = unicodedata.category(character)
    if category[0] in "LM":
        return CAPITAL if category in ("Lu", "Lt") else LETTER
    if category[0] == "N":
        return DIGIT
    if category == "Sc" or character == "%":
        return SYMBOL
    return SPACE if character.isspace() else PUNCTUATION


def is_unspaced(character: str) -> bool:
    return character.isalpha() and unicodedata.name(character, "").startswith(
        _UNSPACED_SCRIPTS
    )


class Tokens:
    """The tokens of a batch of texts: runs of one character class, ``min_class`` or higher.

    A comma or period between digits is part of the number. Token ``i`` belongs to text
    ``owners[i]``, and the tokens of text ``t`` span ``offsets[t]`` to ``offsets[t + 1]``.
    ``classes`` holds the class of each token's first character. With ``split_unspaced``, each
    letter of a script without spaces, such as Chinese, forms one token with its combining marks.
    """

    def __init__(self, texts: pa.Array, min_class: int, split_unspaced: bool = False):
        strings = texts.fill_null("").to_pylist()
        self._text = f" {' '.join(strings)} "
        codepoints = np.frombuffer(self._text.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        alphabet = np.flatnonzero(np.bincount(codepoints))
        class_table = np.zeros(alphabet[-1] + 1, np.uint8)
        casefold_table = np.zeros(alphabet[-1] + 1, np.uint64)
        class_table[alphabet] = [
            character_class(chr(codepoint)) for codepoint in alphabet
        ]
        casefold_table[alphabet] = [
            ord(chr(codepoint).casefold()[0]) + 1 for codepoint in alphabet
        ]

        classes = class_table.take(codepoints)
        between_digits = (
            np.flatnonzero((classes[:-2] == DIGIT) & (classes[2:] == DIGIT)) + 1
        )
        classes[between_digits[np.isin(codepoints[between_digits], list(b",."))]] = (
            DIGIT
        )
        is_run_end = np.diff(np.minimum(classes, LETTER)).astype(bool)
        if split_unspaced:
            is_run_end[_find_unspaced_boundaries(codepoints, alphabet) - 1] = True
        boundaries = np.flatnonzero(is_run_end) + 1
        token_runs = np.flatnonzero(classes.take(boundaries[:-1]) >= min_class)
        self._points = codepoints
        self._starts = boundaries.take(token_runs)
        self._ends = boundaries.take(token_runs + 1)

        self.classes = classes.take(self._starts)
        self.is_capitalized = (self.classes == CAPITAL) & (
            classes.take(self._starts + 1) == LETTER
        )
        self.is_capitalized &= ~is_run_end.take(self._starts)
        text_starts = np.cumsum([0, *(len(string) + 1 for string in strings)])
        self.offsets = np.searchsorted(self._starts, text_starts)
        self.owners = np.repeat(np.arange(len(strings)), np.diff(self.offsets))

        # Polynomial hash prefix sums; scaling by start offset makes hashes position-independent.
        powers = np.full(len(codepoints), _HASH_BASE, np.uint64)
        np.cumprod(powers, out=powers)
        self._scales = powers.take(self._starts)
        self._sums = casefold_table.take(codepoints)
        self._sums *= powers[::-1]
        np.cumsum(self._sums, out=self._sums)
        self._scales *= np.uint64(pow(_HASH_BASE, -len(codepoints), 2**64))

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        """Return a case-insensitive hash of each token, or its first ``max_length`` characters."""
        ends = (
            np.minimum(self._ends, self._starts + max_length)
            if max_length
            else self._ends
        )
        raw_hashes = (
            self._sums.take(ends - 1) - self._sums.take(self._starts - 1)
        ) * self._scales
        return (raw_hashes ^ (raw_hashes >> np.uint64(29))) * HASH_MULTIPLIER

    def is_joined(self, indices: np.ndarray, joiners: str) -> np.ndarray:
        """Check whether exactly one of ``joiners`` separates each token from its text's next."""
        ends = self._ends[indices]
        in_same_text = self.owners[indices] == self.owners[indices + 1]
        has_one_separator = in_same_text & (self._starts[indices + 1] == ends + 1)
        return has_one_separator & np.isin(self._points[ends], [*map(ord, joiners)])

    def strings(
        self, indices: np.ndarray, last_indices: np.ndarray | None = None
    ) -> list[str]:
        """Return each token's case-folded text, extended through ``last_indices`` if given."""
        ends = self._ends[indices if last_indices is None else last_indices]
        bounds = zip(self._starts[indices].tolist(), ends.tolist())
        return [self._text[start:end].casefold() for start, end in bounds]


def _find_unspaced_boundaries(
    codepoints: np.ndarray, alphabet: np.ndarray
) -> np.ndarray:
    """Return the start and end offsets of unspaced-script letters, including combining marks."""
    letters = [codepoint for codepoint in alphabet if is_unspaced(chr(codepoint))]
    if not letters:
        return np.empty(0, np.intp)
    marks = [
        codepoint
        for codepoint in alphabet
        if unicodedata.category(chr(codepoint))[0] == "M"
    ]
    base_offsets = np.flatnonzero(~np.isin(codepoints, marks))
    letter_indices = np.flatnonzero(np.isin(codepoints.take(base_offsets), letters))
    return base_offsets.take(np.r_[letter_indices, letter_indices + 1])
