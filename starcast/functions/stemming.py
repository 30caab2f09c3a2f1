"""A prefix-stripping variant of the Porter stemmer (1980), as a chain of regex replacements.

Words are reversed so that every suffix is at the start of the string and its stem condition is a
lookahead. Each step of the algorithm is then a single anchored replacement.

Differences from the published algorithm: one leading unit prefix is removed, ``-ise`` spellings
are treated like ``-ize``, ``sion`` and ``tion`` are removed entirely, and a suffix whose condition
fails falls back to a shorter one.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    length,
    regexp_replace,
    reverse,
    when,
)

from starcast.functions.text import lower_case

# Words shorter than this are not stemmed.
MIN_LENGTH = 3

# Maximum number of stems cached per task.
STEM_CACHE_SIZE = 250_000

# At most one of these prefixes is stripped from a word.
PREFIXES = "kilo micro milli intra ultra mega nano pico pseudo".split()

# Porter step 2: suffix replacements for stems with measure > 0.
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "iser": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "isation": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}

# Porter step 3: suffix replacements for stems with measure > 0.
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "alise": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}

# Porter step 4: suffixes removed from stems with measure > 1.
RESIDUAL_SUFFIXES = """
    al ance ence er ic able ible ant ement ment ent sion tion ou ism ate iti ous ive ize ise
""".split()

# Conditions on a reversed stem. A "y" is a vowel unless it starts the word or follows a, e, i,
# o or u. The measure of a stem is the number of its vowel-consonant pairs.
_VOWEL_Y = "y(?=[^aeiou])"
_VOWEL = f"(?:[aeiou]|{_VOWEL_Y})"
_HAS_VOWEL = f".*?{_VOWEL}"
_MEASURE_1 = f"(?>.*?(?:[^aeiou][aeiou]|[^aeiouy]{_VOWEL_Y}))"
_MEASURE_2 = _MEASURE_1 * 2
_SHORT_SYLLABLE = f"[^aeiouwxy]{_VOWEL}(?:[^aeiouy]|y[aeiou])"


def _ends(*suffixes: str) -> str:
    """Build a regex that matches any of the suffixes in a reversed word."""
    return "(?:" + "|".join(suffix[::-1] for suffix in suffixes) + ")"


def _build_suffix_rules(
    suffix_map: dict[str, str], condition: str
) -> list[tuple[str, str]]:
    """Convert a suffix map to regex rules, merging entries that append the same letters.

    Longer suffixes and rules with longer replacements are tried first, so ``isation`` takes
    precedence over ``ation`` and ``ational`` over ``tional``.
    """
    patterns_by_replacement = defaultdict(list)
    for suffix in sorted(suffix_map, key=len, reverse=True):
        common_len = len(commonprefix([suffix, suffix_map[suffix]]))
        removed = suffix[common_len:][::-1]
        retained = suffix[:common_len][::-1]
        patterns_by_replacement[suffix_map[suffix][common_len:]].append(
            f"{removed}(?={retained}{condition})"
        )
    return [
        ("|".join(patterns_by_replacement[replacement]), replacement)
        for replacement in sorted(patterns_by_replacement, key=len, reverse=True)
    ]


_PLURAL = f"{_ends('es')}(?={_ends('ss', 'i')}.)|s(?!s)"
_PARTICIPLE = f"(?!{_ends('eed')}.){_ends('ed', 'ing')}(?={_HAS_VOWEL})"
_NEEDS_E = f"(?={_ends('at', 'bl', 'iz')}.|(?!{_MEASURE_2}){_SHORT_SYLLABLE})"
_DOUBLE_CONSONANT = r"([^lsz])(?=\1)"

# (suffix pattern, replacement) pairs, in the order they are applied.
_SUFFIX_RULES = [
    (_PLURAL, ""),
    (_PARTICIPLE + _NEEDS_E, "e"),
    (f"{_PARTICIPLE}(?:{_DOUBLE_CONSONANT})?|d(?=ee{_MEASURE_1})", ""),
    (f"y(?={_HAS_VOWEL})", "i"),
    *_build_suffix_rules(DOUBLE_SUFFIXES, _MEASURE_1),
    *_build_suffix_rules(DERIVATIONAL_SUFFIXES, _MEASURE_1),
    *_build_suffix_rules(dict.fromkeys(RESIDUAL_SUFFIXES, ""), _MEASURE_2),
    (f"e(?={_MEASURE_2}|(?!{_SHORT_SYLLABLE}){_MEASURE_1})", ""),
    (f"l(?=l)(?={_MEASURE_2})", ""),
]

# These patterns behave identically in the Java and Python regex engines.
_PREFIX = f"^(?:{'|'.join(PREFIXES)})"
_REPLACEMENTS = [
    (f"(?s)^(?:{pattern})", replacement[::-1]) for pattern, replacement in _SUFFIX_RULES
]


def stem(text: Column) -> Column:
    """Lowercase a string and stem it as a single word, without tokenizing. The stem may be empty."""
    word = lower_case(text)
    reversed_word = reverse(regexp_replace(word, _PREFIX, ""))
    for pattern, replacement in _REPLACEMENTS:
        reversed_word = regexp_replace(reversed_word, pattern, replacement)
    return when(length(word) < MIN_LENGTH, word).otherwise(reverse(reversed_word))


def stem_words(words: Column) -> Column:
    """Stem an array of lowercase words, preserving order and dropping empty stems.

    Words repeat heavily in a corpus, and a column expression cannot cache results across rows.
    This uses an Arrow UDF that applies the rules only to uncached words, which is several times
    faster than running ``stem`` on every occurrence.
    """

    @arrow_udf("array<string>")
    def stem_distinct(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = [
            (re.compile(pattern), replacement) for pattern, replacement in _REPLACEMENTS
        ]

        @lru_cache(STEM_CACHE_SIZE)
        def stem_word(word: str) -> str:
            reversed_word = re.sub(_PREFIX, "", word)[::-1]
            for pattern, replacement in rules:
                reversed_word = pattern.sub(replacement, reversed_word, 1)
            return word if len(word) < MIN_LENGTH else reversed_word[::-1]

        for batch in batches:
            encoded = batch.values.dictionary_encode()
            stems = pa.array(
                map(stem_word, encoded.dictionary.to_pylist()), batch.type.value_type
            )
            yield pa.ListArray.from_arrays(batch.offsets, stems.take(encoded.indices))

    return array_remove(stem_distinct(words), "")
