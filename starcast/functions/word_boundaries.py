"""Tokenization using the default word boundaries of Unicode Standard Annex #29 (UAX #29).

Unlike the plain tokenizer, this keeps ``1,000.50`` and letters with combining marks intact, and
splits Chinese and hiragana text into single characters. Runs of Thai, Lao, Khmer and Burmese are
not split, because segmenting them requires a language-specific dictionary.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.text import tokenize

# UAX #29 word-break classes, as Java regex character classes.
_SINGLE_CHAR_SCRIPTS = r"\p{IsIdeographic}\p{IsHiragana}"
_UNSPACED_SCRIPTS = r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_KATAKANA = r"\p{IsKatakana}\u3031-\u3035\u309b\u309c\u30a0\u30fc\uff70"
_LETTER = rf"[a-z[[\p{{L}}\p{{Nl}}]&&[^{_SINGLE_CHAR_SCRIPTS}{_UNSPACED_SCRIPTS}{_KATAKANA}]]]"
_HEBREW_LETTER = r"[\p{IsHebrew}&&\p{L}]"
_DIGIT = r"[\p{Nd}\u066b]"
_MID_NUM_LETTER = r".'\u2018\u2019\u2024\ufe52\uff07\uff0e"
_MID_LETTER = rf"[{_MID_NUM_LETTER}:\u00b7\u0387\u055f\u05f4\u2027\ufe13\ufe55\uff1a]"
_MID_NUM = rf"[{_MID_NUM_LETTER},;\u037e\u0589\u060c\u060d\u066c\u07f8\u2044\ufe50\ufe54\uff0c\uff1b]"
_CONNECTOR = r"[\p{Pc}\u202f]"
_MARKS = r"[[\p{M}\p{Cf}\uff9e\uff9f\x{1f3fb}-\x{1f3ff}]&&[^\u200b]]*+"
_TRAILING_QUOTE = rf"'{_MARKS}(?!{_LETTER})"

# Letters, plus mid-word punctuation such as an apostrophe if another letter follows. Hebrew
# letters can also be joined by a double quote, and keep a word-final single quote.
_LETTERS = (
    rf"(?:{_HEBREW_LETTER}{_MARKS}(?:\"{_MARKS}(?={_HEBREW_LETTER})|(?!{_TRAILING_QUOTE}))"
    rf"|[{_LETTER}&&[^{_HEBREW_LETTER}]]++{_MARKS})(?:{_MID_LETTER}{_MARKS}(?={_LETTER}))?+"
)
_DIGITS = rf"{_DIGIT}++{_MARKS}(?:{_MID_NUM}{_MARKS}(?={_DIGIT}))?+"
_HEBREW_QUOTE_ENDING = rf"{_HEBREW_LETTER}{_MARKS}{_TRAILING_QUOTE}"
_KANA = rf"(?:[{_KATAKANA}]{_MARKS})++"
_CONNECTORS = rf"(?:{_CONNECTOR}{_MARKS})++"

# Adjacent letters and digits form one token; katakana joins them only through a connector.
_KANA_RUN = rf"{_KANA}(?={_CONNECTOR})"
_BODY = rf"(?:{_LETTERS}|{_DIGITS}|{_CONNECTORS}(?:{_KANA_RUN}|(?![{_KATAKANA}])))"
_ENDING = rf"(?:{_HEBREW_QUOTE_ENDING}|{_CONNECTORS}{_KANA})"

WORD_BOUNDARY_PATTERN = (
    rf"(?:{_KANA_RUN})?+(?:{_BODY}++{_ENDING}?+|{_ENDING})|{_KANA}"
    rf"|[{_SINGLE_CHAR_SCRIPTS}]{_MARKS}"
    rf"|(?:[[{_UNSPACED_SCRIPTS}]&&\p{{L}}]{_MARKS})++"
)


def boundary_tokens(text: Column, stop_words: Sequence[str] = ()) -> Column:
    """Return the lowercase segments of a text that contain a letter or digit, in order."""
    segments = tokenize(text, stop_words, WORD_BOUNDARY_PATTERN)
    return F.filter(segments, lambda segment: segment.rlike(r"[\p{L}\p{Nd}]"))
