"""Tokenization and n-gram helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
)

# Letters, digits and underscores, joined by internal apostrophes and periods. The possessive
# quantifier keeps the regex engine from recursing on very long tokens.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+(?:['’.][\p{L}\p{N}_]+)*+"
MAX_TOKEN_LENGTH = 255

# Standard English stop words from search engines; the default when a source provides none.
ENGLISH_STOP_WORDS = """
    a an and are as at be but by for if in into is it no not of on or such
    that the their then there these they this to was will with
""".split()


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules, independent of the system locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def matches(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Extract all pattern matches from the lowercased text. Null text yields an empty array."""
    return regexp_extract_all(lower_case(coalesce(text, lit(""))), lit(pattern), 0)


def tokenize(
    text: Column, stop_words: Sequence[str] = (), pattern: str = TOKEN_PATTERN
) -> Column:
    """Split text into lowercase tokens in order, dropping stop words and overlong tokens."""

    def is_valid_token(token: Column) -> Column:
        return (length(token) <= MAX_TOKEN_LENGTH) & ~token.isin(list(stop_words))

    return F.filter(matches(text, pattern), is_valid_token)


def gram_size(term: Column) -> Column:
    """Return the number of words in an n-gram."""
    return octet_length(term) - octet_length(replace(term, lit(" "))) + 1
