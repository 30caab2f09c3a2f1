"""Patterns of direct identifiers, and locating matches with SQL functions alone."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)


@dataclass(frozen=True)
class Detector:
    """One kind of protected entity.

    The leftmost non-overlapping matches of the Java ``pattern`` count if they pass ``is_valid``.
    Matches with the same ``canonical`` form are one entity. Every match contains ``clue``, so
    texts without it are not searched. ``domain`` gives the part that related entities share.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower
    clue: str = ""
    domain: Callable[[Column], Column] | None = None

    def may_match(self, text: Column) -> Column:
        return text.contains(self.clue) & text.rlike(self.pattern)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("double") <= 255)


def _is_valid_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(place % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_valid_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# Look-behinds and possessive quantifiers change no match here. They keep the search linear and
# the stack flat on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        domain=lambda address: substring_index(address, "@", -1),
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ip),
    Detector("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _is_valid_card, _extract_digits),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_valid_phone,
        _extract_digits,
        clue="+",
    ),
)


def find_pattern_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """A row per match in ``texts(digest, text)``: ``kind``, ``value``, ``start`` and ``end``.

    Offsets count code points from 0, the end exclusive. They are running sums over the matches
    and the gaps between them, which takes one pass per pattern however many matches there are.
    """

    def pieces(kind: str, pattern: str) -> Column:
        return zip_with(
            regexp_extract_all("text", lit(pattern), 0),
            split("text", pattern),
            lambda value, gap: struct(
                lit(kind).alias("kind"), value.alias("value"), length(gap).alias("gap")
            ),
        )

    found = posexplode(concat(*(pieces(*named) for named in patterns.items())))
    matches = (
        texts.select("digest", found)
        .select("digest", "pos", "col.*")
        .dropna(subset="value")
    )
    so_far = Window.partitionBy("digest", "kind").orderBy("pos")
    end = F.sum(col("gap") + length("value")).over(so_far).cast("int")
    located = matches.select("digest", "kind", "value", end.alias("end"))
    return located.withColumn("start", col("end") - length("value"))
