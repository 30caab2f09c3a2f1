"""Test word-boundary tokenization against a rule-by-rule implementation of Unicode UAX #29."""

from functools import cache
from random import Random

import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col

from starcast.functions.word_boundaries import boundary_tokens
from starcast.plans import shared_sql
from tests.support.compare import to_tuples

WORD_BREAK_CLASSES = (
    """ALetter Hebrew_Letter Numeric Katakana ExtendNumLet MidLetter MidNum MidNumLet
    Single_Quote Double_Quote Extend Format ZWJ""".split()
)
LETTER_CLASSES = {"ALetter", "Hebrew_Letter"}
MID_LETTER_CLASSES = {"MidLetter", "MidNumLet", "Single_Quote"}
MID_NUMBER_CLASSES = {"MidNum", "MidNumLet", "Single_Quote"}

PREDICTIONS_FROM_SPACED_WORDS = f"""
WITH {shared_sql.LINE_TEXTS_CTE},
{shared_sql.STEMMED_NGRAMS_CTES.replace(shared_sql.TOKENS_EXPR, "regexp_extract_all(text, '[^ ]+')")},
{shared_sql.build_subset_cte("training", shared_sql.IS_RATED_TRAIN, "category")},
{shared_sql.build_subset_cte("tested", shared_sql.IS_RATED_TEST, "category")}, {shared_sql.build_fitted_bayes_ctes()}
SELECT doc_id, predicted FROM predictions"""


@cache
def break_class(character: str) -> str:
    if regex.match(r"(?=\p{L})[\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]", character):
        return "Unspaced"
    return next(
        (
            name
            for name in WORD_BREAK_CLASSES
            if regex.match(rf"\p{{WB={name}}}", character)
        ),
        "Other",
    )


def joins_across_punctuation(before: str, middle: str, after: str) -> bool:
    return (
        ({before, after} <= LETTER_CLASSES and middle in MID_LETTER_CLASSES)
        or (before == after == "Numeric" and middle in MID_NUMBER_CLASSES)
        or (before == after == "Hebrew_Letter" and middle == "Double_Quote")
    )


def reference_segment_words(text: str) -> list[str]:
    clusters = []
    for character in text:
        if clusters and break_class(character) in ("Extend", "Format", "ZWJ"):
            clusters[-1] += character
        else:
            clusters.append(character)
    classes = [
        "Other",
        "Other",
        *(break_class(cluster[0]) for cluster in clusters),
        "Other",
    ]
    segments = []
    for i, cluster in enumerate(clusters):
        far_left, left, right, far_right = classes[i : i + 4]
        pair = {left, right}
        if (
            pair <= {*LETTER_CLASSES, "Numeric", "ExtendNumLet"}
            or pair <= {"Katakana", "ExtendNumLet"}
            or pair == {"Unspaced"}
            or (left, right) == ("Hebrew_Letter", "Single_Quote")
            or joins_across_punctuation(far_left, left, right)
            or joins_across_punctuation(left, right, far_right)
        ):
            segments[-1] += cluster
        else:
            segments.append(cluster)
    return [segment for segment in segments if regex.search(r"[\p{L}\p{Nd}]", segment)]


def test_boundary_tokens_match_reference_on_random_strings(spark):
    rng = Random(2)
    alphabet = "ab1٣_.,:;'’\" -é\u0301\u00ad\u200dאカー美々しกี½ⅷ🙂"
    texts = ["".join(rng.choices(alphabet, k=8)) for _ in range(5000)]
    df = spark.createDataFrame(pa.table({"text": texts}))
    for text, tokens in to_tuples(df.select("text", boundary_tokens(col("text")))):
        assert tokens == reference_segment_words(text), ascii(text)
