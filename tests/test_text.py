"""Tests for tokenization, stemming and n-gram extraction."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col

from starcast.functions import stemming
from starcast.functions.stemming import stem, stem_words
from starcast.functions.text import ENGLISH_STOP_WORDS, tokenize
from starcast.functions.word_boundaries import boundary_tokens
from starcast.operators.ngrams import explode_ngrams, build_postings
from starcast.plans import text, text_sql
from tests.support.compare import assert_rows_equal, run_sql, to_tuples
from tests.support.tables import read_rows, write_rows

EXPECTED_TOKENS = {
    "Don't pay $12.50, first-rate.Really": [
        "don't",
        "pay",
        "12.50",
        "first",
        "rate.really",
    ],
    "it’s it's 'quoted' end.": ["it’s", "it's", "quoted", "end"],
    "Cafés CAFÉ": ["cafe", "s", "café"],
    "ΟΔΟΣ İI": ["οδος", "i", "i"],
    f"{'x' * 256} {'𝐱' * 255}": ["𝐱" * 255],
    "a.b" * 50_000: [],
    "🙂 --": [],
    None: [],
}

EXPECTED_BOUNDARY_TOKENS = {
    "It cost 1,000.50, don't ask.": ["it", "cost", "1,000.50", "don't", "ask"],
    "Cafés first-rate": ["cafés", "first", "rate"],
    "a.b a,b 3:1 a:b 2.x must_try ___": [
        "a.b",
        "a",
        "b",
        "3",
        "1",
        "a:b",
        "2",
        "x",
        "must_try",
    ],
    "美味しいラーメン店": ["美", "味", "し", "い", "ラーメン", "店"],
    "हिन्दी 한국어 อร่อยมาก": ["हिन्दी", "한국어", "อร่อยมาก"],
    "🙂": [],
    None: [],
}

# Derived by applying the stemming rules by hand.
EXPECTED_STEMS = (
    dict(pair.split(":") for pair in """
    is:is caresses:caress ponies:poni was:wa feed:feed agreed:agre hopping:hop falling:fall
    filing:file happy:happi sky:sky relational:relat hopefulness:hope organisation:organ
    adoption:adop agreement:agreem service:servic place:place microwave:wave million:on mega:
    kilos: seeing:se controlling:control troubled:troubl sized:size ies:ie yaled:yal
    sensibiliti:sensibl triplicate:triplic formative:form electriciti:electr vileli:vile
    """.split())
    | {
        "Amazing rooms": "amazing room",
        "We love\nthe place": "we love\nthe plac",
        "": "",
        None: None,
    }
)


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    "function, cases",
    [
        (tokenize, EXPECTED_TOKENS),
        (boundary_tokens, EXPECTED_BOUNDARY_TOKENS),
        (stem, EXPECTED_STEMS),
    ],
)
def test_text_functions_return_expected_output(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_stop_word_filter_matches_whole_tokens_and_keeps_duplicates(spark):
    actual = apply_column_function(
        spark, lambda value: tokenize(value, ENGLISH_STOP_WORDS), ["It's NOT it: so so"]
    )
    assert actual == [["it's", "so", "so"]]


def test_word_boundary_job_keeps_every_review(spark, awkward):
    texts = {row["review_id"]: row["text"] for row in read_rows(awkward, "reviews")}
    rows = text.tokenize_word_boundaries(spark, awkward).collect()
    assert sorted(row.review_id for row in rows) == sorted(texts)
    assert all(row.n_tokens == len(row.tokens.split()) for row in rows)
    assert "café café über 美 味 し い 1,000" in {row.tokens for row in rows}


def test_both_stemmers_match_reference_sql_on_every_rule(spark, tmp_path):
    rng = Random(1)
    roots = ["".join(rng.choices("aeyybllstwzé", k=n % 6)) for n in range(90)]
    roots += ["mega", "nanob"]
    suffixes = [
        *stemming.DOUBLE_SUFFIXES,
        *stemming.DERIVATIONAL_SUFFIXES,
        *stemming.RESIDUAL_SUFFIXES,
    ]
    endings = ["", "s", "sses", "ies", "ed", "eed", "ing", "y", "e", "ly"]
    words = sorted(
        {"".join(parts) for parts in product(roots, ["", *suffixes], endings)} - {""}
    )
    write_rows(tmp_path, "reviews", [{"review_id": 1, "text": " ".join(words)}])
    expected = dict(to_tuples(run_sql(text_sql.STEM_VOCABULARY, tmp_path)))

    assert dict(to_tuples(text.stem_vocabulary(spark, str(tmp_path)))) == expected
    documents = [[], ["mega"], *(words[start::50] for start in range(50))]
    assert apply_column_function(spark, stem_words, documents, "array<string>") == [
        [expected[word] for word in document if expected[word]]
        for document in documents
    ]


@pytest.mark.parametrize("max_ngram", [1, 2, 4])
def test_ngrams_and_postings_match_brute_force(spark, max_ngram):
    rng = Random(max_ngram)
    token_lists = [[], *(["a"] * n + ["b"] for n in (0, 1, 2, 7, 8, 9, 64, 65, 40_000))]
    token_lists += [rng.choices("abcde", k=n) for n in (3, 30, 3000)]
    documents_df = spark.createDataFrame(
        list(enumerate(token_lists)), "doc_id int, words array<string>"
    )
    occurrences = [
        (doc_id, size, start + 1, " ".join(words[start : start + size]))
        for doc_id, words in enumerate(token_lists)
        for size in range(1, max_ngram + 1)
        for start in range(len(words) - size + 1)
    ]
    counts = Counter((doc_id, term) for doc_id, _, _, term in occurrences)
    assert_rows_equal(explode_ngrams(documents_df, max_ngram), occurrences)
    assert_rows_equal(
        build_postings(documents_df, max_ngram),
        [(*key, tf) for key, tf in counts.items()],
    )


def test_approx_vocabulary_size_is_within_tolerance(spark, sample):
    sql = f"""
        SELECT category, gram_size, count(*), count(DISTINCT ngram)
        FROM ({text_sql.WORD_NGRAMS}) JOIN reviews USING (review_id) GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in to_tuples(run_sql(sql, sample))}
    estimated = {
        row[:3]: row[3] for row in to_tuples(text.approx_vocabulary_size(spark, sample))
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=2)


@pytest.mark.parametrize("source", ["awkward", "sample"])
def test_approx_frequent_ngrams_are_within_error_bounds(spark, tables, source):
    source_dir = tables[source]
    sql = f"""
        SELECT ngram, count(*), sum(count(*)) OVER (PARTITION BY gram_size)::BIGINT
        FROM ({text_sql.WORD_NGRAMS}) GROUP BY ngram, gram_size"""
    exact = {
        ngram: (count, total)
        for ngram, count, total in to_tuples(run_sql(sql, source_dir))
    }
    estimates = text.approx_frequent_ngrams(spark, source_dir).collect()
    frequent_ngrams = {
        ngram for ngram, (count, total) in exact.items() if count >= 0.001 * total
    }
    assert frequent_ngrams and frequent_ngrams <= {row.ngram for row in estimates}
    for row in estimates:
        count, total = exact[row.ngram]
        assert row.size_total == total
        assert count >= 0.0005 * total >= abs(row.count_estimate - count)
