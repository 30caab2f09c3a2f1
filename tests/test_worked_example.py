"""Test the dictionary, weights and scores of a ten-review corpus against hand-computed values."""

import math
from dataclasses import replace

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from starcast.functions.errors import rmse
from starcast.functions.text import ENGLISH_STOP_WORDS, tokenize
from starcast.functions.weighting import (
    L2,
    LOG_L2,
    VectorNormalization,
    log_likelihood_ratio,
)
from starcast.operators.bayes import BayesModel
from starcast.operators.vectors import Vectorizer
from starcast.operators.vocabulary import (
    BAYES_TERMS,
    EXPORT_TERMS,
    TermCounts,
    fit_vocabulary,
)
from starcast.staging import stage
from tests.support.compare import assert_rows_equal

REVIEWS = [
    (1, 5, "Great food and great service"),
    (2, 5, "The food is great"),
    (3, 1, "Bad food, bad service"),
    (4, 1, "Not great: bad service"),
    (5, 3, "Great food but slow service"),
    (6, 3, "It is"),
    (7, 5, "Food was great"),
    (8, 1, "Bad service"),
    (9, 3, "Slow pizza"),
    (10, 4, "Great food"),
]
TERMS = ["bad", "bad service", "food", "food great", "great", "great food", "service"]


@pytest.fixture(scope="module")
def documents(spark):
    reviews_df = spark.createDataFrame(REVIEWS, "doc_id bigint, stars int, text string")
    words_col = tokenize(col("text"), ENGLISH_STOP_WORDS).alias("words")
    return stage(reviews_df.select("doc_id", "stars", words_col))


@pytest.fixture(scope="module")
def training(documents):
    return documents.filter("doc_id <= 6")


@pytest.fixture(scope="module")
def vocabulary(training):
    return fit_vocabulary(training, EXPORT_TERMS)


@pytest.fixture(scope="module")
def model(training):
    return BayesModel.fit(training, BAYES_TERMS)


def test_vocabulary_ids_frequencies_and_idf(vocabulary):
    idf = {2: 1.510826, 4: 1.0}
    doc_frequencies = [2, 2, 4, 2, 4, 2, 4]
    assert_rows_equal(
        vocabulary.select("term_id", "term", "df", "n_docs", "idf"),
        [
            (i, TERMS[i], doc_freq, 5, idf[doc_freq])
            for i, doc_freq in enumerate(doc_frequencies)
        ],
        tolerance=1e-6,
    )


def test_bigram_contingency_counts_and_llr(training):
    bigrams_df = (
        TermCounts.of(training, BAYES_TERMS).candidates().filter("gram_size = 2")
    )
    assert_rows_equal(
        bigrams_df.select("term", "k11", "k12", "k21", "k22", "llr"),
        [
            ("bad service", 2, 1, 2, 7, 1.922543),
            ("food great", 2, 2, 0, 8, 5.268292),
            ("great food", 2, 2, 1, 7, 1.922543),
        ],
        tolerance=1e-6,
    )


def test_llr_is_numerically_stable_for_large_counts(spark):
    independent_counts_df = spark.range(1).selectExpr(
        "2L a", "4000000L b", "5000000L c", "10000000000000L d"
    )
    assert independent_counts_df.select(log_likelihood_ratio(*"abcd")).first()[0] < 1e-9


@pytest.mark.parametrize(
    "changes, kept, n_docs",
    [
        ({"min_llr": 2}, ["bad", "food", "food great", "great", "service"], 5),
        ({"max_df_percent": 79}, ["bad", "bad service", "food great", "great food"], 5),
        ({"max_df_percent": 80}, TERMS, 5),
        ({"min_support": 5, "max_df_percent": 100}, ["great"], 4),
        (
            {"min_support": 1, "max_ngram": 1},
            ["bad", "food", "great", "service", "slow"],
            5,
        ),
    ],
)
def test_vocabulary_settings_filter_terms(training, changes, kept, n_docs):
    terms_df = TermCounts.of(training, replace(EXPORT_TERMS, **changes)).vocabulary()
    assert_rows_equal(
        terms_df.filter("kept").select("term", "n_docs"),
        [(term, n_docs) for term in kept],
    )


def test_min_df_clamps_frequencies_without_dropping_terms(training):
    terms_df = TermCounts.of(training, replace(EXPORT_TERMS, min_df=4)).vocabulary()
    assert_rows_equal(
        terms_df.filter("kept").select("term", "idf"), [(term, 1.0) for term in TERMS]
    )


@pytest.mark.parametrize(
    "scaling, weights",
    [
        (VectorNormalization(0), [1.0, 1.510826, 1.414214, 1.510826, 1.0]),
        (VectorNormalization(math.inf), [0.661890, 1.0, 0.936054, 1.0, 0.661890]),
        (L2, [0.341689, 0.516233, 0.483222, 0.516233, 0.341689]),
        (LOG_L2, [0.341689, 0.453819, 0.434476, 0.453819, 0.341689]),
    ],
)
def test_tfidf_vector_normalization(training, vocabulary, scaling, weights):
    vectors = dict(
        Vectorizer(vocabulary, 2).scaled(training, scaling).drop("stars").collect()
    )
    assert dict(vectors[1]) == pytest.approx(
        dict(enumerate(weights, start=3)), abs=1e-6
    )
    assert vectors[6] == []


def test_class_scores_and_predictions(documents, model):
    scored_df = model.classifier().predict(documents.filter("doc_id > 6"), max_ngram=2)
    score_cols = [
        col(name)[label_id]
        for name in ("standard", "complement")
        for label_id in range(3)
    ]
    assert_rows_equal(
        scored_df.select("doc_id", *score_cols, "predicted"),
        [
            (7, -8.696157, -7.191664, -5.506727, 5.790726, 6.676553, 8.683484, 5),
            (8, -6.027121, -9.132905, -10.688418, 11.232072, 7.535388, 6.653842, 1),
            (9, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1),
            (10, -8.696157, -5.800780, -6.218448, 5.790726, 7.388274, 7.292600, 3),
        ],
        tolerance=1e-6,
    )
    assert scored_df.agg(rmse()).first()[0] == pytest.approx(1.118034)


def test_log_weights_match_spark_ml(spark, training, vocabulary, model):
    vectors = Vectorizer(vocabulary, 2).vectors(training, "term_id", "weight").collect()
    points = [
        (row.stars, Vectors.sparse(len(TERMS), dict(row.features))) for row in vectors
    ]
    theta = (
        NaiveBayes()
        .fit(spark.createDataFrame(points, ["label", "features"]))
        .theta.toArray()
    )
    assert_rows_equal(
        model.class_weights().select("label_id", "term", "standard_weight"),
        [
            (label_id, term, theta[label_id, i])
            for label_id in range(3)
            for i, term in enumerate(TERMS)
        ],
    )


def test_invalid_settings_raise_value_error(model):
    for invalid_call in (
        lambda: VectorNormalization(1.0, log_normalize=True),
        lambda: replace(BAYES_TERMS, max_ngram=0),
        lambda: model.classifier(alpha=0),
        lambda: model.classifier(scoring="other"),
    ):
        with pytest.raises(ValueError):
            invalid_call()
