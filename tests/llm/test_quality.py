"""Test the ordinal regression quality model: gradients, held-out accuracy and edge cases."""

from random import Random

import numpy as np
import pytest

from starcast.llm import quality
from starcast.llm.quality import QualitySettings, fit_quality_model, grade_documents
from tests.llm.support import (
    collect_and_check_passthrough,
    edge_case_rows,
    get_executed_plan,
    random_text,
    table,
    add_conflicting_columns,
)

RATINGS_SCHEMA = "doc_id long, grade double"
OUTPUT_COLUMNS = ("expected_grade", "tail_probability", "keep")


def make_graded_text(rng: Random, grade: int) -> str:
    """Generate synthetic text: all caps for grade 1, toxic for grade 3 and clean for grade 5."""
    words = random_text(rng, rng.randint(20, 120)).split()
    if grade == 1:
        return "!! ".join(words).upper()
    return " ".join(words + (["you", "numbskull"] if grade == 3 else []))


def test_log_likelihood_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    point = rng.normal(size=23)
    levels = np.arange(20) % 4

    def log_likelihood(x: np.ndarray) -> float:
        thresholds = np.r_[-np.inf, quality.ordered_thresholds(x[20:]), np.inf]
        lower, upper = (
            1 / (1 + np.exp(x[:20] - thresholds[levels + offset])) for offset in (0, 1)
        )
        return np.log(upper - lower).sum()

    numeric = [
        (log_likelihood(point + h) - log_likelihood(point - h)) / 2e-6
        for h in 1e-6 * np.eye(23)
    ]
    analytic = np.concatenate(
        quality.log_likelihood_gradients(point[:20], point[20:], levels)
    )
    assert analytic == pytest.approx(numeric, abs=1e-5)


def test_grades_held_out_texts_and_edge_cases(spark):
    rng = Random(1)
    grades = {n: (1, 3, 5, 5)[n % 4] for n in range(600)}
    rows = [(n, make_graded_text(rng, grade)) for n, grade in grades.items()]
    rows += [
        *edge_case_rows(random_text(rng, 30)),
        (900, random_text(rng, 200_000) + " you numbskull"),
    ]
    docs = add_conflicting_columns(table(spark, rows), *OUTPUT_COLUMNS)
    ratings = [(n, float(grades[n])) for n in range(400)]
    ratings += [
        (0, 5.0),
        (1, None),
        (None, 1.0),
        (-1, 1.0),
        (12345, 9.0),
        (2, float("nan")),
    ]
    model = fit_quality_model(docs, table(spark, ratings, RATINGS_SCHEMA))
    assert model.grades.tolist() == [1, 3, 5]
    assert model.thresholds[0] < model.thresholds[1]

    result = grade_documents(docs, model, min_grade=5)
    assert "Exchange" not in get_executed_plan(result)
    assert get_executed_plan(result.filter("keep")).count("ArrowEvalPython") == 1
    graded = collect_and_check_passthrough(result)
    assert [(row["doc_id"], row["text"]) for row in graded] == rows
    for row in graded[400:600]:
        assert row["expected_grade"] == pytest.approx(grades[row["doc_id"]], abs=0.7)
        assert (
            row["keep"]
            == (grades[row["doc_id"]] == 5)
            == (row["tail_probability"] >= 0.5)
        )
    assert not graded[-1]["keep"]
    assert (
        len(
            {row["expected_grade"] for row in graded if not (row["text"] or "").strip()}
        )
        == 1
    )


def test_word_present_in_all_documents_is_weighted_by_term_frequency(spark):
    rng = Random(2)

    def make_text(n_spam_words: int) -> str:
        """Generate synthetic text that repeats a spam keyword ``n_spam_words`` times."""
        return " bargain ".join(
            random_text(rng, 300 // (n_spam_words + 1)) for _ in range(n_spam_words + 1)
        )

    docs = table(spark, [(n, make_text(1 if n % 2 else 12)) for n in range(400)])
    model = fit_quality_model(
        docs, table(spark, [(n, n % 2.0) for n in range(300)], RATINGS_SCHEMA)
    )
    held_out = grade_documents(
        docs.filter("doc_id >= 300"), model, min_grade=1
    ).collect()
    assert {row.doc_id for row in held_out if row.keep} == set(range(301, 400, 2))


@pytest.mark.parametrize(
    "words", [("scumbag", "scumble"), ("我觉得你这个人真坏", "我觉得你这个人真好")]
)
def test_distinguishes_words_with_common_prefix(spark, words):
    # Each synthetic text ends in either a toxic word or a benign one.
    rng = Random(3)
    docs = table(
        spark, [(n, f"{random_text(rng, 40)} {words[n % 2]}") for n in range(400)]
    )
    model = fit_quality_model(
        docs, table(spark, [(n, n % 2.0) for n in range(300)], RATINGS_SCHEMA)
    )
    held_out = grade_documents(
        docs.filter("doc_id >= 300"), model, min_grade=1
    ).collect()
    assert {row.doc_id for row in held_out if row.keep} == set(range(301, 400, 2))


@pytest.mark.parametrize("bound", [{"max_examples": 5}, {"max_entries": 10}])
def test_training_sample_respects_size_limits(spark, bound):
    docs = table(spark, [(n, "word") for n in range(50)])
    ratings = table(spark, [(n, float(n)) for n in range(50)], RATINGS_SCHEMA)
    assert len(fit_quality_model(docs, ratings, QualitySettings(**bound)).grades) == 5


def test_single_grade_without_features_fits_constant_model(spark):
    docs = table(spark, [(1, None), (2, "text")])
    model = fit_quality_model(docs, table(spark, [(1, 4.0)], RATINGS_SCHEMA))
    assert set(grade_documents(docs, model, 5).select(*OUTPUT_COLUMNS).collect()) == {
        (4.0, 0.0, False)
    }
    assert grade_documents(docs.limit(0), model, 5).count() == 0


def test_keeps_all_documents_without_ratings(spark):
    docs = table(spark, [(1, "text")])
    assert (
        fit_quality_model(table(spark, []), table(spark, [(1, 1.0)], RATINGS_SCHEMA))
        is None
    )
    model = fit_quality_model(docs, table(spark, [], RATINGS_SCHEMA))
    assert grade_documents(docs, model, 1).collect() == [(1, "text", None, None, True)]
