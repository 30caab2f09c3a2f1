"""Tests that compare the string kernel with n-gram sets and the fit with exact kernel ridge regression."""

from math import sqrt
from random import Random

import numpy as np
import pytest

from starcast.llm.language import SpectrumKernel, fit_language_model, identify_languages
from tests.llm.support import (
    collect_and_check_passthrough,
    get_executed_plan,
    random_text,
    table,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Syllables of three synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi ren the in",
    "bb": "ka sch ung ber in zü",
    "cc": "да но ми ре ка",
}


def make_labelled_rows(n: int, seed: int) -> list[tuple]:
    rng = Random(seed)
    languages = [list(SYLLABLES_BY_LANGUAGE)[i % 3] for i in range(n)]
    return [
        (i, random_text(rng, 15, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for i, lang in enumerate(languages)
    ]


def test_kernel_counts_shared_ngrams_once():
    def extract_ngrams(text: str) -> set[str]:
        return {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}

    first, second = SpectrumKernel(hash_bits=22).spectra(
        ["Banana, BANDANA!", "an año 12 ban"]
    )
    a = extract_ngrams(" banana bandana ")
    b = extract_ngrams(" an año ban ")
    assert first @ second == pytest.approx(len(a & b) / sqrt(len(a) * len(b)), rel=1e-5)


def test_fit_is_exact_when_all_examples_are_landmarks(spark):
    rows = make_labelled_rows(30, seed=7)
    kernel = SpectrumKernel()
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA), kernel, ridge=0.5)
    spectra = kernel.spectra([text for _, text, _ in rows]).astype(float)
    targets = np.array(
        [
            [1 if lang == name else -1 for name in SYLLABLES_BY_LANGUAGE]
            for *_, lang in rows
        ]
    )
    dual_coefs = np.linalg.solve(spectra @ spectra.T + 0.5 * np.eye(len(rows)), targets)
    holdout_texts = [text for _, text, _ in make_labelled_rows(9, seed=8)]
    expected = kernel.spectra(holdout_texts) @ spectra.T @ dual_coefs
    assert kernel.times(holdout_texts, model.weights) == pytest.approx(
        expected, abs=1e-3
    )


def test_classifies_holdout_texts_and_edge_cases(spark):
    training = make_labelled_rows(600, seed=9)
    training += [training[0]] * 3 + [
        (None, "ka lo", "aa"),
        (1, None, "xx"),
        (2, "ka", None),
    ]
    model = fit_language_model(
        add_conflicting_columns(table(spark, training, LABELLED_SCHEMA)),
        n_landmarks=24,
        examples_per_language=80,
    )
    assert model.languages == tuple(SYLLABLES_BY_LANGUAGE)

    rng = Random(10)
    long_text = f"{random_text(rng, 2_000, SYLLABLES_BY_LANGUAGE['aa'])} {random_text(rng, 200_000, SYLLABLES_BY_LANGUAGE['bb'])}"
    rows = make_labelled_rows(150, seed=11) * 2 + [(None, long_text, "bb")]
    rows += [(0, text, "und") for text in (None, "", " \n", "12 + 3 = 15 🙂")]
    result = identify_languages(
        add_conflicting_columns(table(spark, rows, LABELLED_SCHEMA), "score"), model
    )
    assert "Exchange" not in get_executed_plan(result)
    actual = collect_and_check_passthrough(result)
    assert [row["lang_pred"] for row in actual] == [lang for *_, lang in rows]
    assert all(0.5 < row["score"] <= 1 for row in actual[:-4])
    assert all(row["score"] == 0 for row in actual[-4:])
    assert identify_languages(table(spark, []), model).count() == 0


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert identify_languages(table(spark, [(1, "ka")]), model).collect() == [
        (1, "ka", "und", 0.0)
    ]
