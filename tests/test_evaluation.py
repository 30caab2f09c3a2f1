"""Check evaluation jobs that have no SQL equivalent against NumPy reference results."""

from collections import defaultdict

import numpy as np
import pytest

from starcast.plans import evaluation
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows, write_rows


def read_scored_rows(folder) -> list[dict]:
    rows = {
        (row["doc_id"], row["model"]): row
        for row in read_rows(folder, "prediction_log")
    }
    return [
        row for row in rows.values() if None not in (row["stars"], row["predicted"])
    ]


def group_errors_by(folder, *keys: str) -> dict[tuple, np.ndarray]:
    errors = defaultdict(list)
    for row in read_scored_rows(folder):
        errors[tuple(row[key] for key in keys)].append(row["predicted"] - row["stars"])
    return {key: np.array(values) for key, values in errors.items()}


def reference_least_squares(folder) -> list[tuple]:
    models = sorted({row["model"] for row in read_rows(folder, "prediction_log")})
    predictions_by_doc = defaultdict(dict)
    for row in read_scored_rows(folder):
        predictions_by_doc[row["doc_id"], row["stars"]][row["model"]] = row["predicted"]
    complete_cases = {
        key: row for key, row in predictions_by_doc.items() if len(row) == len(models)
    }
    x = np.array([[row[model] for model in models] for row in complete_cases.values()])
    y = np.array([stars for _, stars in complete_cases], dtype=float)
    weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-9)[0]
    intercept = y.mean() - x.mean(axis=0) @ weights
    blend_rmse = np.sqrt(np.mean((intercept + x @ weights - y) ** 2))
    model_rmse = np.sqrt(np.mean((x.T - y) ** 2, axis=1))
    return [
        (*row, len(y), intercept, blend_rmse)
        for row in zip(models, weights, model_rmse)
    ]


def test_blend_matches_least_squares_fit(spark, sample):
    assert_rows_equal(
        evaluation.blend_model_weights(spark, sample), reference_least_squares(sample)
    )


def test_blend_splits_weight_between_identical_models_and_ignores_constant_model(
    spark, awkward, tmp_path
):
    log = read_rows(awkward, "prediction_log")
    rows = [row for row in log if row["model"] in ("bayes", "Bayes", "tree")]
    rows += [
        row | {"model": "flat", "predicted": 3.3}
        for row in log
        if row["model"] == "tree"
    ]
    rows[-1] |= {"stars": 0}
    write_rows(tmp_path, "prediction_log", rows)
    assert_rows_equal(
        evaluation.blend_model_weights(spark, str(tmp_path)),
        reference_least_squares(tmp_path),
    )


def test_blend_is_empty_when_no_document_is_scored_by_all_models(spark, awkward):
    assert evaluation.blend_model_weights(spark, awkward).count() == 0


def test_bootstrap_interval_matches_normal_approximation_and_is_deterministic(
    spark, sample
):
    intervals = evaluation.rmse_bootstrap_interval(spark, sample).collect()
    errors = group_errors_by(sample, "model")
    assert len(intervals) == len(errors)
    for row in intervals:
        squared_errors = errors[(row.model,)] ** 2
        half_width = 0.98 * squared_errors.std() / np.sqrt(squared_errors.sum())
        assert (row.n, row.rmse) == pytest.approx(
            (len(squared_errors), np.sqrt(squared_errors.mean()))
        )
        expected_bounds = row.rmse - half_width, row.rmse + half_width
        assert (row.rmse_low, row.rmse_high) == pytest.approx(
            expected_bounds, abs=0.25 * half_width
        )
    assert_rows_equal(
        evaluation.rmse_bootstrap_interval(spark, sample), list(map(tuple, intervals))
    )


def test_bootstrap_interval_has_zero_width_for_equal_errors(spark, awkward):
    interval_df = evaluation.rmse_bootstrap_interval(spark, awkward).filter(
        "model = 'once'"
    )
    assert_rows_equal(interval_df, [("once", 1, 0.5, 0.5, 0.5)])


@pytest.mark.parametrize("source", ["awkward", "sample"])
def test_error_quantiles_are_within_rank_tolerance(spark, tables, source):
    folder = tables[source]
    errors = group_errors_by(folder, "model", "category")
    quantiles = evaluation.approx_error_quantiles(spark, folder).collect()
    assert len(quantiles) == 3 * len(errors)
    for row in quantiles:
        sorted_errors = np.sort(np.abs(errors[row.model, row.category]))
        ranks = np.flatnonzero(sorted_errors == row.abs_error) + 1
        assert row.n == len(sorted_errors)
        assert np.abs(ranks - row.n * row.pct / 100).min() <= 0.001 * row.n + 1
