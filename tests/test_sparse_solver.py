"""Test the distributed sparse-feature solver against exact solutions on synthetic data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.functions.vectors import Layout
from forecourt.models import solvers
from forecourt.models.linear import Fits
from forecourt.models.moments import RowSums
from forecourt.models.word_passes import Objective, TokenPassExecutor
from forecourt.operators import vector_sums
from forecourt.sources.scratch import create_local_df

ROWS, DENSE = 600, 5
OBJECTIVES = [
    Objective(train_folds, l1, l2)
    for train_folds in [(0, 1, 2), (1, 2)]
    for l1, l2 in [(0, 1e-4), (0, 0.1), (0.002, 0), (0.05, 0), (0.01, 0.01), (100, 0)]
]


def make_collinear_data(spark, *cardinalities):
    """Generate collinear regression data and return (RowSums, x, y, folds).

    The dense features include a duplicate column, a constant and a copy of a one-hot column.
    """
    rng = np.random.default_rng(len(cardinalities))
    offsets = np.cumsum([0, *cardinalities])
    token_ids = np.column_stack(
        [rng.integers(-2, size, ROWS) for size in cardinalities]
    )
    active_indices = [(row + offsets[:-1])[row >= 0].tolist() for row in token_ids]
    one_hot = np.zeros((ROWS, offsets[-1]))
    for row, indices in zip(one_hot, active_indices):
        row[indices] = 1
    x1, x2 = rng.normal(size=(2, ROWS))
    dense = np.column_stack([x1, 1000 * x2 + 5000, x1, np.full(ROWS, 7), one_hot[:, 0]])
    x = np.hstack([dense, one_hot])
    folds = np.arange(ROWS) % 3
    y = (
        50
        + 3 * x1
        - x2
        + one_hot @ rng.normal(0, 2, offsets[-1])
        + rng.normal(size=ROWS)
    )
    df = create_local_df(
        spark,
        zip(dense.tolist(), active_indices, y.tolist(), folds.tolist()),
        "features array<double>, hot array<int>, price double, fold int",
    )
    layout = Layout(DENSE, int(offsets[-1]), offsets[:-1].tolist())
    return (
        RowSums.of(df, layout, [F.col("fold") == fold for fold in range(3)]),
        x,
        y,
        folds,
    )


def stack_coefficients(fits):
    sparse_coefficients = np.zeros((len(fits.lines), fits.sums.layout.rare))
    for index, coefficients in fits.rare_coefficients().rows.collect():
        sparse_coefficients[:, index] = coefficients
    return np.hstack([fits.lines[:, 1:-1], sparse_coefficients])


def closed_form_predictions(x, y, objective):
    centered = x - x.mean(axis=0)
    gram = centered.T @ centered / len(y)
    xty = centered.T @ y / len(y)
    solution = solvers.solve_penalised(
        gram, xty, np.ones(len(gram)), objective.l1, objective.l2
    )
    return y.mean() + centered @ solution


@pytest.mark.parametrize("field_sizes", [(150,), (30, 12, 4)])
def test_predictions_and_errors_match_exact_solver(spark, field_sizes):
    sums, x, y, folds = make_collinear_data(spark, *field_sizes)
    fits = Fits.solve(sums, OBJECTIVES)
    predictions = stack_coefficients(fits) @ x.T + fits.lines[:, :1]
    for objective, y_pred in zip(OBJECTIVES, predictions):
        train_mask = np.isin(folds, objective.parts)
        assert y_pred[train_mask] == pytest.approx(
            closed_form_predictions(x[train_mask], y[train_mask], objective), abs=1e-4
        )
    expected_mse = ((predictions - y)[:, folds == 0] ** 2).mean(axis=1)
    assert fits.errors([(0,)] * len(OBJECTIVES)) == pytest.approx(
        expected_mse, rel=1e-9
    )


def test_fit_without_broadcast_matches_exact_solver(spark, no_broadcast):
    sums, x, y, _ = make_collinear_data(spark, 40, 2)
    objective = Objective(sums.all_parts, l2=0.1)
    fits = Fits.solve(sums, [objective], tolerance=1e-4)
    y_pred = x @ stack_coefficients(fits)[0] + fits.lines[0, 0]
    assert y_pred == pytest.approx(closed_form_predictions(x, y, objective), abs=1e-3)


def test_ridge_with_single_field_converges_in_two_passes(spark, monkeypatch):
    sums, *_ = make_collinear_data(spark, 150)
    calls = []
    original_responses = TokenPassExecutor.responses
    monkeypatch.setattr(
        TokenPassExecutor,
        "responses",
        lambda *args: calls.append(1) or original_responses(*args),
    )
    Fits.solve(sums, [Objective(sums.all_parts, l2=l2) for l2 in (1e-4, 1e-2, 1.0)])
    assert len(calls) == 2


def test_sums_vectors_across_slices_and_treats_nulls_as_zero(spark):
    keys = [0] * (2 * vector_sums.SLICE_ROWS + 5) + list(range(1, 50))
    rows = [(key, np.array([1.0, key]).tobytes()) for key in keys] + [
        (3, None),
        (99, None),
    ]
    totals_df = vector_sums.sum_vectors_by_key(
        create_local_df(spark, rows, "key long, pair binary"), pair=2
    )
    expected = [
        (key, [keys.count(key), key * keys.count(key)]) for key in [*range(50), 99]
    ]
    assert (
        sorted((key, np.frombuffer(pair).tolist()) for key, pair in totals_df.collect())
        == expected
    )
