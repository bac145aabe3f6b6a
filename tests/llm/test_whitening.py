import math

import numpy as np
import pytest

from forecourt.llm import whitening
from forecourt.llm.spectra import Spectrum, rank_one_update
from forecourt.llm.whitening import Whitening, distinct_vectors
from tests.llm.support import documents

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_correlated_vectors(num_rows, dimensions=12, seed=0):
    """Generate correlated vectors with an offset so large that uncentred products lose all precision."""
    rng = np.random.default_rng(seed)
    return (
        rng.normal(size=(num_rows, dimensions)) @ rng.normal(size=(dimensions,) * 2)
        + 1e8
    )


def table(spark, vectors):
    return documents(spark, list(enumerate(vectors)), EMBEDDING_SCHEMA)


@pytest.mark.parametrize("seed", range(40))
def test_rank_one_update_matches_full_eigendecomposition(seed):
    rng = np.random.default_rng(seed)
    size = 1 + seed % 20
    # Cover repeated and nearly equal eigenvalues, with update components from zero to very large.
    eigenvalues = np.sort(
        rng.choice([0, 0, 1, 1, 1 + 1e-15, 1 + 1e-13, 1 + 1e-7, 3, 1e-9], size)
    )
    eigenvectors = np.linalg.qr(rng.normal(size=(size, size)))[0]
    scales = rng.choice([0, 1e-14, 1e-8, 1e-3, 1, 1], size) * 10.0 ** (seed % 7 - 3)
    update = eigenvectors @ (rng.normal(size=size) * scales)
    matrix = eigenvectors * eigenvalues @ eigenvectors.T + np.outer(update, update)
    tolerance = 1e-13 * np.linalg.norm(matrix, 2)

    eigenvalues, eigenvectors = rank_one_update(eigenvalues, eigenvectors, update)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix), rel=0, abs=tolerance
    )
    assert eigenvectors * eigenvalues @ eigenvectors.T == pytest.approx(
        matrix, rel=0, abs=tolerance
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(size), rel=0, abs=1e-13
    )


def test_merged_spectra_match_full_scatter_matrix():
    vectors = make_correlated_vectors(300) - 1e8 + np.arange(300)[:, None]
    spectra = [
        Spectrum.empty(12).with_rows(batch)
        for batch in np.split(vectors, [1, 3, 10, 200])
    ]
    merged = sum(spectra[1:], spectra[0])
    assert (merged.count, merged.mean) == (300, pytest.approx(vectors.mean(axis=0)))
    scatter = merged.axes * merged.values @ merged.axes.T
    assert scatter == pytest.approx(299 * np.cov(vectors.T), rel=1e-11)


@pytest.mark.parametrize("partitions", [1, 20])
def test_components_match_full_covariance_pca(spark, monkeypatch, partitions):
    monkeypatch.setattr(whitening, "SPECTRA_PER_MERGE", 3)
    vectors = make_correlated_vectors(400)
    df = table(spark, vectors.tolist()).repartition(partitions)
    model = Whitening.fit(df, components=4)

    centred = vectors - 1e8 - (vectors - 1e8).mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / 400)
    expected = centred @ eigenvectors[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    actual = np.array(
        [row.whitened for row in model.transform(df).orderBy("vec_id").collect()]
    )
    assert actual * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, rel=0, abs=1e-7
    )
    assert model.explained == pytest.approx(
        variances[:-5:-1] / variances.sum(), rel=1e-10
    )
    assert model.identity_error(df) < 1e-12
    assert model.identity_error(df.where("vec_id < 20")) > 0.1


def test_invalid_vectors_are_excluded_from_fit_and_transform_to_null(spark):
    valid = make_correlated_vectors(30, dimensions=3).tolist()
    invalid = [
        None,
        [],
        [1.0, None, 2.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
        [1.0, 2.0],
    ]
    df = table(spark, [*valid, *[valid[0]] * 40, *invalid]).selectExpr(
        "*", "1 AS whitened"
    )
    model = Whitening.fit(distinct_vectors(df))
    assert (model.count, len(model.variances)) == (30, 3)
    assert Whitening.fit(df).count == 70

    result_df = model.transform(df)
    assert sorted(result_df.columns) == sorted(df.columns)
    actual = [row.whitened for row in result_df.orderBy("vec_id").collect()]
    assert actual[30:] == [*[pytest.approx(actual[0])] * 40, *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("vectors", "variances"),
    [
        ([], []),
        ([None], []),
        ([[0.1, 0.7]] * 7, []),
        ([[0.0, 0.0], [3.0, 4.0], [6.0, 8.0]], [50 / 3]),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], [0.5, 0.5]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, variances):
    df = table(spark, vectors)
    model = Whitening.fit(df)
    assert model.variances.tolist() == pytest.approx(variances)
    assert model.identity_error(df) < 1e-12
    sizes = [len(row.whitened or []) for row in model.transform(df).collect()]
    assert sizes == [len(variances)] * len(vectors)
