"""PCA whitening: project embeddings onto their top principal components, scaled to unit variance.

Each partition maintains an eigendecomposition of its own centred rows, and these are merged by
tree reduction on the executors. A final pass over the rows solves the eigenproblem again in the
leading subspace (Rayleigh-Ritz), which removes the rounding error accumulated there by the updates.
Nothing larger than dimensions x dimensions is shuffled or collected.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import quoted
from forecourt.llm.arrays import lengths_to_offsets
from forecourt.llm.frames import materialize, with_struct_fields
from forecourt.llm.spectra import EPSILON, Spectrum
from forecourt.llm.workers import Batches, make_block_udf, map_batches

SPECTRA_PER_MERGE = 8
BLOCK_VALUES = 1 << 20

# Variances below this fraction of the largest are indistinguishable from rounding error.
ZERO_VARIANCE_TOLERANCE = 1e-12

_SPECTRUM_SCHEMA = "part long, count long, mean array<double>, values array<double>, axes array<double>"


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-empty and all its elements are finite. Never returns null."""
    vector = F.col(quoted(vector_col)).cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.coalesce((F.size(vector) > 0) & is_finite, F.lit(False))


def distinct_vectors(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Deduplicate and materialize the valid vectors, so that duplicates do not bias a fit."""
    return materialize(
        rows.where(is_valid_vector(vector_col)).select(quoted(vector_col)).distinct()
    )


@dataclass(frozen=True)
class Whitening:
    """The mean of ``count`` vectors and their principal ``axes``, in descending variance order."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, rows: DataFrame, components: int = 16, vector_col: str = "embedding"
    ) -> "Whitening":
        """Fit the model in three passes over the input, using population variances.

        Vectors that are null, empty or contain a null or non-finite element are excluded, as are
        those whose length is not the most common one (ties go to the greatest length).
        Duplicate rows count once per occurrence. Zero-variance directions are dropped, so
        rank-deficient input can yield fewer components than requested, and empty input yields none.
        Axes with equal variance form an arbitrary orthonormal basis of their eigenspace.
        """
        if components < 1:
            raise ValueError("at least one component is needed")
        by_length = rows.where(is_valid_vector(vector_col)).groupBy(
            F.size(quoted(vector_col)).alias("length")
        )
        most_common = (
            by_length.count().agg(F.max(F.struct("count", "length"))).first()[0]
        )
        if most_common is None:
            return cls(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        vectors_df = _filter_by_length(rows, vector_col, most_common.length)
        spectrum = _compute_spectrum(vectors_df, most_common.length)

        # Oversample by 2x, since refinement may move an axis from just below the cutoff to above it.
        basis = np.linalg.qr(spectrum.axes[:, ::-1][:, : 2 * components])[0]
        covariance, total_variance = _projected_covariance(
            vectors_df, spectrum.mean, basis
        )
        variances, rotation = np.linalg.eigh(covariance)
        noise_floor = max(
            ZERO_VARIANCE_TOLERANCE * variances[-1],
            (EPSILON * np.linalg.norm(spectrum.mean)) ** 2,
        )
        top_indices = np.flatnonzero(variances > noise_floor)[::-1][:components]
        axes = basis @ rotation[:, top_indices]
        axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
        return cls(
            spectrum.count, spectrum.mean, axes, variances[top_indices], total_variance
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    @property
    def projection(self) -> np.ndarray:
        return self.axes / np.sqrt(self.variances)

    def transform(self, rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add or overwrite ``whitened``, an array column with one value per component.

        It is null for vectors that ``fit`` would exclude. All rows are preserved, with no shuffle.
        """
        whiten_udf = make_block_udf(
            rows.sparkSession, self._whiten, "whitened array<double>"
        )
        vector = F.col(quoted(vector_col)).cast("array<double>")
        return with_struct_fields(
            rows, whiten_udf(F.when(_fits(vector_col, len(self.mean)), vector))
        )

    def identity_error(self, rows: DataFrame, vector_col: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        On data other than the training set, this measures drift. It is 1 if there are no valid
        rows, and 0 if the model has no components.
        """
        vectors_df = _filter_by_length(rows, vector_col, len(self.mean))
        covariance, _ = _projected_covariance(vectors_df, self.mean, self.projection)
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))

    def _whiten(self, vectors: pa.Array) -> dict[str, object]:
        whitened = (_to_matrix(vectors, len(self.mean)) - self.mean) @ self.projection
        lengths = vectors.is_valid().to_numpy(zero_copy_only=False) * len(
            self.variances
        )
        offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
        list_array = pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=vectors.is_null()
        )
        return {"whitened": list_array}


def _fits(vector_col: str, length: int) -> Column:
    return is_valid_vector(vector_col) & (F.size(quoted(vector_col)) == length)


def _filter_by_length(rows: DataFrame, vector_col: str, length: int) -> DataFrame:
    vector = F.col(quoted(vector_col)).cast("array<double>")
    return rows.where(_fits(vector_col, length)).select(vector.alias("entries"))


def _to_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Convert the non-null vectors to a matrix with one vector per row."""
    return (
        vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, length)
    )


def _compute_spectrum(vectors_df: DataFrame, length: int) -> Spectrum:
    """Compute the spectrum of all vectors by tree reduction, so each task merges only a few."""
    num_partitions = vectors_df.rdd.getNumPartitions()
    with_partition_id = vectors_df.withColumn("part", F.spark_partition_id())
    spectra = map_batches(
        with_partition_id, partial(_partition_spectrum, length), _SPECTRUM_SCHEMA
    )
    while True:
        grouped = spectra.withColumn("part", F.expr(f"part div {SPECTRA_PER_MERGE}"))
        num_partitions = math.ceil(num_partitions / SPECTRA_PER_MERGE)
        spectra = (
            grouped.repartition(num_partitions, "part")
            .groupBy("part")
            .applyInArrow(_merge_spectra, _SPECTRUM_SCHEMA)
        )
        if num_partitions <= 1:
            return reduce(operator.add, _from_table(spectra.toArrow()))


def _partition_spectrum(length: int, batches: Batches) -> Batches:
    spectrum, buffer, part = Spectrum.empty(length), [], 0
    for batch in filter(len, batches):
        buffer.append(_to_matrix(batch["entries"], length))
        part = batch["part"][0].as_py()
        if sum(matrix.size for matrix in buffer) >= BLOCK_VALUES:
            spectrum, buffer = spectrum.with_rows(np.concatenate(buffer)), []
    if buffer:
        spectrum = spectrum.with_rows(np.concatenate(buffer))
    if spectrum.count:
        yield from _to_table(part, spectrum).to_batches()


def _merge_spectra(spectra: pa.Table) -> pa.Table:
    return _to_table(
        spectra["part"][0].as_py(), reduce(operator.add, _from_table(spectra))
    )


def _to_table(part: int, spectrum: Spectrum) -> pa.Table:
    arrays = {
        name: [getattr(spectrum, name).ravel()] for name in ("mean", "values", "axes")
    }
    return pa.table({"part": [part], "count": [spectrum.count], **arrays})


def _from_table(spectra: pa.Table) -> Iterator[Spectrum]:
    for count, *list_scalars in zip(
        *spectra.select(["count", "mean", "values", "axes"]).columns
    ):
        mean, eigenvalues, eigenvectors = (
            scalar.values.to_numpy() for scalar in list_scalars
        )
        yield Spectrum(
            count.as_py(), mean, eigenvalues, eigenvectors.reshape(len(mean), len(mean))
        )


def _projected_covariance(
    vectors_df: DataFrame, mean: np.ndarray, projection: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the projected vectors' covariance and the input's mean squared distance to ``mean``."""
    size = projection.shape[1] + 1
    sum_partition = partial(_projected_sums, mean, projection)
    sums_df = (
        map_batches(vectors_df, sum_partition, "place long, total double")
        .groupBy("place")
        .sum("total")
    )
    indices, sums = (column.to_numpy() for column in sums_df.toArrow().columns)
    totals = np.bincount(indices, sums, size * size + 1)
    means = totals / max(totals[0], 1)
    moments = means[:-1].reshape(size, size)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]), float(means[-1])


def _projected_sums(
    mean: np.ndarray, projection: np.ndarray, batches: Batches
) -> Batches:
    """Sum a partition's outer products of (1, projected vector) and squared distances to ``mean``."""
    totals = np.zeros((projection.shape[1] + 1) ** 2 + 1)
    for batch in batches:
        centred = _to_matrix(batch["entries"], len(mean)) - mean
        projected = np.column_stack([np.ones(len(centred)), centred @ projection])
        totals += np.append(projected.T @ projected, np.square(centred).sum())
    yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})
