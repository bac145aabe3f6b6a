"""Inverted multi-index with one codebook per vector half and one cell per pair of centroids."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

LLOYD_ITERATIONS = 10

# Matrix products are computed in chunks of at most this many entries.
MAX_MATMUL_ENTRIES = 1 << 22

CALIBRATION_PAIRS = 2000


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows of any magnitude in double precision. Zero rows stay zero."""
    tiny = np.finfo(float).smallest_subnormal
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0).astype(float)
    scaled = vectors / max_abs.clip(tiny)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(tiny)


def products(rows: np.ndarray, columns: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield pairwise dot products in chunks, each with the index of its first row."""
    step = max(1, MAX_MATMUL_ENTRIES // max(1, len(columns)))
    return (
        (i, rows[i : i + step] @ columns.T) for i in range(0, max(1, len(rows)), step)
    )


@dataclass(frozen=True)
class MultiIndex:
    """Cell ``i * size + j`` pairs centroid i of the first half with centroid j of the second."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> "MultiIndex":
        """Run k-means on each half of the vectors. The sample must be in random order."""
        return cls(
            *(_k_means(half, centroids) for half in np.array_split(sample, 2, axis=1))
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells from nearest to farthest, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row.
        The frontier tracks the next cell in each row, and each iteration visits the nearest one.
        """
        size = len(self.first)
        rows = np.arange(len(vectors))
        halves = np.array_split(vectors, 2, axis=1)
        distances = list(map(_centroid_distances, halves, (self.first, self.second)))
        first_ids, second_ids = (
            np.argsort(matrix, axis=1, kind="stable") for matrix in distances
        )
        first_dists, second_dists = (np.sort(matrix, axis=1) for matrix in distances)
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = first_dists + second_dists[:, :1]
        visited = np.zeros(first_dists.shape, int)
        for count in range(1, size * size + 1):
            best = frontier[:, :count].argmin(axis=1)
            yield first_ids[rows, best] * size + second_ids[rows, visited[rows, best]]
            visited[rows, best] += 1
            frontier[rows, best] = (
                first_dists[rows, best] + second_dists[rows, visited[rows, best]]
            )

    def nearest_cells(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return one row of ``num_probes`` cells per vector, starting with its assigned cell."""
        chunks = np.array_split(
            vectors, 8 * len(vectors) * len(self.first) // MAX_MATMUL_ENTRIES + 1
        )
        return np.vstack(
            [np.column_stack([*islice(self.traverse(c), num_probes)]) for c in chunks]
        )

    def probes_for(self, sample: np.ndarray, cosine: float, recall: float) -> int:
        """Return the number of cells to probe per vector to reach the target recall.

        A similar pair is found when either vector probes the other's cell. The recall must hold for
        brute-force matches in the sample and for synthetic neighbours exactly at the threshold.
        """
        queries = np.resize(sample, (CALIBRATION_PAIRS, sample.shape[1]))
        noise = np.random.default_rng(0).standard_normal(queries.shape)
        orthogonal = normalize_rows(
            noise - queries * (noise * queries).sum(axis=1, keepdims=True)
        )
        synthetic_neighbours = cosine * queries + math.sqrt(1 - cosine**2) * orthogonal
        return max(
            self._probes_to_find(queries, synthetic_neighbours, recall),
            self._probes_to_find(*_farthest_linked_pairs(sample, cosine), recall),
        )

    def _probes_to_find(
        self, left: np.ndarray, right: np.ndarray, recall: float
    ) -> int:
        found = np.zeros(len(left), bool)
        traversal = zip(self.traverse(left), self.traverse(right))
        for num_probes, (left_probe, right_probe) in enumerate(traversal, 1):
            if num_probes == 1:
                left_cell, right_cell = left_probe, right_probe
            found |= (left_probe == right_cell) | (right_probe == left_cell)
            if np.count_nonzero(found) >= recall * len(found):
                break
        return num_probes


def _farthest_linked_pairs(
    sample: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sample vectors with their farthest neighbour that meets the cosine threshold, if any."""
    queries, neighbours = [], []
    for start, cosines in products(sample[:CALIBRATION_PAIRS], sample):
        farthest = np.where(cosines >= cosine, cosines, np.inf).argmin(axis=1)
        query_ids = start + np.arange(len(cosines))
        has_neighbour = (farthest != query_ids) & (
            cosines[query_ids - start, farthest] >= cosine
        )
        queries.append(sample[query_ids[has_neighbour]])
        neighbours.append(sample[farthest[has_neighbour]])
    return np.vstack(queries), np.vstack(neighbours)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    chunks = np.array_split(
        points, len(points) * num_clusters // MAX_MATMUL_ENTRIES + 1
    )
    for _ in range(LLOYD_ITERATIONS):
        nearest = np.concatenate(
            [_centroid_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
