"""Task-local steps of the embedding join: route vectors to cells and verify candidate pairs."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import Ragged
from forecourt.llm.components import local_connected_components
from forecourt.llm.multi_index import MultiIndex, products, normalize_rows

NO_CLIQUE = -1

# Sample size for clique detection, and the minimum number of sampled vectors per clique.
CLIQUE_SAMPLE_SIZE = 4096
MIN_CLIQUE_SIZE = 16


def to_unit_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a matrix of L2-normalized rows, truncated or zero-padded to ``width``."""
    rows = Ragged.of_lists(vectors)
    if (rows.lengths == width).all():
        return normalize_rows(rows.values.reshape(len(rows), width))
    matrix = np.zeros((len(rows), width))
    row_indices = rows.owners
    col_indices = np.arange(len(row_indices)) - rows.offsets[row_indices]
    in_bounds = col_indices < width
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = rows.values[in_bounds]
    return normalize_rows(matrix)


@dataclass(frozen=True)
class Router:
    """Routes vectors using a fitted index, a probe count and the centers of dense clusters.

    Vectors within half the threshold angle of the same center all match each other, forming a
    clique. Its pairs are counted without being compared, so a large group of near-duplicates is
    processed in linear time.
    """

    index: MultiIndex
    probes: int
    centres: np.ndarray
    clique_cosine: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, cosine: float, recall: float
    ) -> "Router":
        # The epsilon prevents rounding errors from admitting a pair just below the threshold.
        clique_cosine = math.sqrt((1 + cosine) / 2) + 1e-9
        centers = _find_clique_centers(sample[:CLIQUE_SAMPLE_SIZE], clique_cosine)
        index = MultiIndex.fit(sample, num_centroids)
        return cls(
            index, index.probes_for(sample, cosine, recall), centers, clique_cosine
        )

    def route(self, vectors: pa.Array) -> dict[str, object]:
        width = self.centres.shape[1]
        matrix = to_unit_matrix(vectors, width)
        cells = self.index.nearest_cells(matrix, self.probes).astype(np.int32)
        in_clique = matrix @ self.centres.T >= self.clique_cosine
        in_clique &= (vectors.value_lengths().to_numpy() == width)[:, None]
        return {
            "cells": Ragged(
                cells.ravel(), self.probes * np.arange(len(cells) + 1)
            ).to_lists(),
            "clique": np.column_stack([~in_clique.any(axis=1), in_clique]).argmax(
                axis=1
            )
            + NO_CLIQUE,
        }


def _find_clique_centers(sample: np.ndarray, cosine: float) -> np.ndarray:
    adjacency = np.vstack(
        [similarities >= cosine for _, similarities in products(sample, sample)]
    )
    centers = []
    unassigned = np.ones(len(sample), bool)
    for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        if np.count_nonzero(members := adjacency[row] & unassigned) >= MIN_CLIQUE_SIZE:
            centers.append(sample[members].mean(axis=0))
            unassigned &= ~members
    return normalize_rows(np.reshape(centers, (len(centers), sample.shape[1])))


def verify_tile(tile: pa.Table, cosine: float) -> pa.Table:
    """Compare a cell's query vectors with its indexed vectors (the rows with non-null ``cells``).

    Returns each matched ``node``, its number of matches in this tile including duplicates
    (``links``), and the representative of its local component (``other``). If both nodes of a pair
    probe each other's cell, the pair is counted only where the smaller node is the query.
    """
    nodes, copy_counts, home_cells = (
        tile[name].to_numpy() for name in ("node", "copies", "home")
    )
    vectors = to_unit_matrix(tile["vector"].combine_chunks(), tile["width"][0].as_py())
    is_indexed = tile["cells"].is_valid().to_numpy()
    indexed_rows = np.flatnonzero(is_indexed)
    query_rows = np.flatnonzero(~is_indexed)
    probe_lists = Ragged.of_lists(tile["cells"].combine_chunks())
    cells, home_codes = np.unique(home_cells, return_inverse=True)
    probes_cell = np.zeros((len(tile), len(cells)), bool)
    in_tile = np.isin(probe_lists.values, cells)
    probes_cell[
        probe_lists.owners[in_tile], np.searchsorted(cells, probe_lists.values[in_tile])
    ] = True

    link_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for start, similarities in products(vectors[query_rows], vectors[indexed_rows]):
        query_idx, match_idx = np.nonzero(similarities >= cosine)
        query_idx = query_rows[start + query_idx]
        match_idx = indexed_rows[match_idx]
        should_count = (nodes[query_idx] < nodes[match_idx]) | ~probes_cell[
            match_idx, home_codes[query_idx]
        ]
        query_idx = query_idx[should_count]
        match_idx = match_idx[should_count]
        np.add.at(link_counts, query_idx, copy_counts[match_idx])
        np.add.at(link_counts, match_idx, copy_counts[query_idx])
        labels = local_connected_components(
            len(tile), labels[query_idx], labels[match_idx]
        )[labels]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    return pa.table(
        {"node": nodes, "other": min_nodes[labels], "links": link_counts}
    ).filter(link_counts > 0)
