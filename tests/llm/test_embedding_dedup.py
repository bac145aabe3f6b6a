import math

import numpy as np

from forecourt.llm import embedding_dedup
from forecourt.llm.embedding_dedup import find_embedding_duplicates, measure_recall
from forecourt.llm.multi_index import MultiIndex, normalize_rows
from tests.llm.support import documents, to_sorted_tuples, label_connected_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_neighbours(rng, vectors, cosines):
    """Return random vectors with exactly the given cosine similarities to the input unit vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    component_ids = label_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency))
    )
    return adjacency.sum(axis=1) - 1, np.array(component_ids)


def test_nearest_cells_returns_all_cells_in_distance_order():
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((200, 9)))
    index = MultiIndex.fit(vectors, 5)
    centroids = np.array(
        [np.append(first, second) for first in index.first for second in index.second]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert np.array_equal(index.nearest_cells(vectors, 25), distances.argsort(axis=1))


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.standard_normal((2500, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            3 * make_neighbours(rng, base_vectors, [0.900001, 0.899999] * 1250),
        ]
    )
    df = documents(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    result = find_embedding_duplicates(df)
    actual_links = np.array([row.n_links for row in sorted(result.collect())])
    expected_links, _ = brute_force_dedup(vectors)
    assert (actual_links <= expected_links).all()
    assert (
        measure_recall(df, result, queries=5000)
        == actual_links.sum() / expected_links.sum()
        > 0.95
    )


def test_splitting_skewed_cells_counts_each_link_once(spark, no_broadcast):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.standard_normal((700, 16)))
    tight_cluster = make_neighbours(
        rng, np.repeat(base_vectors[:1], 500, axis=0), 0.995
    )
    loose_clusters = make_neighbours(
        rng, np.repeat(base_vectors[:2], 100, axis=0), 0.95
    )
    vectors = np.vstack(
        [
            base_vectors,
            tight_cluster,
            loose_clusters,
            loose_clusters[:20],
            np.repeat(base_vectors[5:6], 300, axis=0),
        ]
    )
    df = documents(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    rows = sorted(find_embedding_duplicates(df, recall=1.0, block_size=100).collect())
    expected_links, component_ids = brute_force_dedup(vectors)
    assert [row.n_links for row in rows] == expected_links.tolist()
    assert [row.component_id for row in rows] == component_ids.tolist()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_waves_bound_replication_and_preserve_links(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.standard_normal((1200, 32)))
    vectors = np.vstack([base_vectors, make_neighbours(rng, base_vectors, 0.999)])
    original_compare = embedding_dedup._compare
    rows_per_wave = []

    def spy_compare(assignments_df, plans, cosine):
        rows_per_wave.append(assignments_df.count())
        return original_compare(assignments_df, plans, cosine)

    monkeypatch.setattr(embedding_dedup, "_compare", spy_compare)
    df = documents(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    rows = sorted(find_embedding_duplicates(df, wave_copies=2).collect())
    expected_links, component_ids = brute_force_dedup(vectors)
    assert [row.n_links for row in rows] == expected_links.tolist()
    assert [row.component_id for row in rows] == component_ids.tolist()
    assert len(rows_per_wave) > 1 and max(rows_per_wave) <= 2.5 * len(vectors)


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_embeddings * 2))
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (None, [1e-320, 0.0]),
    ]
    rows += [
        (30, [1.0, 0.0, 0.0]),
        (31, [2.0, 0.0, 0.1]),
        (40, [-1.0, 0.0]),
        (41, [0.0, 1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 40, 41]]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    result = find_embedding_duplicates(documents(spark, rows, EMBEDDING_SCHEMA))
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)


def test_handles_empty_input(spark):
    assert (
        find_embedding_duplicates(documents(spark, [], EMBEDDING_SCHEMA)).collect()
        == []
    )
