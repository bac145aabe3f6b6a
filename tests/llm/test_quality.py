import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.monotone_trees import FlatTrees
from forecourt.llm.quality import QualityFilter
from forecourt.llm.text_statistics import COUNT_COLUMNS, compute_text_counts
from tests.llm.support import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
    make_edge_case_texts,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_quality_examples(rng, count):
    """Yield (id, text, label) rows of clean text and text corrupted in one of three ways."""
    corruptions = [
        lambda t: t.replace(" ", " | "),
        lambda t: t.replace(" ", "### "),
        str.upper,
    ]
    for key in range(count):
        text = generate_text(rng, rng.randint(60, 200))
        is_clean = key % 3 > 0
        yield key, text if is_clean else rng.choice(corruptions)(text), int(is_clean)


@pytest.fixture(scope="module")
def trained(spark):
    rows = list(make_quality_examples(random.Random(0), 300))
    labels = [(key, label) for key, _, label in rows] + [
        (None, 1),
        (1, None),
        (9999, 0),
        (2, 1),
    ]
    documents_df = documents(
        spark, [row[:2] for row in rows] + make_edge_case_documents()
    )
    return QualityFilter.fit(
        documents_df, documents(spark, labels, LABEL_SCHEMA), sample_size=200
    )


@pytest.mark.parametrize("seed", range(3))
def test_text_counts_match_brute_force(seed):
    rng = random.Random(seed)
    fragments = ["a", "a ", "b ", "A ", "é| ", "\n", "\n", " \r\n", " "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(500 * seed)
    ]
    texts += make_edge_case_texts(200) if seed else [""]
    counts = compute_text_counts(pa.array(texts))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(brute_force, texts)
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + 2 * features[:, 0] - 2 * features[:, 1] > 0.5
    )
    trees = FlatTrees.fit(features, labels, [1, -1, 0])

    def probability_deltas(feature):
        grid = np.repeat(features[:100], 50, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 50), 100)
        return np.diff(trees.probability(grid).reshape(100, 50))

    assert probability_deltas(0).min() >= -1e-12 and probability_deltas(0).max() > 0
    assert probability_deltas(1).max() <= 1e-12 and probability_deltas(1).min() < 0
    assert probability_deltas(2).min() < 0 < probability_deltas(2).max()
    unconstrained = FlatTrees.fit(features[:2000], labels[:2000], [0, 0, 0])
    assert (
        (unconstrained.probability(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.9


def test_classifies_unseen_documents_correctly(spark, trained):
    rows = list(make_quality_examples(random.Random(1), 200))
    scored_rows = trained.judge(
        documents(spark, rows, "doc_id long, text string, good int")
    ).collect()
    assert all(
        row.kept == bool(row.good) and not row.base_failed for row in scored_rows
    )


def test_handles_edge_case_rows_and_empty_input(spark, trained):
    rows = make_edge_case_documents()
    scored_df = trained.judge(documents(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS, "kept"
    )
    expected = [
        (key, *brute_force(text), len(split_words(text)) >= 50) for key, text in rows
    ]
    assert to_sorted_tuples(scored_df.collect()) == to_sorted_tuples(expected)
    assert trained.judge(documents(spark, [])).collect() == []


def test_falls_back_to_exact_rule_thresholds_without_labels(spark):
    def make_text(num_distinct, num_repeated):
        return " ".join([*map(str, range(num_distinct)), *["again"] * num_repeated])

    df = documents(
        spark,
        enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)]
        ),
    )
    scored_df = QualityFilter.fit(df, documents(spark, [], LABEL_SCHEMA)).judge(df)
    assert sorted(scored_df.select("doc_id", "base_failed", "kept").collect()) == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_flat_scoring_matches_recursive_tree_traversal():
    rng = np.random.default_rng(4)
    features = rng.integers(0, 12, (400, 3)).astype(float)
    labels = features[:, 0] - features[:, 1] + rng.normal(0, 2, 400) > 0
    trees = FlatTrees.fit(features, labels, [1, -1, 0])

    def leaf_value(node, row):
        if trees.left[node] == node:
            return trees.value[node]
        goes_right = row[trees.feature[node]] > trees.threshold[node]
        return leaf_value(trees.left[node] + goes_right, row)

    margins = [sum(leaf_value(root, row) for root in trees.roots) for row in features]
    assert trees.probability(features) == pytest.approx(
        [1 / (1 + math.exp(-m)) for m in margins]
    )
