import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.arrays import Ragged, hash_columns
from forecourt.llm.lm_scoring import LanguageModel, num_gradient_tasks
from forecourt.llm.maxent import CURVATURE, FAN_OUT, PRIOR_PRECISION, RARE_SUBCLASS
from forecourt.llm.texts import hash_strings
from tests.llm.support import (
    ascii_lower,
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def tokens(text):
    return [*split_words(ascii_lower(text)), None]


def make_patterned_texts(rng, num_docs):
    """Yield (doc_id, text) rows where each word is usually determined by the word two positions back."""
    for doc_id in range(num_docs):
        word_ids = [rng.randrange(20), rng.randrange(20)]
        while len(word_ids) < 100:
            step = 7 if rng.random() < 0.9 else rng.randrange(20)
            word_ids.append((word_ids[-2] + step) % 20)
        yield doc_id, " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        documents(spark, make_patterned_texts(random.Random(0), 400)), hash_bits=14
    )


def test_counts_and_baseline_are_exact_with_small_broadcast_vocabulary(
    spark, no_broadcast
):
    rng = random.Random(0)
    train_rows = [
        (doc_id, generate_text(rng, 50).title()) for doc_id in range(30)
    ] + make_edge_case_documents()[:7]
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    model = LanguageModel.fit(
        documents(spark, train_rows), hash_bits=12, frequent_words=20
    )
    assert model.train_tokens == counts.total() and 0 < len(model.scorer.counts) <= 20

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        return doc_id, len(token_counts), sum(map(bool, token_counts)), base_score

    rows = [*train_rows[:5], *make_edge_case_documents()]
    scored_rows = to_sorted_tuples(model.score(documents(spark, rows)).collect())
    for actual, expected in zip(
        scored_rows,
        to_sorted_tuples(compute_expected_row(*row) for row in rows),
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=1e-9
        )
        assert -math.inf < actual[4] < 0


def test_context_lowers_held_out_perplexity_and_noise_scores_worse(spark, model):
    rng = random.Random(1)
    text = " ".join(text for _, text in make_patterned_texts(rng, 10))
    shuffled_text = " ".join(rng.sample(text.split(), 1000))
    rows = enumerate([text, shuffled_text, generate_text(rng, 1000)])
    patterned, shuffled, out_of_vocab = sorted(
        model.score(documents(spark, rows)).collect()
    )
    assert patterned.base_score == pytest.approx(shuffled.base_score)
    assert (
        patterned.score
        > 0.5 * patterned.base_score
        > shuffled.score
        > out_of_vocab.score
    )


def test_conditional_subclass_probabilities_sum_to_one(model):
    maxent = model.scorer.maxent
    subclasses = np.flatnonzero(maxent.classes.masses)
    first_words = Ragged(
        np.zeros(len(subclasses), np.int64), np.arange(len(subclasses) + 1)
    )
    gains = maxent.context_gain(first_words, subclasses)
    assert np.abs(gains).max() > 0.01
    assert (maxent.classes.masses[subclasses] * 10**gains).sum() == pytest.approx(
        1, rel=1e-5
    )


def reference_softmax_decisions(classes, weights, text):
    """Yield (weight row indices, probabilities, target) for both softmax levels of each token."""
    hashes = hash_strings(pa.array([token or "" for token in tokens(text)]))
    padded = np.r_[-1, -1, hashes][:, None]
    hash_bits = len(weights).bit_length() - 1
    for second_last, last, subclass in zip(
        padded, padded[1:], classes.subclasses(hashes)
    ):
        contexts = enumerate([(last,), (last, second_last), (second_last,)])
        base_rows = [
            int(hash_columns(seed, *words)[0]) >> 64 - hash_bits
            for seed, words in contexts
        ]
        outer, inner = divmod(int(subclass), FAN_OUT)
        for softmax_index, target in (0, outer), (1 + outer, inner):
            weight_rows = [(row + softmax_index) % len(weights) for row in base_rows]
            unnormalized = classes.priors[softmax_index] * np.exp(
                sum(weights[row].astype(float) for row in weight_rows)
            )
            yield weight_rows, unnormalized / unnormalized.sum(), target


def test_gradient_steps_and_scores_match_reference_implementation(spark):
    rng = random.Random(2)
    df = documents(
        spark, [(doc_id, generate_text(rng, 40)) for doc_id in range(12)] + [(12, None)]
    )
    model = LanguageModel.fit(df, hash_bits=10, steps=2)
    classes = model.scorer.maxent.classes
    unigrams = model.scorer.unigrams
    train_rows = df.selectExpr(
        "text", "pmod(xxhash64(coalesce(text, '')), 2) AS step"
    ).collect()

    weights, residual_sums = np.zeros((1024, FAN_OUT)), np.zeros((1024, 1))
    for step in range(2):
        gradient = np.zeros_like(weights)
        for text in (row.text for row in train_rows if row.step == step):
            for weight_rows, probabilities, target in reference_softmax_decisions(
                classes, weights, text
            ):
                for row in weight_rows:
                    gradient[row] += np.eye(FAN_OUT)[target] - probabilities
                    residual_sums[row] += 1 - probabilities[target]
        weights += gradient / (PRIOR_PRECISION + CURVATURE * residual_sums)
    assert model.scorer.maxent.weights == pytest.approx(weights, abs=1e-5)

    text, counts = generate_text(rng, 40), Counter(
        word for row in train_rows for word in tokens(row.text)
    )
    expected = sum(
        math.log10(p[target])
        for _, p, target in reference_softmax_decisions(classes, weights, text)
    )
    for word in tokens(text):
        (subclass,) = classes.subclasses(hash_strings(pa.array([word or ""])))
        unigram_prob = (
            unigrams.of_known(counts[word]) if counts[word] else unigrams.of_unknown
        )
        expected += math.log10(unigram_prob / classes.masses[subclass])
    assert model.score(documents(spark, [(1, text)])).first().score == pytest.approx(
        expected, 1e-5
    )


def test_scores_are_independent_of_partitioning_and_broadcast_vocabulary(spark):
    word_ids = np.random.default_rng(0).zipf(1.05, (200, 1000))
    df = documents(
        spark, enumerate(" ".join(f"w{n}" for n in text) for text in word_ids)
    )
    baseline_model = LanguageModel.fit(df.repartition(1), hash_bits=12, steps=3)
    partitioned_model = LanguageModel.fit(
        df.repartition(64), hash_bits=12, steps=3, frequent_words=100_000
    )
    assert (
        len(partitioned_model.scorer.counts)
        <= 100_000
        < len(baseline_model.scorer.counts)
    )
    assert partitioned_model.scorer.maxent.classes.masses[RARE_SUBCLASS] > 0.1
    baseline_scores, partitioned_scores = (
        dict(m.score(df).select("doc_id", "score").collect())
        for m in (baseline_model, partitioned_model)
    )
    assert baseline_scores == pytest.approx(partitioned_scores, rel=1e-7)


@pytest.mark.parametrize(
    ("step_tokens", "partitions", "expected"),
    [(0, 0, 1), (100, 64, 1), (10_000, 1, 3), (10**6, 1, 8), (10**9, 499.5, 500)],
)
def test_num_gradient_tasks_scales_with_token_count(step_tokens, partitions, expected):
    assert (
        num_gradient_tasks(step_tokens, partitions, cores=8, weight_rows=1024)
        == expected
    )


def test_fit_removes_intermediate_weights_from_disk(spark):
    def get_temp_dir_bytes():
        return sum(
            file.stat().st_size for file in Path(spark.sparkContext._temp_dir).iterdir()
        )

    df = documents(spark, make_patterned_texts(random.Random(3), 20))
    bytes_before = get_temp_dir_bytes()
    model = LanguageModel.fit(df, hash_bits=16, steps=3)
    assert get_temp_dir_bytes() - bytes_before < model.scorer.maxent.weights.nbytes


def test_handles_empty_input(spark):
    untrained_model = LanguageModel.fit(documents(spark, []), hash_bits=10)
    assert untrained_model.score(documents(spark, [])).collect() == []
    row = untrained_model.score(documents(spark, [(1, "two words")])).first()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score <= 0
