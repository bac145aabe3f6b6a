import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from forecourt.llm.kneser_ney import ALPHABET_SIZE, KneserNey, suffix_hashes
from forecourt.llm.language_id import LanguageIdentifier
from tests.llm.support import (
    SYLLABLES,
    documents,
    perturb_text,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def make_labelled_documents(rng, num_docs, num_words):
    languages = rng.choices(list(SYLLABLES), k=num_docs)
    return [
        (doc_id, generate_text(rng, num_words, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = make_labelled_documents(random.Random(0), 150, 60)
    rows += [
        (None, rows[0][1], rows[0][2]),
        rows[1],
        (500, None, "mute"),
        (501, "text", None),
    ]
    return LanguageIdentifier.fit(
        documents(spark, rows, LABELLED_SCHEMA), documents_per_language=30
    )


def test_probabilities_match_interpolated_kneser_ney_and_sum_to_one():
    symbols = random.Random(0).choices(range(5), [9, 5, 3, 1, 1], k=150)
    counts = Counter(zip(symbols, symbols[1:], symbols[2:]))
    model = KneserNey.estimate(np.array(list(counts)), np.array(list(counts.values())))
    ngrams = list(np.ndindex(6, 6, 6))
    expected = [reference_probability(counts, ngram) for ngram in ngrams]
    assert 2 ** -model.bits(suffix_hashes(np.array(ngrams))) == pytest.approx(
        expected, rel=1e-5
    )
    continuations = np.array([(0, 1, symbol) for symbol in range(ALPHABET_SIZE)])
    assert (2 ** -model.bits(suffix_hashes(continuations))).sum() == pytest.approx(
        1, rel=1e-5
    )


def reference_ngrams(text):
    """Return left-padded character 4-grams, collapsing each run of non-letters to one space."""
    symbols = "   " + re.sub(r"[\W\d_]+", " ", text.lower()).lstrip()
    return [symbols[start : start + 4] for start in range(len(symbols) - 3)]


def test_predictions_match_reference_cross_entropies(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, generate_text(rng, 8, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 4)
    ]
    counts = {language: Counter() for language in SYLLABLES}
    for _, text, language in rows:
        counts[language].update(reference_ngrams(text))
    texts = ["  Skyr, 12 FJOLD!", "mariña skha\tмир", "Жива ко... que", "zzz"]
    model = LanguageIdentifier.fit(documents(spark, rows, LABELLED_SCHEMA))
    for row in model.identify(documents(spark, enumerate(texts))).collect():
        entropies = {
            language: np.mean(
                [
                    -math.log2(reference_probability(ngram_counts, g))
                    for g in reference_ngrams(row.text)
                ]
            )
            for language, ngram_counts in counts.items()
        }
        assert row.lang_pred == min(entropies, key=entropies.get)
        assert row.cross_entropy == pytest.approx(min(entropies.values()), rel=1e-5)


def test_identifies_minority_language_under_heavy_class_imbalance(spark):
    code_points = np.random.default_rng(0).integers(
        0x4E00, 0x9F00, (1000, 2700), dtype="<u4"
    )
    rows = [
        (doc_id, text.tobytes().decode("utf-32-le"), "huge")
        for doc_id, text in enumerate(code_points)
    ]
    minority_row = (1000, generate_text(random.Random(0), 200), "north")
    model = LanguageIdentifier.fit(
        documents(spark, [*rows, minority_row], LABELLED_SCHEMA)
    )
    row = model.identify(documents(spark, [minority_row], LABELLED_SCHEMA)).first()
    assert (row.lang_pred, row.rejected) == ("north", False)


def test_unseen_texts_are_identified_and_accepted(spark, identifier):
    predictions_df = identifier.identify(
        documents(
            spark, make_labelled_documents(random.Random(1), 200, 12), LABELLED_SCHEMA
        )
    )
    for row in predictions_df.collect():
        assert row.lang_pred == row.lang and not row.rejected and 0.5 <= row.score <= 1


def test_out_of_distribution_texts_get_known_label_but_are_rejected(spark, identifier):
    ood_texts = [
        "the weather was dreadful throughout the week",
        "这是一段中文",
        "qxzj wpfk zzxq",
    ]
    for row in identifier.identify(documents(spark, enumerate(ood_texts))).collect():
        assert row.lang_pred in SYLLABLES and row.rejected and 0 <= row.score < 0.5


def test_duplicates_in_training_data_do_not_cause_false_rejections(spark):
    rng = random.Random(3)
    rows = make_labelled_documents(rng, 150, 60)
    base_text = generate_text(rng, 200)
    duplicates = [
        (1000 + n, perturb_text(rng, base_text, n % 2), "north") for n in range(150)
    ]
    model = LanguageIdentifier.fit(documents(spark, rows + duplicates, LABELLED_SCHEMA))
    held_out_df = documents(
        spark, make_labelled_documents(rng, 200, 12), LABELLED_SCHEMA
    )
    assert model.identify(held_out_df).where("rejected OR lang_pred != lang").isEmpty()


def test_handles_edge_case_rows(spark, identifier):
    rows = [*make_edge_case_documents(), (1, "12 + 3 ́")]
    result = identifier.identify(documents(spark, rows)).collect()
    assert to_sorted_tuples(row[:2] for row in result) == to_sorted_tuples(rows)
    for row in result:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.cross_entropy, row.score) == ("und", None, 0)
            assert row.rejected
        elif len(row.text) > 100:
            assert row.lang_pred == "north" and not row.rejected
    assert identifier.identify(documents(spark, [])).collect() == []


def test_breaks_ties_alphabetically_and_predicts_und_without_labels(spark):
    def fit_and_predict(rows):
        identifier = LanguageIdentifier.fit(documents(spark, rows, LABELLED_SCHEMA))
        row = identifier.identify(documents(spark, [(1, "same text")])).first()
        return row.lang_pred, row.rejected

    assert fit_and_predict([(1, "same text", "b"), (2, "same text", "a")]) == (
        "a",
        False,
    )
    assert fit_and_predict([]) == ("und", False)
