"""Test that processing long texts in windows does not change any results."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forecourt.llm import jobs
from forecourt.llm.kneser_ney import KneserNey
from forecourt.llm.language_id import LanguageIdentifier, _extract_ngrams
from forecourt.llm.maxent import MaxEnt, WordClasses, tokenize
from forecourt.llm.sentence_pieces import SentencePieceCodec
from forecourt.llm.shingle_sets import Shingler
from forecourt.llm.text_statistics import compute_text_counts
from forecourt.llm.texts import CHARACTER_BOUNDARY, WORD_BOUNDARY, iter_windows
from forecourt.llm.token_counts import TokenCounter
from forecourt.llm.vocabularies import resolve_tokenizer_path
from forecourt.llm.word_encoder import WordEncoder
from tests.llm.support import SYLLABLES, generate_text, make_edge_case_texts

SHORT_EDGE_CASE_TEXTS = [text for text in make_edge_case_texts(150) if len(text) < 200]
TEXTS = [
    *SHORT_EDGE_CASE_TEXTS[:30],
    "x ".join(SHORT_EDGE_CASE_TEXTS),
    "",
    ". ".join(SHORT_EDGE_CASE_TEXTS),
    "7 " * 40 + "a",
    "",
]


@pytest.fixture
def tiny_windows(monkeypatch):
    monkeypatch.setattr("forecourt.llm.texts.WINDOW_BYTES", 5)
    monkeypatch.setattr("forecourt.llm.sentence_pieces.IDS_SPELLED_AT_ONCE", 3)
    monkeypatch.setattr("forecourt.llm.text_statistics.PHRASES_AT_ONCE", 7)
    monkeypatch.setattr("forecourt.llm.maxent.BATCH_TOKENS", 3)


@pytest.fixture(scope="module")
def identifier():
    models = {}
    for language in SYLLABLES:
        [(codes, ngrams)] = _extract_ngrams(
            pa.array([generate_text(random.Random(0), 500, language)]), 4
        )
        models[language] = KneserNey.estimate(ngrams, np.bincount(codes.values))
    return LanguageIdentifier(4, models, dict.fromkeys(models, 5.0))


@pytest.mark.parametrize("seam", [CHARACTER_BOUNDARY, WORD_BOUNDARY])
@pytest.mark.parametrize("texts", [TEXTS, [""], []])
def test_windows_concatenate_to_original_texts(tiny_windows, seam, texts):
    windows = [
        window.to_pylist()
        for window in iter_windows(pa.array(["before", *texts])[1:], seam)
    ]
    assert list(map("".join, zip(*windows))) == texts
    assert (len(windows) > 100) == (texts is TEXTS)


def test_windowed_token_counts_match_library(tiny_windows):
    path = resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
    expected = Tokenizer.from_file(path).encode_batch(TEXTS, add_special_tokens=False)
    counts = TokenCounter(path).count(pa.array(TEXTS))["n_tokens"]
    assert counts.tolist() == [len(encoding.ids) for encoding in expected]


def test_windowed_packing_token_ids_match_library(tiny_windows):
    path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    expected = Tokenizer.from_file(path).encode_batch(TEXTS, add_special_tokens=False)
    ids = WordEncoder(path).encode(pa.array(TEXTS)).to_lists()
    assert ids.to_pylist() == [encoding.ids for encoding in expected]


def test_windowed_sentencepiece_round_trip_matches_library(tiny_windows):
    path = resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL)
    tokenizer = SentencePieceProcessor(model_file=path)
    result = SentencePieceCodec(path).round_trip(pa.array(TEXTS))
    assert result["ids"].to_pylist() == (expected := tokenizer.encode(TEXTS))
    assert result["decoded"].to_pylist() == [tokenizer.decode(ids) for ids in expected]


def test_cross_entropies_are_independent_of_window_size(identifier, request):
    expected = pa.table(identifier._judge(pa.array(TEXTS))).to_pylist()
    request.getfixturevalue("tiny_windows")
    actual = pa.table(identifier._judge(pa.array(TEXTS))).to_pylist()
    assert actual == list(map(pytest.approx, expected))


def test_shingles_span_window_boundaries(request):
    expected = Shingler(5).sets(pa.array(TEXTS)).to_lists()
    request.getfixturevalue("tiny_windows")
    assert Shingler(5).sets(pa.array(TEXTS)).to_lists() == expected


def test_quality_statistics_are_independent_of_window_size(request):
    expected = pa.table(compute_text_counts(pa.array(TEXTS)))
    request.getfixturevalue("tiny_windows")
    assert pa.table(compute_text_counts(pa.array(TEXTS))) == expected
    assert expected["n_repeat_words"][-2].as_py() == 40


def test_contexts_span_batch_boundaries(request):
    words = tokenize(pa.array(TEXTS))
    classes = WordClasses(
        words.distinct, np.full(len(words.distinct), 0.5 / len(words.distinct))
    )
    model = MaxEnt.untrained(classes, hash_bits=12)
    hashes = words.hashed()
    model.weights[:] = np.random.default_rng(0).standard_normal(model.weights.shape)
    subclasses = classes.subclasses(hashes.values)
    expected = model.context_gain(hashes, subclasses)
    request.getfixturevalue("tiny_windows")
    assert model.context_gain(hashes, subclasses) == pytest.approx(expected, abs=1e-5)


def test_peak_memory_stays_below_text_size(identifier, monkeypatch):
    monkeypatch.setattr("forecourt.llm.texts.WINDOW_BYTES", 10_000)
    text = pa.array([generate_text(random.Random(0), 1000) * 300])
    for compute in (
        identifier._judge,
        TokenCounter(resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)).count,
    ):
        compute(text)
        tracemalloc.start()
        compute(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes < text.nbytes
