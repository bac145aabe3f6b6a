import json
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from forecourt.llm import byte_pairs, jobs, texts
from forecourt.llm.byte_pairs import MergeQueue, BpeCodec, decode_bpe, encode_bpe
from forecourt.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    get_physical_plan,
    make_edge_case_texts,
)


@pytest.fixture(
    scope="module", params=[jobs.PACKING_TOKENIZER, jobs.COUNTING_TOKENIZER]
)
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return BpeCodec(path)


def round_trip_with_library(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_merge_queue_matches_naive_bpe():
    rng = random.Random(0)
    pairs = rng.sample([(left, right) for left in range(6) for right in range(6)], 20)
    merges = [(*pair, rng.randrange(6)) for pair in pairs]
    queue = MergeQueue(merges)
    for _ in range(2000):
        word = rng.choices(range(3), k=rng.randint(0, 12))
        actual = queue.apply(word)
        while candidates := [
            (pairs.index(p), pos) for pos, p in enumerate(pairwise(word)) if p in pairs
        ]:
            rank, pos = min(candidates)
            word[pos : pos + 2] = [merges[rank][2]]
        assert actual == word


@pytest.mark.parametrize("window_bytes", [300, texts.WINDOW_BYTES])
def test_round_trip_matches_library_on_edge_case_texts(
    codec, library, monkeypatch, window_bytes
):
    monkeypatch.setattr(texts, "WINDOW_BYTES", window_bytes)
    edge_cases = [
        *make_edge_case_texts(3000),
        "<|ENDOFTEXT|> a",
        "没有空格的长文。" * 3000,
    ]
    result = codec.round_trip(pa.array(edge_cases))
    actual = list(zip(result["ids"].to_pylist(), result["decoded"].to_pylist()))
    assert actual == [round_trip_with_library(library, text) for text in edge_cases]


def test_encode_matches_library_across_code_points_with_small_cache(
    codec, library, monkeypatch
):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_WORDS", 10)
    samples = [f"{char}a A{char}{char}, {char}'" for char in map(chr, range(0x500))]
    assert codec.encode(pa.array(samples))["ids"].to_pylist() == [
        round_trip_with_library(library, text)[0] for text in samples
    ]


def test_decode_matches_library_on_random_ids(codec, library):
    rng = random.Random(0)
    id_pool = [*range(90, 260), 49_406, 49_407, 50_256, 60_000]
    id_lists = [rng.choices(id_pool, k=rng.randint(0, 6)) for _ in range(3000)]
    decoded = codec.decode(pa.array(id_lists))["decoded"]
    assert decoded.to_pylist() == library.decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_handles_edge_case_rows(spark, path, library):
    rows = make_edge_case_documents()
    result = decode_bpe(encode_bpe(documents(spark, rows), path), path)
    expected = [
        (doc_id, *round_trip_with_library(library, text)) for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        result.select("doc_id", "ids", "decoded").collect()
    ) == to_sorted_tuples(expected)


def test_encode_handles_empty_input_and_does_not_shuffle(spark, path):
    result = encode_bpe(spark.range(0).selectExpr("string(id) AS text"), path)
    assert result.collect() == []
    assert "Exchange" not in get_physical_plan(result)


def test_decode_skips_null_and_unknown_ids(codec, library):
    decoded = codec.decode(pa.array([None, [], [None], [-1, 70, None, 2**40, 71]]))[
        "decoded"
    ]
    assert decoded.to_pylist() == ["", "", "", library.decode([70, 71])]


def test_rejects_tokenizer_with_prepend_normalizer(path, tmp_path):
    config = json.loads(Path(path).read_bytes()) | {
        "normalizer": {"type": "Prepend", "prepend": "x"}
    }
    (tmp_path / "prefixing.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="between blanks"):
        BpeCodec(str(tmp_path / "prefixing.json"))
