import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from forecourt.llm import jobs, merging
from forecourt.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_pieces,
    encode_pieces,
)
from forecourt.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    make_edge_case_texts,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.mark.parametrize("longest_in_rounds", [1, 512, 10_000])
def test_round_based_and_heap_merging_match_sentencepiece(
    path, library, monkeypatch, longest_in_rounds
):
    monkeypatch.setattr(merging, "LONGEST_WORD_IN_ROUNDS", longest_in_rounds)
    texts = make_edge_case_texts(3000)
    result = SentencePieceCodec(path).round_trip(pa.array(texts))
    assert result["ids"].to_pylist() == (expected := library.encode(texts))
    assert result["decoded"].to_pylist() == [library.decode(ids) for ids in expected]


def test_decoding_arbitrary_ids_matches_sentencepiece(path, library):
    rng = random.Random(0)
    # Unknown, control, space and word pieces, plus byte pieces that may not form valid UTF-8.
    candidate_ids = [0, 1, 2, 35, 259, 272, 28705, 132, 153, 172, 198, 229, 243]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(5000)]
    decoded = SentencePieceCodec(path).decode(pa.array(id_lists))["decoded"]
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_edge_case_rows_round_trip(spark, path, library):
    rows = make_edge_case_documents()
    result_df = decode_pieces(encode_pieces(documents(spark, rows), path), path)
    expected = [(key, library.encode(text or ""), text or "") for key, text in rows]
    assert to_sorted_tuples(
        result_df.select("doc_id", "ids", "decoded").collect()
    ) == to_sorted_tuples(expected)
    assert encode_pieces(documents(spark, []), path).collect() == []


def test_decodes_null_and_out_of_vocabulary_ids(spark, path, library):
    rows = [(1, None), (2, []), (3, [None]), (4, [-1, 32_000])]
    decoded_df = decode_pieces(
        documents(spark, rows, "n long, list array<int>"), path, "list"
    )
    unknown_text = library.decode([library.unk_id()])
    assert dict(decoded_df.select("n", "decoded").collect()) == {
        1: "",
        2: "",
        3: unknown_text,
        4: 2 * unknown_text,
    }
