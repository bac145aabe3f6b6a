import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from forecourt.llm import jobs, merge_transducer, workers
from forecourt.llm.token_counts import TokenCounter, count_tokens
from forecourt.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    make_edge_case_texts,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)


def count_tokens_with_library(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [len(encoding.ids) for encoding in encodings]


def test_counts_match_reference_tokenizer_on_edge_cases(path):
    texts = make_edge_case_texts(5000)
    counts = TokenCounter(path).count(pa.array(texts))["n_tokens"]
    assert counts.tolist() == count_tokens_with_library(path, texts)


def test_counts_are_unaffected_by_block_size_and_transition_cache_eviction(
    path, monkeypatch
):
    monkeypatch.setattr(merge_transducer, "MAX_TRANSITIONS", 50)
    monkeypatch.setattr(workers, "BLOCK_BYTES", 2000)
    texts = make_edge_case_texts(500)
    counter = TokenCounter(path)
    counts_by_block = [
        counter.count(block)["n_tokens"] for block in workers.blocks(pa.array(texts))
    ]
    assert len(counts_by_block) > 5
    assert [
        count for counts in counts_by_block for count in counts
    ] == count_tokens_with_library(path, texts)


def test_handles_edge_case_rows_and_empty_input(spark, path):
    ids, texts = zip(*(rows := make_edge_case_documents()))
    counts_df = count_tokens(documents(spark, rows), path).select(
        "doc_id", "n_tokens", "`a.b`"
    )
    expected = count_tokens_with_library(path, [text or "" for text in texts])
    assert to_sorted_tuples(counts_df.collect()) == to_sorted_tuples(
        zip(ids, expected, ["extra"] * len(ids))
    )
    assert count_tokens(documents(spark, []), path).collect() == []


def test_invalid_utf8_is_decoded_as_replacement_characters(spark, path):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert [
        count_tokens(invalid_df, path).select("n_tokens").first()[0]
    ] == count_tokens_with_library(path, ["a�b"])


def test_rejects_unsupported_pre_tokenizer():
    with pytest.raises(ValueError, match="byte-level pattern"):
        TokenCounter(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
