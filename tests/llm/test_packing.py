import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm import jobs
from forecourt.llm.conversations import build_conversation_examples
from forecourt.llm.packing import (
    SequenceLimits,
    Piece,
    fill_sequences,
    pack_examples,
    span,
)
from forecourt.llm.vocabularies import resolve_tokenizer_path
from forecourt.llm.word_encoder import WordEncoder
from tests.llm.support import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
    make_edge_case_texts,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_pieces(pieces, key, order):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order]):
        groups[piece[key]].append(piece)
    for group in groups.values():
        offsets = [0, *accumulate(piece.length for piece in group)]
        assert [piece[order] for piece in group] == offsets[:-1]
    return groups


def decode_token_ids(pieces):
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()


def test_token_ids_match_reference_tokenizer_on_edge_cases(path, encode):
    code_point_texts = [
        f"{chr(code_point)}a{chr(code_point)}," for code_point in range(0x41, 0x460)
    ]
    texts = make_edge_case_texts(3000) + code_point_texts
    encoded = WordEncoder(path).encode(pa.array(texts)).to_lists()
    assert encoded.to_pylist() == list(map(encode, texts))


def test_dot_product_heuristic_pairs_complementary_examples():
    def make_piece(loss_tokens):
        return Piece(loss_tokens, 50, 0, np.zeros(50), np.arange(50) < loss_tokens)

    pool = [make_piece(5)] * 4 + [make_piece(45)] * 4
    sequences = fill_sequences(
        pool, SequenceLimits(tokens=100, segments=4, loss_tokens=50), None
    )
    assert [[piece.key for piece in sequence] for sequence in sequences] == [
        [45, 5]
    ] * 4


def reference_packing(demands, limits):
    """Pack examples with a non-vectorized implementation of the dot-product heuristic."""
    weights = [
        sum(column) / len(demands) / limit
        for column, limit in zip(zip(*demands), limits)
    ]

    def alignment_score(index):
        dimensions = zip(demands[index], remaining, limits, weights)
        return sum(
            weight * demand / limit * free / limit
            for demand, free, limit, weight in dimensions
        )

    pending, sequences = list(range(len(demands))), []
    while pending:
        remaining, sequence = limits, []
        while candidates := [
            n for n in pending if all(map(int.__le__, demands[n], remaining))
        ]:
            sequence.append(best := max(candidates, key=alignment_score))
            pending.remove(best)
            remaining = [
                free - demand for free, demand in zip(remaining, demands[best])
            ]
        sequences.append(sequence)
    return sequences


@pytest.mark.parametrize("limits", [(400, 4, 250), (400, 50, 400), (900, 3, 200)])
def test_packing_matches_reference_implementation(limits):
    rng = random.Random(0)
    demands = [
        (size, 1, rng.randint(1, size)) for size in rng.sample(range(1, 200), 80)
    ]
    pool = [
        Piece(key, size, 0, np.zeros(size), np.arange(size) < loss_tokens)
        for key, (size, _, loss_tokens) in enumerate(demands)
    ]
    sequences = fill_sequences(pool, SequenceLimits(*limits), None)
    assert [
        [piece.key for piece in sequence] for sequence in sequences
    ] == reference_packing(demands, limits)


def test_documents_are_packed_losslessly_with_little_padding(spark, encode):
    rng = random.Random(0)
    rows = [(key, generate_text(rng, rng.randint(1, 300))) for key in range(1500)]
    rows += dict(make_edge_case_documents()).items()
    pieces = jobs.pack_documents(documents(spark, rows)).collect()
    by_document = group_pieces(pieces, "doc_id", "start")
    assert {key: decode_token_ids(group) for key, group in by_document.items()} == {
        key: [*encode(text), 2] for key, text in rows
    }
    lengths = [
        len(decode_token_ids(group))
        for group in group_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(lengths) <= 4096
    assert sum(lengths) > 0.998 * 4096 * (len(lengths) - 1)
    assert to_sorted_tuples(
        jobs.pack_documents(documents(spark, rows[::-1])).collect()
    ) == to_sorted_tuples(pieces)


@pytest.mark.parametrize("max_gap", [None, 0])
def test_instruction_packing_respects_all_sequence_limits(spark, path, encode, max_gap):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=200, segments=4, loss_tokens=70)
    # Synthetic prompts and answers.
    rows = [
        (key, *(generate_text(rng, rng.randint(0, 25)) for _ in "pa"))
        for key in range(300)
    ]
    rows.append((300, None, None))
    examples_df = documents(spark, rows, "doc_id long, prompt string, answer string")
    spans = F.array(span("prompt", bears_loss=False), span("answer"))
    pieces = pack_examples(examples_df, spans, path, 2, limits, max_gap).collect()
    for group in group_pieces(pieces, "sequence_id", "offset").values():
        assert len(group) <= 4 and len(decode_token_ids(group)) <= 200
        assert sum(piece.loss_tokens for piece in group) <= 70
    by_example = group_pieces(pieces, "doc_id", "start")
    for key, prompt, answer in rows:
        group, prompt_ids, answer_ids = (
            by_example[key],
            encode(prompt),
            [*encode(answer), 2],
        )
        assert decode_token_ids(group) == prompt_ids + answer_ids
        mask = b"".join(piece.loss_mask for piece in group)
        assert mask == b"\0" * len(prompt_ids) + b"\1" * len(answer_ids)
        if max_gap is None and len(mask) <= 200 and len(answer_ids) <= 70:
            assert len(group) == 1


def test_short_documents_use_minimum_number_of_sequences(spark):
    short_df = spark.range(0, 8000, 1, 1).selectExpr(
        "id AS doc_id", "'a small red car' AS text"
    )
    totals_df = jobs.pack_documents(short_df).selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    )
    assert tuple(totals_df.first()) == (40_000, 10)


def test_union_is_packed_in_multiple_partitions_in_either_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("forecourt.llm.packing.MIN_BYTES_PER_TASK", 10_000)
    for name, size in {"small": 1, "large": 1000}.items():
        df = spark.range(0, size, 1, 3).selectExpr(
            "id AS doc_id", "md5(string(id)) AS text"
        )
        df.write.parquet(str(tmp_path / name))
    small_df, large_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("small", "large")
    )
    for union_df in (small_df.union(large_df), large_df.union(small_df)):
        assert jobs.pack_documents(union_df).rdd.getNumPartitions() >= 3


def test_handles_duplicate_rows_and_empty_input(spark, encode):
    pieces = jobs.pack_documents(
        documents(spark, [(1, "twice"), (1, "twice")])
    ).collect()
    assert decode_token_ids(pieces) == 2 * [*encode("twice"), 2]
    assert jobs.pack_documents(documents(spark, [])).collect() == []


def test_conversations_are_split_into_examples_by_max_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    # Synthetic chat turns.
    turns = [
        (1, turn, ("user", "assistant")[turn % 2], f"t{turn}")
        for turn in (4, 0, 3, 1, 2)
    ]
    turns += [(None, 0, "assistant", "again")] * 2 + [(None, None, None, None)]
    examples_df = build_conversation_examples(
        documents(spark, turns, schema), max_turns=3
    )
    assert dict(examples_df.collect()) == {
        (1, 0): [("t0", False), ("t1", True), ("t2", False)],
        (1, 1): [("t3", True), ("t4", False)],
        (None, 0): [("", False), ("again", True), ("again", True)],
    }
    assert build_conversation_examples(documents(spark, [], schema)).collect() == []


def test_sample_conversations_are_packed_losslessly(spark, data_root, encode):
    data_dir = data_root / "sf0.01"
    expected = defaultdict(list)
    for turn in (
        pq.read_table(data_dir / "conversations.parquet").sort_by("turn").to_pylist()
    ):
        is_answer = turn["role"] == "assistant"
        expected[turn["conv_id"]] += [
            (token, is_answer) for token in encode(turn["text"])
        ]
    pieces = jobs.packed_conversations(spark, str(data_dir)).collect()
    assert {
        key: list(
            zip(decode_token_ids(group), b"".join(piece.loss_mask for piece in group))
        )
        for key, group in group_pieces(pieces, "conv_id", "start").items()
    } == {key: [*tokens, (2, True)] for key, tokens in expected.items()}
    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    for sequence in sequences:
        assert len(sequence) <= 16 and len(decode_token_ids(sequence)) <= 4096
        assert sum(piece.loss_tokens for piece in sequence) <= 3584
    assert len(decode_token_ids(pieces)) > 0.95 * 4096 * (len(sequences) - 1)
