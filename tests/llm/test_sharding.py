import math
import struct
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forecourt.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    get_physical_plan,
)


@pytest.mark.parametrize("size", [1, 2, 5, 17, 64, 1025])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=7)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.position(F.col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.number(F.col("position"))
    ).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_is_invertible_for_a_trillion_rows(spark):
    permutation = FeistelPermutation(10**12 + 1)
    ids_df = spark.range(10**12 - 99, 10**12 + 1)
    permuted_df = ids_df.withColumn("position", permutation.position(F.col("id")))
    for row in permuted_df.withColumn(
        "back", permutation.number(F.col("position"))
    ).collect():
        assert 0 <= row.position <= 10**12 and row.back == row.id


def reference_feistel_position(index, size, seed):
    """Permute a single index using a six-round Feistel network with cycle walking."""

    def round_function(round_key, half):
        hashed = 42
        for part in (
            struct.pack("<i", seed),
            struct.pack("<i", round_key),
            struct.pack("<q", half),
        ):
            hashed = xxh64_intdigest(part, hashed)
        return hashed - (hashed >> 63 << 64)

    radix = math.ceil(math.sqrt(size))
    while True:
        left, right = divmod(index, radix)
        for round_key in range(6):
            left, right = right, (left + round_function(round_key, right)) % radix
        if (index := left * radix + right) < size:
            return index


def test_shards_and_slots_match_reference_feistel_network(spark):
    keys = sorted(key * 7919 % 1000 for key in range(290))
    sharded_df = assign_shards(
        documents(spark, [(key, "text") for key in keys]), shards=7, seed=3
    )
    expected = [
        (key, n, *divmod(reference_feistel_position(n, 290, seed=3), 7))
        for n, key in enumerate(keys)
    ]
    assert (
        sorted(sharded_df.select("doc_id", "row_number", "slot", "shard").collect())
        == expected
    )


def test_shards_are_balanced_shuffled_and_deterministic(spark):
    rows = [(key, "same") for key in range(1000)] + make_edge_case_documents()

    def collect_assignments(rows, seed):
        sharded_df = assign_shards(documents(spark, rows), 7, seed=seed)
        assert "Python" not in get_physical_plan(sharded_df)
        return to_sorted_tuples(
            sharded_df.select("doc_id", "text", "key", "shard", "slot").collect()
        )

    baseline = collect_assignments(rows, 0)
    assert to_sorted_tuples(row[:3] for row in baseline) == to_sorted_tuples(
        (*row, "extra") for row in rows
    )
    assert sorted(7 * slot + shard for *_, shard, slot in baseline) == list(
        range(len(rows))
    )
    key_slot_pairs = np.array(
        [(key, slot) for key, text, _, _, slot in baseline if text == "same"]
    )
    assert abs(np.corrcoef(key_slot_pairs.T)[0, 1]) < 0.1
    assert collect_assignments(rows[::-1], 0) == baseline
    assert collect_assignments(rows, 1) != baseline


def test_shard_files_are_sorted_by_slot(spark, output_dir):
    write_shards(assign_shards(spark.range(100), 3, key="id"), output_dir)
    for shard, count in enumerate([34, 33, 33]):
        files = sorted(Path(output_dir).glob(f"shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(count))


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
