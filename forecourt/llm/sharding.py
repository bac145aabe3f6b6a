"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import quoted
from forecourt.operators.ranking import with_row_number
from forecourt.sources.scratch import stage

FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of the integers 0 to ``size - 1``, built from column expressions.

    The network's domain is ``size`` rounded up to a perfect square. Out-of-range results are
    handled by cycle walking: the network is reapplied until the value is back in range.
    """

    size: int
    seed: int = 0

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def position(self, row_number: Column) -> Column:
        """Return the shuffled position of a row number."""
        return self._walk(row_number, backwards=False)

    def number(self, position: Column) -> Column:
        """Return the row number at a shuffled position (the inverse permutation)."""
        return self._walk(position, backwards=True)

    def _walk(self, start: Column, backwards: bool) -> Column:
        def apply_step(value: Column, _: Column) -> Column:
            return F.when(value < self.size, value).otherwise(
                self._network(value, backwards)
            )

        def cycle_walk(permuted: Column) -> Column:
            # A cycle visits each out-of-range value at most once, so this many steps always suffice.
            steps = F.sequence(F.lit(0), F.lit(self._side**2 - self.size))
            return F.when(permuted < self.size, permuted).otherwise(
                F.aggregate(steps, permuted, apply_step)
            )

        return F.transform(
            F.array(self._network(start.cast("long"), backwards)), cycle_walk
        )[0]

    def _network(self, value: Column, backwards: bool) -> Column:
        modulus = F.lit(self._side).cast("long")

        def apply_round(value: Column, key: Column) -> Column:
            left = F.call_function("div", value, modulus)
            right = value % modulus
            mask = F.pmod(
                F.xxhash64(F.lit(self.seed), key, left if backwards else right), modulus
            )
            if backwards:
                return F.pmod(right - mask, modulus) * modulus + left
            return right * modulus + (left + mask) % modulus

        round_keys = sorted(range(FEISTEL_ROUNDS), reverse=backwards)
        return F.aggregate(F.lit(round_keys), value, apply_round)


def assign_shards(
    df: DataFrame, shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``row_number`` (from 0, in key order), ``shard`` and ``slot`` (consecutive from 0).

    Shard sizes differ by at most one row. Shard and slot depend only on the row number, row count
    and seed, regardless of input partitioning: ``slot * shards + shard`` is the row number's
    position under ``FeistelPermutation``.

    Null keys sort first. Ties on the key are broken by a content hash, and duplicate rows each get
    their own slot. Empty input produces empty output. Existing columns with the three output names
    are overwritten.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    row_struct = F.struct(*map(quoted, df.drop("row_number", "shard", "slot").columns))
    staged_df = stage(
        df.select(
            row_struct.alias("row"),
            F.col(quoted(key)).alias("key"),
            F.xxhash64(F.to_json(row_struct)).alias("content"),
            # Break ties between identical rows so that any number of them can be range-partitioned.
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    numbered_df = with_row_number(staged_df, [], ["key", "content", "copy"], "from_one")
    row_number = F.col("from_one") - 1
    position = FeistelPermutation(staged_df.count(), seed).position(row_number)
    return numbered_df.select(
        "row", row_number.alias("row_number"), position.alias("position")
    ).select(
        "row.*",
        "row_number",
        (F.col("position") % shards).cast("int").alias("shard"),
        F.call_function("div", F.col("position"), F.lit(shards)).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one Parquet directory per shard. Reading its files in name order gives slot order.

    Rows are range-partitioned by shard and slot, so multiple tasks can write a large shard.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
