"""Join strategies that handle data skew."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import quoted
from forecourt.operators.bloom import BloomFilter
from forecourt.operators.partitioning import get_shuffle_partitions
from forecourt.sources.scratch import checkpoint

# Session config key for the broadcast threshold, compared with the estimated size in bytes.
BROADCAST_LIMIT_SETTING = "spark.forecourt.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Keys below this fraction of the rows are left to AQE, which splits skewed partitions.
HOT_KEY_SHARE = 0.005
MAX_SALTS = 1024

# Fixed per-value overhead in size estimates, added to any variable-length content.
VALUE_BYTES = 16


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for an upper bound on the uncompressed size of ``df``."""
    size_exprs = [str(VALUE_BYTES * len(df.columns))]
    for name, dtype in df.dtypes:
        if dtype == "string":
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(
                f"coalesce(4L * octet_length(to_json({quoted(name)})), 0)"
            )
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


@dataclass(frozen=True)
class LookupTable:
    """The materialised lookup side of a join, with a size bound and only a few rows per key."""

    rows: DataFrame
    byte_bound: int

    @classmethod
    def of(cls, df: DataFrame) -> "LookupTable":
        """Checkpoint ``df`` and estimate its size."""
        return cls.of_stored(checkpoint(df))

    @classmethod
    def of_stored(cls, df: DataFrame) -> "LookupTable":
        """Estimate the size of a DataFrame that is cheap to rescan, without checkpointing it."""
        return cls(df, df.agg(estimate_total_bytes(df)).first()[0])

    @property
    def is_empty(self) -> bool:
        return self.byte_bound == 0

    @property
    def is_small(self) -> bool:
        limit = self.rows.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
        return self.byte_bound <= int(limit or DEFAULT_BROADCAST_LIMIT)

    def subset(self, transform: Callable[[DataFrame], DataFrame]) -> "LookupTable":
        """Apply a filter, projection or rename.

        The size bound remains valid, so it is only recomputed if it exceeds the broadcast threshold.
        """
        df = transform(self.rows)
        return (
            LookupTable(df, self.byte_bound)
            if self.is_small
            else LookupTable.of_stored(df)
        )

    def keys(self, key_cols: Sequence[str]) -> "LookupTable":
        """Select only the key columns, which can often be broadcast when the full rows cannot."""
        return self.subset(lambda df: df.select(*key_cols))

    def bloom_filter(self, keys: Sequence[str]) -> BloomFilter | None:
        """Build a Bloom filter for keys too large to broadcast, or return None if they exceed its capacity."""
        max_rows = self.byte_bound // (VALUE_BYTES * len(self.rows.columns))
        return BloomFilter.of(self.rows, keys, max_rows)

    def narrow(self, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter ``facts`` by this table's keys without a shuffle; false positives may remain."""
        key_lookup = self.keys(keys)
        if key_lookup.is_small:
            return key_lookup.join_to(facts, keys, "left_semi")
        bloom = key_lookup.bloom_filter(keys)
        return bloom.candidates(facts) if bloom else facts

    def join_to(
        self, facts: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join to ``facts``, broadcasting this table if it is small to avoid a shuffle.

        Otherwise use a salted join, or a plain join if ``facts`` is streaming.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.rows), list(keys), how)
        if facts.isStreaming:
            return facts.join(self.rows, list(keys), how)
        return salted_join(facts, self.rows, keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two large DataFrames (inner, left, semi or anti), salting the hot keys in ``facts``.

    Only lookup rows with hot keys are replicated. The salt is derived from the input partition ID,
    so it is stable across task retries. Hot key detection scans the fact keys two extra times, so
    ``facts`` should be materialised.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    hot_keys = _find_hot_keys(facts.selectExpr(f"{key_hash} AS key"))
    if not hot_keys:
        return facts.join(lookup, list(keys), how)
    is_hot = F.expr(f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_keys)})")
    num_salts = min(get_shuffle_partitions(facts), MAX_SALTS)
    fact_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_facts = facts.withColumn("_salt", fact_salt)
    return salted_facts.join(
        lookup.withColumn("_salt", lookup_salt), [*keys, "_salt"], how
    ).drop("_salt")


def _find_hot_keys(key_hashes: DataFrame) -> list[int]:
    """Return the keys that occur more than once and in at least ``HOT_KEY_SHARE`` of the rows.

    ``freqItems`` yields a bounded set of candidates; exact counts then remove its false positives.
    """
    if not (candidates := key_hashes.freqItems(["key"], HOT_KEY_SHARE).first()[0]):
        return []
    candidate_key = F.expr(
        f"if(key IN ({', '.join(f'{value}L' for value in candidates)}), key, NULL)"
    )
    counts = dict(key_hashes.groupBy(candidate_key.alias("key")).count().collect())
    min_count = max(2, HOT_KEY_SHARE * sum(counts.values()))
    return [key for key in candidates if counts[key] >= min_count]


def build_bitset_filter(
    keys_df: DataFrame, key_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps rows whose integer ``key_col`` value is in ``keys_df``.

    The keys are encoded as an exact bitset with one row per 64-bit word. For dense keys such as
    row numbers, the bitset can still be broadcast when the key list is far too large.
    """
    word_index = f"shiftright(bigint({key_col}), 6)"
    bit_mask = f"shiftleft(1L, int({key_col} & 63))"
    words = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    bitset = LookupTable.of(words)

    def apply_filter(df: DataFrame) -> DataFrame:
        joined = bitset.join_to(
            df.withColumn("_word", F.expr(word_index)), ["_word"], "inner"
        )
        return joined.where(f"(_bits & {bit_mask}) != 0").drop("_word", "_bits")

    return apply_filter


def with_membership_flag(
    facts: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each fact's key exists in ``members``.

    The fact keys prefilter the scan of ``members``. If they can be broadcast, neither side is shuffled.
    """
    fact_keys = LookupTable.of(facts.select(key).distinct())
    member_keys = fact_keys.narrow(members.select(key), [key])
    membership_lookup = LookupTable(
        member_keys.distinct().withColumn(flag_col, F.lit(True)), fact_keys.byte_bound
    )
    return membership_lookup.join_to(facts, [key]).fillna({flag_col: False})
