"""A blocked Bloom filter for key sets that are too large to broadcast directly.

The bitset is a small table with one row per page of 64-bit words. Pages are built with a bitwise OR
aggregate, so partial aggregation caps each task's shuffle output at the size of the bitset. All bits
for a key fall in one word, so a membership test needs one broadcast lookup and no Python UDF.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import quoted
from forecourt.sources.scratch import checkpoint

# Spark config key for the maximum bitset size in bytes. The default suits about 20 million keys.
SIZE_LIMIT_SETTING = "spark.forecourt.bloomBytes"
DEFAULT_SIZE_LIMIT = 32 * 1024 * 1024

PAGE_WORDS = 32
BYTES_PER_KEY = 2
BITS_SET_PER_KEY = 5

# Above this many keys per byte, the filter saturates and nearly every row passes.
MAX_KEYS_PER_BYTE = 4


@dataclass(frozen=True)
class BloomFilter:
    """A key filter with no false negatives, and under 1% false positives unless its size is capped."""

    keys: Sequence[str]
    page_count: int
    pages: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], max_keys: int
    ) -> "BloomFilter | None":
        """Build a filter sized for ``max_keys``, or return None if it would saturate at the size limit."""
        max_bytes = int(
            df.sparkSession.conf.get(SIZE_LIMIT_SETTING, None) or DEFAULT_SIZE_LIMIT
        )
        if max_keys > MAX_KEYS_PER_BYTE * max_bytes:
            return None
        page_count = math.ceil(
            min(BYTES_PER_KEY * max_keys + 1, max_bytes) / (8 * PAGE_WORDS)
        )
        word_aggs = ", ".join(
            f"bit_or(if(_word = {word}, _bits, 0))" for word in range(PAGE_WORDS)
        )
        positions_df = _with_bit_positions(
            df.select(*map(quoted, keys)), keys, page_count
        )
        pages_df = positions_df.groupBy("_page").agg(
            F.expr(f"array({word_aggs}) AS _words")
        )
        return cls(keys, page_count, checkpoint(pages_df))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys may be in the filter, without a shuffle."""
        return self._tested(df, passing=True)

    def strangers(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are definitely not in the filter."""
        return self._tested(df, passing=False)

    def _tested(self, df: DataFrame, passing: bool) -> DataFrame:
        positions_df = _with_bit_positions(df, self.keys, self.page_count)
        joined_df = positions_df.join(F.broadcast(self.pages), "_page", "left")
        might_contain = F.expr("(_words[_word] & _bits) <=> _bits")
        return joined_df.where(might_contain == passing).select(
            *map(quoted, df.columns)
        )


def _with_bit_positions(
    df: DataFrame, keys: Sequence[str], page_count: int
) -> DataFrame:
    """Add each key's page index, word index and bitmask.

    Keys are hashed as strings, so equal integers of different widths get the same hash.
    """
    key_exprs = ", ".join(f"string({quoted(key)})" for key in keys)
    bit_exprs = (
        f"shiftleft(1L, shiftright(_pattern, {6 * n}) & 63)"
        for n in range(BITS_SET_PER_KEY)
    )
    hashed_df = df.selectExpr(
        "*", f"xxhash64({key_exprs}) AS _hash", f"hash({key_exprs}) AS _pattern"
    )
    return hashed_df.selectExpr(
        "*",
        f"pmod(_hash div {PAGE_WORDS}, {page_count}) AS _page",
        f"int(pmod(_hash, {PAGE_WORDS})) AS _word",
        f"{' | '.join(bit_exprs)} AS _bits",
    )
