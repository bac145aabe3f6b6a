"""Exact percentiles for groups that are too large for one task.

Spark's ``percentile`` collects all distinct values of a group in one buffer. Here, each pass only
counts values into ordered buckets; the cumulative count identifies the buckets containing the
target ranks, and the next pass splits only those. Two passes resolve a group of millions of
values, and three handle any realistic size. Only bucket counts are shuffled, and the number of
buckets per group has a fixed upper bound.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import LookupTable, estimate_total_bytes
from forecourt.sources.scratch import checkpoint

# The first pass uses buckets 1/256 wide on a log scale; later passes split a bucket evenly.
LOG_BUCKETS_PER_UNIT = 256
BUCKETS_PER_SPLIT = 65536

PositionsFn = Callable[[Column, Column], Sequence[Column]]

_BUCKET_AGGREGATES = ("count(value) AS size", "min(value) AS low", "max(value) AS high")
_IS_RESOLVED = "low = high OR size <= 2"


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per key with a linearly interpolated quantile for each named probability.

    Nulls are ignored, and keys with no values are omitted.
    """

    def get_positions(non_null_count: Column, _total_count: Column) -> list[Column]:
        return [(non_null_count - 1) * float(p) for p in probabilities.values()]

    result = get_values_at_positions(df, keys, value_col, get_positions)
    return result.select(
        *keys,
        *[result["values"][i].alias(name) for i, name in enumerate(probabilities)],
    )


def get_values_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions_fn: PositionsFn,
    split_cells: int = BUCKETS_PER_SPLIT,
) -> DataFrame:
    """Return the ``values`` at zero-based fractional positions in each key's sorted values.

    ``positions_fn`` receives the key's non-null count and total row count, which are also
    returned as ``present`` and ``total``. Keys must not be null and values must not be NaN.
    """
    values_df = df.select(*keys, F.col(value_col).cast("double").alias("value"))
    positions = F.array(*positions_fn(F.col("present"), F.col("total"))).cast(
        "array<double>"
    )
    buckets = _build_initial_buckets(values_df, keys, positions)
    resolved_dfs = []
    while True:
        buckets = checkpoint(buckets)
        unresolved_df = buckets.where(f"NOT ({_IS_RESOLVED})")
        max_bucket_size, size_bytes = unresolved_df.agg(
            F.max("size"), estimate_total_bytes(unresolved_df)
        ).first()
        if max_bucket_size is None:
            break
        resolved_dfs.append(buckets.where(_IS_RESOLVED))
        buckets = _split_buckets(
            values_df, keys, LookupTable(unresolved_df, size_bytes), split_cells
        )
        if max_bucket_size <= split_cells:
            break
    return _interpolate(
        reduce(DataFrame.unionByName, resolved_dfs, buckets), keys, positions
    )


def _build_initial_buckets(
    values_df: DataFrame, keys: Sequence[str], positions: Column
) -> DataFrame:
    bucket = F.expr(
        f"floor(signum(value) * log1p(abs(value)) * {LOG_BUCKETS_PER_UNIT}) AS cell"
    )
    buckets = values_df.groupBy(*keys, bucket).agg(
        *map(F.expr, ("count(*) AS rows", *_BUCKET_AGGREGATES))
    )
    running_window = Window.partitionBy(*keys).orderBy("cell")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts_df = buckets.withColumns(
        {
            "present": F.sum("size").over(group_window),
            "total": F.sum("rows").over(group_window),
            "before": F.sum("size").over(running_window) - F.col("size"),
        }
    )
    ranks = F.flatten(
        F.transform(positions, lambda pos: F.array(F.floor(pos), F.ceil(pos)))
    )
    return _select_buckets_with_ranks(
        counts_df.withColumn("ranks", F.array_distinct(ranks)), keys
    )


def _split_buckets(
    values_df: DataFrame, keys: Sequence[str], parents: LookupTable, split_cells: int
) -> DataFrame:
    """Split each parent bucket evenly, or by distinct value if it has at most ``split_cells`` rows."""
    in_range_df = parents.join_to(values_df, keys, "inner").where(
        "value BETWEEN low AND high"
    )
    equal_width_expr = f"floor((value - low) / (high - low) * {split_cells})"
    bucket = F.expr(f"if(size <= {split_cells}, value, {equal_width_expr}) AS cell")
    parent_columns = ("present", "total", "before", "ranks")
    buckets = in_range_df.groupBy(*keys, *parent_columns, bucket).agg(
        *map(F.expr, _BUCKET_AGGREGATES)
    )
    parent_window = Window.partitionBy(*keys, "before").orderBy("cell")
    rank_offset = F.col("before") + F.sum("size").over(parent_window) - F.col("size")
    return _select_buckets_with_ranks(buckets.withColumn("before", rank_offset), keys)


def _select_buckets_with_ranks(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    ranks_in_bucket = "filter(ranks, r -> r >= before AND r < before + size) AS ranks"
    count_columns = ("present", "total", "before", "size")
    return buckets.selectExpr(
        *keys, *count_columns, "low", "high", ranks_in_bucket
    ).where("size(ranks) > 0")


def _interpolate(
    buckets: DataFrame, keys: Sequence[str], positions: Column
) -> DataFrame:
    """Interpolate each position from the resolved buckets, using at most two ranks per position."""
    entries = "transform(ranks, r -> struct(r, if(r = before, low, high)))"
    values_by_rank = F.expr(
        f"map_from_entries(flatten(collect_list({entries}))) AS by_rank"
    )

    def value_at(position: Column) -> Column:
        lower = F.element_at("by_rank", F.floor(position))
        upper = F.element_at("by_rank", F.ceil(position))
        interpolated = lower + (upper - lower) * (position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(interpolated)

    grouped_df = buckets.groupBy(*keys, "present", "total").agg(values_by_rank)
    return grouped_df.select(
        *keys, "present", "total", F.transform(positions, value_at).alias("values")
    )
