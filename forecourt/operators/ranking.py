"""Skew-tolerant deduplication and ranking that avoid sending all of a key's rows to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import ColumnOrName, named, quoted
from forecourt.sources.scratch import checkpoint


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by ``order``, with the key's row count in ``count_as`` if set.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    return _deduplicate_by_key(rows, keys, order, count_as, F.min_by)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key by ``order``; otherwise like ``first_per_key``."""
    return _deduplicate_by_key(rows, keys, order, count_as, F.max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None,
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_columns = ", ".join(
        quoted(name) for name in rows.columns if name not in keys
    )
    selected_row = agg_fn(F.expr(f"struct({non_key_columns})"), F.struct(*order)).alias(
        "_winner"
    )
    counts = {count_as: F.count("*")} if count_as else {}
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *named(counts))
        .select(*keys, "_winner.*", *counts)
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a limit on ``row_number`` within each task before the shuffle, so a hot key
    sends at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a one-based row number for keys (or a whole table) too large for one task.

    The rows are range-partitioned and sorted. Each partition numbers its own rows and is offset
    by the sizes of the preceding partitions, so the only window runs over one row per partition.
    """
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed_df.groupBy(*keys, "_range").agg(
        F.count("*").alias("size"), F.max("_id").alias("last_id")
    )
    last_row_number = F.sum("size").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = partition_stats.select(
        *keys, "_range", (last_row_number - F.col("last_id")).alias("_shift")
    )
    if not keys:
        # There is only one offset per partition, so broadcast them to avoid another shuffle.
        offsets = F.broadcast(offsets)
    return indexed_df.join(offsets, [*keys, "_range"]).select(
        *rows.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sums: Mapping[str, str],
    span: int = 100_000,
) -> DataFrame:
    """Add running totals per key, ordered by the numeric ``order_col``.

    ``sums`` maps each output name to the column to sum. One window runs within each bucket of
    width ``span`` and another over the bucket totals, so no task holds all rows of a key.
    """
    bucketed_df = rows.withColumn("_span", F.floor(F.col(order_col) / span))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = bucketed_df.groupBy(*keys, "_span").agg(
        *named({n: F.sum(c) for n, c in sums.items()})
    )
    offsets = offsets.withColumns(
        {name: F.zeroifnull(F.sum(name).over(preceding_window)) for name in sums}
    )
    bucket_window = Window.partitionBy(*keys, "_span").orderBy(order_col)
    totals = {
        name: F.col(name) + F.sum(column).over(bucket_window)
        for name, column in sums.items()
    }
    return bucketed_df.join(offsets, [*keys, "_span"]).select(
        *rows.columns, *named(totals)
    )
