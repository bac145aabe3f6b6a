"""Helpers that parallelize expensive per-row work and avoid recomputing it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_GROUP_BYTES = 128 * 1024 * 1024


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables; very large if Spark has no statistics."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def repartition_small_scan(
    df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Repartition a small scan that would leave most cores idle. Larger scans are not shuffled.

    ``filter_fn`` is applied before repartitioning.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    busy_cores = df.rdd.getNumPartitions()
    if cores < 2 * busy_cores <= 2 * cores and (num_files := len(df._jdf.inputFiles())):
        # Spark creates more splits than row groups for small files; the extra splits are empty.
        busy_cores = max(num_files, estimate_source_bytes(df) // ROW_GROUP_BYTES)
    return (
        filter_fn(df).repartition(cores) if 2 * busy_cores <= cores else filter_fn(df)
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    Generator output is never inlined.
    """
    return df.select("*", F.explode_outer(F.array(expr)).alias(name))
