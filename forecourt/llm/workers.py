"""Helpers for running vectorised Python on executors in blocks of bounded size.

Worker memory scales with the block size, or with the longest single text if that is larger.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.shipping import distribute_package

BLOCK_BYTES = 1024 * 1024
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to ``BLOCK_BYTES`` if unset, and ship the package to executors."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, BLOCK_BYTES)
    distribute_package(spark)


def blocks(values: pa.Array) -> Iterator[pa.Array]:
    """Split a batch of strings or lists into slices of about ``BLOCK_BYTES`` each."""
    num_blocks = round(values.nbytes / BLOCK_BYTES)
    bounds = [0, len(values)]
    if num_blocks > 1:
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        cumulative_sizes = np.cumsum(length_func(values).fill_null(0).to_numpy() + 1)
        bounds += np.searchsorted(
            cumulative_sizes,
            np.arange(1, num_blocks) * cumulative_sizes[-1] // num_blocks,
        ).tolist()
    bounds = sorted(set(bounds))
    return (values[start:stop] for start, stop in zip(bounds, bounds[1:]))


def make_block_udf(
    spark: SparkSession, compute: Callable[[pa.Array], dict[str, object]], fields: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``compute`` per block and returns a struct of ``fields``.

    ``compute`` is broadcast with the model it is bound to, so each worker deserializes it once.
    """
    configure_arrow_batch_size(spark)
    broadcast_func = spark.sparkContext.broadcast(compute)
    schema = StructType.fromDDL(fields)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in blocks(batch):
                columns = broadcast_func.value(block)
                yield pa.StructArray.from_arrays(
                    [columns[name] for name in schema.names], schema.names
                )

    return F.arrow_udf(apply, schema)


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], fields: str
) -> DataFrame:
    """Stream each partition through ``work``, which is broadcast along with its bound state."""
    configure_arrow_batch_size(rows.sparkSession)
    broadcast_func = rows.sparkSession.sparkContext.broadcast(work)
    return rows.mapInArrow(lambda batches: broadcast_func.value(batches), fields)


@contextmanager
def mapped_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], fields: str
) -> Iterator[DataFrame]:
    """Like ``map_batches``, but destroy the broadcast on exit, for use in iterative jobs.

    The result is valid only inside the ``with`` block. Every node stores broadcasts as files, so
    keeping one model per iteration would fill its disk.
    """
    configure_arrow_batch_size(rows.sparkSession)
    broadcast_func = rows.sparkSession.sparkContext.broadcast(work)
    try:
        yield rows.mapInArrow(lambda batches: broadcast_func.value(batches), fields)
    finally:
        broadcast_func.destroy()
