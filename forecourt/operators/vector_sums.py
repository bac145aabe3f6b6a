"""Sum long vectors by ``key``. They are packed as binary, which Spark shuffles without decoding."""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Maximum number of rows to unpack at a time.
SLICE_ROWS = 2048

Batches = Iterator[pa.RecordBatch]


def slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch.slice(start, SLICE_ROWS) for start in range(0, len(batch), SLICE_ROWS)
        )


def pack(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as a binary value of packed doubles."""
    num_rows, width = matrix.shape
    buffers = (
        8 * width * np.arange(num_rows + 1, dtype=np.int32),
        matrix.astype(float).ravel(),
    )
    return pa.Array.from_buffers(
        pa.binary(), num_rows, [None, *map(pa.py_buffer, buffers)]
    )


def unpack_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Deserialize packed vectors into a read-only matrix. Nulls become rows of zeros."""
    filled = vectors.fill_null(bytes(8 * width)).cast(pa.large_binary())
    _, offsets, data = filled.buffers()
    start = np.frombuffer(offsets, np.int64, 1, 8 * filled.offset)[0]
    return np.frombuffer(data, float, len(filled) * width, start).reshape(-1, width)


def partial_sums_by_key(
    keys: np.ndarray, matrix: np.ndarray, column_name: str
) -> pa.RecordBatch:
    """Pre-aggregate rows into one packed vector per key, as input for ``sum_vectors_by_key``."""
    return _to_batch(*_totals(keys, matrix), {column_name: matrix.shape[1]})


def sum_vectors_by_key(df: DataFrame, **widths: int) -> DataFrame:
    """Sum vector columns by ``key``. ``widths`` maps each column name to its vector length.

    Rows are summed incrementally, so there is no limit on the number of rows per key.
    """
    sorted_df = df.select("key", *widths).repartition("key").sortWithinPartitions("key")
    schema = ", ".join(["key long", *(f"{name} binary" for name in widths)])
    return sorted_df.mapInArrow(partial(_sum_sorted_batches, widths), schema)


def _sum_sorted_batches(widths: Mapping[str, int], batches: Batches) -> Batches:
    keys = np.zeros(0, np.int64)
    totals = np.zeros((0, sum(widths.values())))
    for batch in slice_batches(batches):
        vectors = np.hstack(
            [unpack_vectors(batch[name], width) for name, width in widths.items()]
        )
        # Carry over the last key's total, since its rows may continue in the next slice.
        keys, totals = _totals(
            np.append(keys[-1:], batch["key"]), np.vstack([totals[-1:], vectors])
        )
        yield _to_batch(keys[:-1], totals[:-1], widths)
    yield _to_batch(keys[-1:], totals[-1:], widths)


def _totals(keys: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    width = matrix.shape[1]
    flat_indices = (key_indices[:, None] * width + np.arange(width)).ravel()
    return unique_keys, np.bincount(flat_indices, matrix.ravel()).reshape(
        len(unique_keys), width
    )


def _to_batch(
    keys: np.ndarray, matrix: np.ndarray, widths: Mapping[str, int]
) -> pa.RecordBatch:
    columns = np.split(matrix, np.cumsum(list(widths.values()))[:-1], axis=1)
    return pa.record_batch(
        [pa.array(keys, pa.int64()), *map(pack, columns)], ["key", *widths]
    )
