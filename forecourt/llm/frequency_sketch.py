"""Approximate frequencies of hashed values, in a fixed-size sketch that fits in task memory."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.arrays import Ragged
from forecourt.llm.workers import Batches, map_batches

PAGES, PAGE_CELLS = 128, 1 << 16

# A task buffers about this many values before emitting partial counts.
MAX_BUFFERED_VALUES = 1 << 22

# A level is a log-scaled count that fits in one byte, with this many steps per doubling.
LEVELS_PER_DOUBLING = 7

_PAGE_SCHEMA = "page int, cells binary, counts binary"


@dataclass(frozen=True)
class FrequencySketch:
    """Log-scaled counts per hash cell. Collisions can only overestimate a value's frequency."""

    levels: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "FrequencySketch":
        """Build a sketch from all values in a DataFrame with a single array column."""
        partial_counts = map_batches(df, _count_cells, _PAGE_SCHEMA)
        merged = map_batches(
            partial_counts.repartition("page"), _merge_pages, "page int, levels binary"
        )
        levels = np.zeros((PAGES, PAGE_CELLS), np.uint8)
        for page, page_levels in merged.collect():
            levels[page] = np.frombuffer(page_levels, np.uint8)
        return cls(levels.ravel())

    def levels_of(self, hashes: np.ndarray) -> np.ndarray:
        return self.levels[_hashes_to_cells(hashes)]


def _hashes_to_cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 24) % (PAGES * PAGE_CELLS)


def _count_cells(batches: Batches) -> Batches:
    buffer = []
    for batch in batches:
        buffer.append(
            _hashes_to_cells(Ragged.of_lists(batch[0]).values).astype(np.uint32)
        )
        if sum(map(len, buffer)) >= MAX_BUFFERED_VALUES:
            yield _to_pages(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _to_pages(np.concatenate(buffer))


def _to_pages(cells: np.ndarray) -> pa.RecordBatch:
    """Return one row per page with the offsets and counts of its non-empty cells."""
    cells, counts = np.unique(cells, return_counts=True)
    pages, starts = np.unique(cells // PAGE_CELLS, return_index=True)
    packed = (
        Ragged(values, np.append(starts, len(cells))).to_binary().cast(pa.binary())
        for values in ((cells % PAGE_CELLS).astype(np.uint16), counts.astype(np.uint32))
    )
    return pa.record_batch(
        [pages.astype(np.int32), *packed], ["page", "cells", "counts"]
    )


def _merge_pages(batches: Batches) -> Batches:
    counts_by_page = defaultdict(lambda: np.zeros(PAGE_CELLS, np.int64))
    for row in (row for batch in batches for row in batch.to_pylist()):
        cells = np.frombuffer(row["cells"], np.uint16)
        counts_by_page[row["page"]][cells] += np.frombuffer(row["counts"], np.uint32)
    for page, counts in counts_by_page.items():
        levels = (
            (LEVELS_PER_DOUBLING * np.log2(counts.clip(1)))
            .clip(0, 255)
            .astype(np.uint8)
        )
        yield pa.record_batch(
            {"page": pa.array([page], pa.int32()), "levels": [levels.tobytes()]}
        )
