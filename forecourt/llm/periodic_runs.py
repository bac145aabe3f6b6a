"""Detect and collapse consecutively repeated passages, as in spam and looping model output.

In a run of period q, a long span of words matches the span q positions later. It is therefore
enough to probe each period with a stride equal to the minimum match length, about n log n probes
for n words. Longest common extension (LCE) queries on a grammar of the text then extend each probe
exactly in both directions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import Ragged, concat_ranges
from forecourt.llm.frames import sanitize_text, with_struct_fields
from forecourt.llm.recompression import Grammar
from forecourt.llm.texts import Words
from forecourt.llm.workers import make_block_udf

PROBE_BATCH_SIZE = 1 << 18

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


@dataclass(frozen=True)
class RunFinder:
    """Finds periodic runs in a block of texts using a single shared grammar."""

    min_words: int
    min_repeats: int

    def describe(self, texts: pa.Array) -> dict[str, object]:
        words = Words.split(texts)
        codes = words.codes
        starts, lengths, periods = self.find(codes)

        offsets = np.searchsorted(starts, codes.offsets)
        local_starts = starts - np.repeat(codes.offsets[:-1], np.diff(offsets))
        runs = pa.StructArray.from_arrays([local_starts, lengths, periods], _RUN_FIELDS)

        size = len(codes.values) + 1
        opened, closed = (
            np.bincount(starts + shift, minlength=size) for shift in (periods, lengths)
        )
        collapsed = codes.keep(np.cumsum(opened - closed)[:-1] == 0)
        collapsed_words = pa.LargeListArray.from_arrays(
            collapsed.offsets, words.distinct.take(collapsed.values)
        )
        return {
            "n_words": codes.lengths,
            "runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
            "collapsed": pc.binary_join(
                collapsed_words, pa.scalar(" ", words.distinct.type)
            ),
        }

    def find(self, texts: Ragged) -> np.ndarray:
        """Return each run's start in the block, length and period, sorted by start and period."""
        # Unique sentinels around each text stop extensions at the text boundaries.
        sentinels = texts.values.max(initial=0) + 1 + np.arange(len(texts) + 1)
        symbols = np.insert(texts.values, texts.offsets, sentinels)
        runs = [np.zeros((3, 0), np.int64)]
        forward = Grammar.of(symbols)
        backward = forward.mirrored()
        for rows, positions, periods in self._probes(texts):
            shifted = positions + rows + 1
            if not len(
                hits := np.flatnonzero(symbols[shifted] == symbols[shifted + periods])
            ):
                continue
            shifted = shifted[hits]
            positions = positions[hits]
            periods = periods[hits]
            right_lce = forward.extensions(shifted, shifted + periods)
            left_lce = backward.extensions(
                len(symbols) - shifted, len(symbols) - shifted - periods
            )
            # When several probes hit the same run, only the first emits it.
            min_match = self._least_stretch(periods)
            emit = (left_lce < min_match) & (left_lce + right_lce >= min_match)
            runs.append(
                np.stack(
                    [positions - left_lce, left_lce + right_lce + periods, periods]
                )[:, emit]
            )
        return _deduplicate_runs(np.concatenate(runs, axis=1))

    def _least_stretch(self, periods: np.ndarray) -> np.ndarray:
        """Return how many consecutive words must match the word one period later."""
        return np.maximum(self.min_words, self.min_repeats * periods) - periods

    def _probes(
        self, texts: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text index, position and period of each probe, in bounded batches."""
        max_periods = texts.lengths // self.min_repeats
        rows = np.repeat(np.arange(len(texts)), max_periods)
        periods = concat_ranges(1, max_periods)
        strides = self._least_stretch(periods)
        counts = (texts.lengths[rows] - periods) // strides
        batch_bounds = (
            np.flatnonzero(np.diff(np.cumsum(counts) // PROBE_BATCH_SIZE)) + 1
        )
        for batch in np.split(np.arange(len(rows)), batch_bounds):
            indices = np.repeat(batch, counts[batch])
            positions = (
                texts.offsets[rows[indices]]
                + concat_ranges(1, counts[batch]) * strides[indices]
                - 1
            )
            yield rows[indices], positions, periods[indices]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep only the smallest period for each span, since its multiples match the same span."""
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return np.ascontiguousarray(runs[:, np.lexsort((runs[2], runs[0]))])


def find_periodic_runs(
    documents: DataFrame,
    min_words: int = 6,
    min_repeats: int = 4,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` (the text with each run reduced to one period).

    Words are split on ASCII whitespace and indexed from 0. A run has a ``start``, a ``length`` and
    its smallest ``period``. It covers at least ``min_words`` words and ``min_repeats`` periods, and
    cannot be extended in either direction. Runs may overlap or nest, and are sorted by start, then
    period. ``collapsed`` drops every word past the first period of any run and joins the rest with
    single spaces.

    Null or blank text has no runs and collapses to an empty string. Very long texts are searched
    whole, using about 200 bytes of memory per word. Rows are processed independently without a
    shuffle, so duplicates are preserved and empty input produces empty output. Existing columns
    with the output names are overwritten.
    """
    if min_repeats < 2:
        raise ValueError("a run needs at least two repeats")
    finder = RunFinder(min_words, min_repeats)
    runs_udf = make_block_udf(documents.sparkSession, finder.describe, _RESULT_SCHEMA)
    return with_struct_fields(documents, runs_udf(sanitize_text(text_col)))


def most_repeated_run(runs_col: str = "runs") -> Column:
    """Return the run with the highest exact length / period, the first on ties, or null if none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs_col, F.get(runs_col, 0), pick_more_repeated)
