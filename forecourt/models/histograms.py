"""Sparse residual histograms and histogram-based split finding."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from forecourt.models.binning import NO_SPLIT, Bins

# A node's statistics, its best split, and the statistics of the resulting left child.
SPLIT_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in "slot count total candidate left_count left_total".split()
    ]
    + [("gain", float)]
)

# Gains below this fraction of a node's score are treated as rounding error.
_TOLERANCE = 1e-12

# A tally packs a count and a total into one complex number, so one addition updates both. The
# total's low bits are stored with the count. Up to this many rows, both components remain exact
# integers below 2**53.
ROWS_PER_TALLY = 1 << 18
_LOW_BITS, _COUNT_SHIFT = 12, 30

# Computes node scores from residual totals and row counts.
ScoreFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Histogram:
    """Row counts and residual totals, sorted by the key ``slot * candidate_count + candidate``.

    A slot is a node's index within its level.
    """

    keys: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, counts: np.ndarray, totals: np.ndarray
    ) -> "Histogram":
        """Aggregate entries by key, using a table for dense keys and sorting for sparse ones."""
        if (size := int(keys.max(initial=-1)) + 1) > 3 * len(keys):
            keys, order = _sort_with_indices(keys)
            run_ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]), len(keys) - 1)
            # The cumulative sums may overflow and wrap around, but their differences stay exact.
            cumsums = (
                column.take(order).cumsum().take(run_ends)
                for column in (counts, totals)
            )
            return cls(
                keys.take(run_ends), *(np.diff(sums, prepend=0) for sums in cumsums)
            )
        dense_counts, dense_totals = np.zeros((2, size), np.int64)
        np.add.at(dense_counts, keys, counts)
        np.add.at(dense_totals, keys, totals)
        return cls.of_table(dense_counts, dense_totals)

    @classmethod
    def of_table(cls, counts: np.ndarray, totals: np.ndarray) -> "Histogram":
        keys = np.flatnonzero(counts != 0)
        return cls(keys, counts.take(keys), totals.take(keys))

    @classmethod
    def of_tallies(cls, table: np.ndarray) -> "Histogram":
        """Unpack the non-empty cells of a table of summed tallies, keyed by cell index."""
        keys = np.flatnonzero(table.imag != 0)
        sums = table.take(keys)
        high = sums.real.astype(np.int64)
        low = sums.imag.astype(np.int64)
        totals = (high << _LOW_BITS) + (low & (1 << _COUNT_SHIFT) - 1)
        return cls(keys, low >> _COUNT_SHIFT, totals)

    @classmethod
    def merged(cls, histograms: Sequence["Histogram"]) -> "Histogram":
        if len(histograms) == 1:
            return histograms[0]
        columns = zip(*((hist.keys, hist.counts, hist.totals) for hist in histograms))
        return cls.of(*map(np.concatenate, columns))

    def __getstate__(self) -> tuple[np.ndarray, ...]:
        """Serialize with delta-encoded keys and totals split into high and low 32-bit halves."""
        # Zigzag encoding moves the sign to the lowest bit, so small totals have small high halves.
        zigzag = (self.totals << 1 ^ self.totals >> 63).view(np.uint64)
        columns = np.diff(self.keys, prepend=0), self.counts, zigzag >> 32
        return *map(_downcast, columns), zigzag.astype(np.uint32)

    def __setstate__(self, columns: tuple[np.ndarray, ...]) -> None:
        key_deltas, counts, high, low = (column.astype(np.int64) for column in columns)
        self.__init__(
            np.cumsum(key_deltas), counts, (high << 31 | low >> 1) ^ -(low & 1)
        )

    def with_siblings(
        self, parent: "Histogram", sibling_slots: np.ndarray, span: int
    ) -> "Histogram":
        """Add each node's sibling, derived by subtracting the node from the ``parent`` histogram.

        ``sibling_slots`` maps each parent slot to that sibling's slot, or -1 if it has no children.
        """
        parent_slots = parent.keys // span
        slots = self.keys // span
        keys = (
            parent.keys
            + (sibling_slots - np.arange(len(sibling_slots))).take(parent_slots) * span
        )
        parent_keys = (
            self.keys
            + (np.flatnonzero(sibling_slots >= 0).take(slots >> 1) - slots) * span
        )
        parent_indices = np.searchsorted(parent.keys, parent_keys)
        counts = parent.counts.copy()
        totals = parent.totals.copy()
        counts[parent_indices] -= self.counts
        totals[parent_indices] -= self.totals
        valid_indices = np.flatnonzero((counts != 0) & (keys >= 0))
        pairs = (self.keys, keys), (self.counts, counts), (self.totals, totals)
        columns = [
            np.concatenate([column, derived.take(valid_indices)])
            for column, derived in pairs
        ]
        order = np.argsort(columns[0], kind="stable")
        return Histogram(*(column.take(order) for column in columns))

    def parts(self, span: int) -> Iterator[tuple[int, "Histogram"]]:
        """Partition into ranges of ``span`` keys, yielding each non-empty one with its index."""
        for index, part in _iter_range_slices(self.keys, span):
            yield index, Histogram(
                self.keys[part], self.counts[part], self.totals[part]
            )


def iter_tally_chunks(
    weights: np.ndarray, residuals: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices and their packed tallies, in chunks small enough to sum exactly."""
    for start in range(0, max(len(weights), 1), ROWS_PER_TALLY):
        chunk = slice(start, start + ROWS_PER_TALLY)
        counts = weights[chunk].astype(np.int64)
        totals = counts * residuals[chunk]
        packed = np.empty(len(counts), complex)
        packed.real = totals >> _LOW_BITS
        packed.imag = counts << _COUNT_SHIFT | totals & (1 << _LOW_BITS) - 1
        yield chunk, packed


@dataclass(frozen=True)
class NodeRows:
    """Per-row slots, weights and residuals. More compact than a histogram for small nodes.

    ``ranks`` and ``rare`` have one column per row, holding its ``Bins.ranks`` for the features
    sampled at its node and the split candidates of its rare features, respectively.
    """

    slots: np.ndarray
    weights: np.ndarray
    residuals: np.ndarray
    ranks: np.ndarray
    rare: np.ndarray

    @classmethod
    def merged(cls, parts: Sequence["NodeRows"]) -> "NodeRows":
        columns = zip(
            *((part.slots, part.weights, part.residuals, part.ranks) for part in parts)
        )
        max_rare = max(len(part.rare) for part in parts)
        padded = [
            np.pad(part.rare, [(0, max_rare - len(part.rare)), (0, 0)])
            for part in parts
        ]
        return cls(*map(np.hstack, columns), np.hstack(padded))

    def parts(self, span: int) -> Iterator[tuple[int, "NodeRows"]]:
        """Partition into ranges of ``span`` slots, yielding each non-empty one with its index."""
        columns = [
            _downcast(self.slots),
            self.weights,
            self.residuals,
            self.ranks,
            self.rare,
        ]
        if (part_ids := _downcast(self.slots.astype(np.uint32) // span)).any():
            order = np.argsort(part_ids, kind="stable")
            part_ids, *columns = (
                column.take(order, axis=-1) for column in (part_ids, *columns)
            )
        for index, part in _iter_range_slices(part_ids, 1):
            yield index, NodeRows(*(column[..., part] for column in columns))

    def histogram(self, bins: Bins, features: np.ndarray) -> Histogram:
        """Aggregate the rows in a table sized for only the ``features`` sampled for each slot."""
        first = int(self.slots.min())
        last = int(self.slots.max())
        features = features[first : last + 1]
        nodes = self.slots.astype(np.int64) - first
        sizes = bins.sizes.take(features)
        base_keys = np.arange(first, last + 1) * bins.candidate_count
        starts = np.cumsum(sizes).reshape(sizes.shape) - sizes
        key_offsets = np.repeat(
            base_keys[:, None] + bins.candidates_before.take(features) - starts,
            sizes.ravel(),
        )
        key_offsets[starts[:, 0]] = base_keys - starts[:, 0]
        partials = []
        for chunk, tallies in iter_tally_chunks(self.weights, self.residuals):
            table = np.zeros(len(key_offsets), complex)
            for offsets, ranks in zip(starts.T, self.ranks):
                np.add.at(table, offsets.take(nodes[chunk]) + ranks[chunk], tallies)
            # Rank 0 is not a split candidate, so each node's first rank-0 cell stores its totals.
            totals = np.add.reduceat(table, starts.ravel())[:: sizes.shape[1]]
            table[starts], table[starts[:, 0]] = 0, totals
            hist = Histogram.of_tallies(table)
            partials.append(replace(hist, keys=hist.keys + key_offsets.take(hist.keys)))
        if self.rare.any():
            positions, rows = np.nonzero(self.rare)
            keys = base_keys[nodes[rows]] + self.rare[positions, rows]
            weights = self.weights[rows]
            partials.append(
                Histogram.of(
                    keys, weights.astype(np.int64), weights * self.residuals[rows]
                )
            )
        return Histogram.merged(partials)


class SplitSearch:
    """Computes the child statistics and gain of every split candidate in a histogram."""

    def __init__(self, histogram: Histogram, bins: Bins, score: ScoreFn) -> None:
        self._bins, self._keys = bins, histogram.keys
        self._slots = histogram.keys // bins.candidate_count
        self.candidates = histogram.keys - self._slots * bins.candidate_count
        is_node_start = self.candidates == NO_SPLIT
        self._heads = np.flatnonzero(is_node_start)
        self._nodes = np.cumsum(is_node_start) - 1
        self._begins_side = _is_run_start(bins.side_of(self.candidates)) | is_node_start

        self._counts = _segmented_cumsum(histogram.counts, self._begins_side)
        self._totals = _segmented_cumsum(histogram.totals, self._begins_side)
        counts = self._counts[self._heads]
        totals = self._totals[self._heads]
        self._other_counts = counts[self._nodes] - self._counts
        self._scores = score(totals, counts)
        other_scores = score(totals[self._nodes] - self._totals, self._other_counts)
        self._gains = (
            score(self._totals, self._counts) + other_scores - self._scores[self._nodes]
        )

    def best_of_each(self, min_leaf_rows: int) -> np.ndarray:
        """Return each node's highest-gain split, breaking ties by the lowest candidate."""
        is_valid = np.minimum(self._counts, self._other_counts) >= min_leaf_rows
        gains = self._gains * is_valid
        max_gains = np.maximum.reduceat(gains, self._heads)
        best_entries = np.flatnonzero(gains == max_gains[self._nodes])
        best_entries = best_entries[np.searchsorted(best_entries, self._heads)]
        best_entries = np.where(
            max_gains > _TOLERANCE * self._scores, best_entries, self._heads
        )
        return self._splits(best_entries, self.candidates[best_entries])

    def best_in_common(self) -> np.ndarray:
        """Return the single split that maximizes the total gain across all nodes.

        A candidate missing from a node's histogram has the same gain as the previous candidate on
        its side, so the deltas between consecutive entries are summed across nodes.
        """
        gains = self._gains
        gain_deltas = np.bincount(
            self.candidates, gains - ~self._begins_side * np.roll(gains, 1)
        )
        sides = self._bins.side_of(np.arange(len(gain_deltas)))
        best_candidate = _segmented_cumsum(gain_deltas, _is_run_start(sides)).argmax()
        entries = (
            np.searchsorted(
                self._keys, self._keys[self._heads] + best_candidate, "right"
            )
            - 1
        )
        splits = self._splits(entries, best_candidate)
        if splits["gain"].sum() <= _TOLERANCE * self._scores.sum():
            return self._splits(self._heads, NO_SPLIT)
        return splits

    def _splits(self, entries: np.ndarray, candidates: np.ndarray | int) -> np.ndarray:
        """Build split records. ``entries`` indexes each node's last entry up to its candidate."""
        splits = np.zeros(len(entries), SPLIT_DTYPE)
        sides = self._bins.side_of(candidates)
        is_same_side = self._bins.side_of(self.candidates[entries]) == sides
        splits["slot"], splits["candidate"] = self._slots[self._heads], candidates
        splits["gain"] = is_same_side * self._gains[entries]
        for name, cumsums in (("count", self._counts), ("total", self._totals)):
            splits[name], side_sums = (
                cumsums[self._heads],
                is_same_side * cumsums[entries],
            )
            splits[f"left_{name}"] = np.where(
                sides % 2, side_sums, splits[name] - side_sums
            )
        return splits


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their original indices. Sorting them packed is faster than argsort."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return keys[order := np.argsort(keys)], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _iter_range_slices(
    sorted_keys: np.ndarray, span: int
) -> Iterator[tuple[int, slice]]:
    boundaries = np.arange(0, int(sorted_keys.max(initial=0)) + span + 1, span)
    for index, (start, stop) in enumerate(
        pairwise(np.searchsorted(sorted_keys, boundaries))
    ):
        if start < stop:
            yield index, slice(start, stop)


def _downcast(numbers: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _segmented_cumsum(values: np.ndarray, is_segment_start: np.ndarray) -> np.ndarray:
    """Return a cumulative sum that resets at the start of each segment."""
    starts = np.flatnonzero(is_segment_start)
    increments = values.copy()
    increments[starts[1:]] -= np.add.reduceat(values, starts)[:-1]
    return np.cumsum(increments)
