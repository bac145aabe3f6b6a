"""Feature binning and the compact row format used for tree training.

Each feature is discretized into bins, and each bin boundary is a numbered split candidate. A
candidate separates the rows on the opposite side of it from the feature's most frequent bin.
Candidates on each side are numbered from the outside in, and a row is counted only under the
outermost candidate that separates it. This keeps histograms sparse: a feature's most frequent
value, such as the zeros of a one-hot column, needs no entry.
"""

import math
import pickle
import zlib
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field, fields, replace
from functools import cached_property, lru_cache
from typing import Any
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.vectors import Layout

MAX_BINS = 128

# Number of binary features that can be bit-packed into one lane without exceeding MAX_BINS codes.
FLAGS_PER_LANE = MAX_BINS.bit_length() - 1

# Maximum number of lanes aggregated in one joint histogram, which has one axis per lane.
MAX_JOINT_LANES = 7

# Values are pre-aggregated on a logarithmic grid with this many steps per factor of e.
GRID_STEPS = 2048

# Sentinel candidate for "no split". Every row counts toward it, so it also holds a node's totals.
NO_SPLIT = 0
NO_FEATURE = -1

BinReader = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Inputs:
    """A dense feature matrix, plus a padded matrix of each row's active rare feature indices."""

    dense: np.ndarray
    hot: np.ndarray

    @classmethod
    def of(cls, features: pa.Array, hot: pa.Array, layout: Layout) -> "Inputs":
        dense = features.flatten().to_numpy(zero_copy_only=False)
        counts = hot.value_lengths().to_numpy()
        hot_indices = np.full((len(hot), counts.max(initial=0)), NO_FEATURE, np.int32)
        is_filled = np.arange(hot_indices.shape[1]) < counts[:, None]
        hot_indices[is_filled] = hot.flatten().to_numpy() + layout.dense
        return cls(dense.reshape(len(features), layout.dense), hot_indices)

    def __len__(self) -> int:
        return len(self.dense)

    def values(self, features: np.ndarray) -> np.ndarray:
        """Return the value of feature ``features[i]`` for each row ``i``."""
        values = self.reader(features)(rows := np.arange(len(self)), rows)
        if len(rare_rows := np.flatnonzero(features >= self.width)):
            values[rare_rows] = (self.hot[rare_rows] == features[rare_rows, None]).any(
                axis=1
            )
        return values

    def reader(self, features: np.ndarray) -> BinReader:
        """Return a function that looks up dense values by row and position in ``features``."""
        flat = self.dense.ravel()
        width = self.dense.shape[1]
        offsets = features.clip(0, width - 1).astype(np.int64)
        return lambda rows, positions: flat.take(offsets.take(positions) + rows * width)

    @property
    def width(self) -> int:
        return self.dense.shape[1]


@dataclass(frozen=True)
class BinnedInputs:
    """Binned ``Inputs``. Feature f is stored in the bits ``masks[f]`` of ``codes[lanes[f]]``.

    A lane is an array with one byte per row. Binary features are bit-packed into shared lanes.
    """

    codes: np.ndarray
    hot: np.ndarray
    lanes: np.ndarray
    masks: np.ndarray

    def __len__(self) -> int:
        return len(self.hot)

    def reader(self, features: np.ndarray) -> BinReader:
        """Return a function that looks up bins by row and position in ``features``.

        Bit-packed values are masked but not shifted.
        """
        flat = self.codes.ravel()
        dense_features = features.clip(0, self.width - 1)
        offsets = self.lanes.take(dense_features) * len(self)
        masks = self.masks.take(dense_features)
        return lambda rows, positions: flat.take(
            offsets.take(positions) + rows
        ) & masks.take(positions)

    def exceeds(self, feature: int, last_bin: float) -> np.ndarray:
        """Return a mask of the rows whose bin for ``feature`` is greater than ``last_bin``."""
        if feature >= self.width:
            return (self.hot == feature).any(axis=1)
        return self.codes[self.lanes[feature]] & self.masks[feature] > int(last_bin)

    @property
    def width(self) -> int:
        return len(self.lanes)


@dataclass(frozen=True)
class Block:
    """A block of binned rows, with the accumulated tree predictions of each active fit."""

    bins: BinnedInputs
    prices: np.ndarray
    id_hashes: np.ndarray
    folds: np.ndarray
    held_back: np.ndarray
    additions: dict[Hashable, np.ndarray] = field(default_factory=dict)

    @cached_property
    def derived(self) -> WeakKeyDictionary:
        """Task-local cache of values computed from these rows. Entries expire with their keys."""
        return WeakKeyDictionary()

    def __getstate__(self) -> dict[str, Any]:
        return {name: value for name, value in vars(self).items() if name != "derived"}

    @classmethod
    def joined(cls, blocks: Sequence["Block"]) -> "Block":
        """Concatenate blocks that have no accumulated predictions yet."""
        hot_arrays = [block.bins.hot for block in blocks]
        width = max(hot.shape[1] for hot in hot_arrays)
        padded = [
            np.pad(hot, [(0, 0), (0, width - hot.shape[1])], constant_values=NO_FEATURE)
            for hot in hot_arrays
        ]
        codes = np.hstack([block.bins.codes for block in blocks])
        bins = replace(blocks[0].bins, codes=codes, hot=np.vstack(padded))
        columns = zip(*((b.prices, b.id_hashes, b.folds, b.held_back) for b in blocks))
        return cls(bins, *map(np.concatenate, columns))


@dataclass(frozen=True, eq=False)
class Bins:
    """Bin boundaries of all dense features, plus each candidate's side, last bin and threshold.

    Feature f has side 2f + 1 below its most frequent bin and side 2f + 2 above it. The last entry
    represents the first rare feature; entries for the other rare features are derived from it.
    """

    layout: Layout
    cuts: list[np.ndarray]
    candidate_of_bin: list[np.ndarray]
    sides: np.ndarray
    last_bins: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, layout: Layout) -> "Bins":
        """Place bin boundaries midway between adjacent values, using one bounded-size aggregate."""
        value = F.col("value")
        step = F.rint(F.signum(value) * F.log1p(F.abs(value)) * GRID_STEPS)
        exploded_df = df.select(F.posexplode("features").alias("feature", "value"))
        grid_df = exploded_df.groupBy("feature", step.alias("step")).agg(
            F.count("*"), F.min(value), F.max(value)
        )
        sorted_grid = grid_df.toArrow().sort_by("step")
        features, _, *stats = (column.to_numpy() for column in sorted_grid.columns)
        feature_bins = [
            _build_quantile_bins(*(stat[features == f] for stat in stats))
            for f in range(layout.dense)
        ]
        return cls.of(layout, *map(list, zip(*feature_bins)))

    @classmethod
    def of(cls, layout: Layout, cuts: list[np.ndarray], commonest: list[int]) -> "Bins":
        entries = [(0, math.inf, math.inf)]
        candidate_of_bin = []
        for feature, (feature_cuts, mode_bin) in enumerate(
            zip(cuts, commonest, strict=True)
        ):
            candidates = np.full(len(feature_cuts) + 1, NO_SPLIT, np.int32)
            for cut in [
                *range(mode_bin),
                *reversed(range(mode_bin, len(feature_cuts))),
            ]:
                is_above = cut >= mode_bin
                candidates[cut + is_above] = len(entries)
                entries.append((2 * feature + 1 + is_above, cut, feature_cuts[cut]))
            candidate_of_bin.append(candidates)
        entries.append((2 * layout.dense + 2, 0, 0.5))
        return cls(layout, cuts, candidate_of_bin, *map(np.array, zip(*entries)))

    def __reduce__(self) -> tuple[Callable[[bytes], "Bins"], tuple[bytes]]:
        """Serialize once and deserialize once per worker, since every pass ships the bins."""
        return _deserialize_bins, (self._packed,)

    @cached_property
    def _packed(self) -> bytes:
        return zlib.compress(
            pickle.dumps([getattr(self, f.name) for f in fields(self)])
        )

    @property
    def candidate_count(self) -> int:
        return len(self.sides) - 1 + self.layout.rare

    def entry_of(self, candidates: np.ndarray) -> np.ndarray:
        return np.minimum(candidates, len(self.sides) - 1)

    def side_of(self, candidates: np.ndarray) -> np.ndarray:
        entries = self.entry_of(candidates)
        return self.sides[entries] + 2 * (candidates - entries)

    def feature_of(self, candidates: np.ndarray) -> np.ndarray:
        return (self.side_of(candidates) - 1) >> 1

    def block(self, table: pa.Table) -> Block:
        """Bin an Arrow table into a ``Block``.

        Expects the columns ``features``, ``hot``, ``price``, ``id_hash``, ``fold`` and
        ``held_back``, in that order.
        """
        features, hot, *other_columns = (
            column.combine_chunks() for column in table.columns
        )
        inputs = Inputs.of(features, hot, self.layout)
        codes = np.zeros((len(self.lanes), len(inputs)), np.uint8)
        lanes = np.zeros(inputs.width, np.int64)
        masks = np.zeros(inputs.width, np.uint8)
        for lane, lane_features in enumerate(self.lanes):
            for bit, feature in enumerate(reversed(lane_features)):
                bins = np.searchsorted(self.cuts[feature], inputs.dense[:, feature])
                codes[lane] |= bins.astype(np.uint8) << bit
                lanes[feature], masks[feature] = lane, (
                    1 << bit if len(lane_features) > 1 else 255
                )
        return Block(
            BinnedInputs(codes, inputs.hot, lanes, masks),
            *(column.to_numpy(zero_copy_only=False) for column in other_columns),
        )

    @cached_property
    def lanes(self) -> list[list[int]]:
        """The dense feature indices in each lane, most significant bit first."""
        flags = [feature for feature, cuts in enumerate(self.cuts) if len(cuts) == 1]
        packed_lanes = [
            flags[i : i + FLAGS_PER_LANE] for i in range(0, len(flags), FLAGS_PER_LANE)
        ]
        return packed_lanes + [
            [feature] for feature, cuts in enumerate(self.cuts) if len(cuts) != 1
        ]

    @cached_property
    def lane_sizes(self) -> dict[int, int]:
        """The number of possible codes per lane, keyed by lane index, largest first."""
        sizes = [math.prod(self.sizes[lane].tolist()) for lane in self.lanes]
        return dict(sorted(enumerate(sizes), key=lambda item: -item[1]))

    def lane_groups(
        self, sampled_features: set[int], max_combinations: int
    ) -> list[dict[int, int]]:
        """Group the ``lane_sizes`` entries whose lane contains a sampled feature.

        A lane is added to a group only if the group stays within ``max_combinations`` joint codes.
        """
        groups = []
        for lane, size in self.lane_sizes.items():
            if sampled_features.isdisjoint(self.lanes[lane]):
                continue
            for group in groups:
                if (
                    len(group) < MAX_JOINT_LANES
                    and size * math.prod(group.values()) <= max_combinations
                ):
                    group[lane] = size
                    break
            else:
                groups.append({lane: size})
        return groups

    def sums_by_candidate(
        self, lane: list[int], sampled_features: set[int], sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert a lane's per-code sums to per-candidate sums for its sampled features.

        Returns the candidates and a matrix with one column of sums per candidate.
        """
        if len(lane) == 1:
            candidates = self.candidate_of_bin[lane[0]]
            return candidates, sums[:, : len(candidates)]
        bits = [
            (bit, feature)
            for bit, feature in enumerate(reversed(lane))
            if feature in sampled_features
        ]
        codes = np.arange(sums.shape[1])
        by_code = np.array(
            [self.candidate_of_bin[feature][codes >> bit & 1] for bit, feature in bits]
        )
        return by_code.max(axis=1), sums @ (by_code != NO_SPLIT).T.astype(complex)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of bins per dense feature, with a trailing 1 for the rare features."""
        return np.array([*map(len, self.candidate_of_bin), 1])

    @cached_property
    def candidates_before(self) -> np.ndarray:
        """Each feature's candidate offset: the total candidate count of all preceding features."""
        return np.cumsum(self.sizes - 1) - (self.sizes - 1)

    def ranks(self, block: Block) -> np.ndarray:
        """Return each row's 1-based candidate index within each feature, or 0 if it has none.

        The result is indexed by feature, then row, and is cached on the block.
        """
        if self not in block.derived:
            binned = block.bins
            ranks = np.zeros((len(self.sizes), len(block.bins)), np.uint8)
            for feature, candidates in enumerate(self.candidate_of_bin):
                by_bin = (
                    (candidates - self.candidates_before[feature])
                    .clip(0)
                    .astype(np.uint8)
                )
                by_code = by_bin.take(
                    np.arange(MAX_BINS) & binned.masks[feature], mode="clip"
                )
                ranks[feature] = by_code.take(binned.codes[binned.lanes[feature]])
            block.derived[self] = ranks
        return block.derived[self]

    def rare_candidates(self, hot: np.ndarray) -> np.ndarray:
        return (hot != NO_FEATURE) * (hot - self.layout.dense + len(self.sides) - 1)


@lru_cache(maxsize=8)
def _deserialize_bins(packed: bytes) -> Bins:
    return Bins(*pickle.loads(zlib.decompress(packed)))


def _build_quantile_bins(
    counts: np.ndarray, mins: np.ndarray, maxes: np.ndarray
) -> tuple[np.ndarray, int]:
    """Merge a feature's grid cells into approximately equal-frequency bins.

    Returns the bin boundaries and the index of the most frequent bin.
    """
    last_cells = np.arange(len(counts) - 1)
    if len(counts) > MAX_BINS:
        # Cap the counts, since even a very frequent value needs only one bin.
        cumulative = np.cumsum(np.minimum(counts, counts.sum() / MAX_BINS))
        ends = np.searchsorted(
            cumulative, np.arange(1, MAX_BINS) * cumulative[-1] / MAX_BINS
        )
        last_cells = np.intersect1d(last_cells, ends)
    bin_counts = np.add.reduceat(counts, np.append(0, last_cells + 1))
    return (maxes[last_cells] + mins[last_cells + 1]) / 2, int(bin_counts.argmax())


@dataclass(frozen=True)
class FixedPoint:
    """Fixed-point encoding of residuals as multiples of ``unit``, so sums are exact in any order.

    This makes training deterministic regardless of partitioning and task retries. To prevent
    overflow, residuals are clipped to ``limit``, which is well above any price.
    """

    limit: float
    unit: float

    @classmethod
    def of(cls, num_rows: int, max_price: float) -> "FixedPoint":
        limit = 2.0 ** (math.frexp(max_price)[1] + 2)
        return cls(limit, limit * 2.0 ** (num_rows.bit_length() - 61))

    def summable(self, values: np.ndarray) -> np.ndarray:
        """Round off the low-order bits so that sums below ``limit`` are exact in any order."""
        step = self.limit * 2.0**-53
        return np.rint(values / step) * step

    def units(self, values: np.ndarray) -> np.ndarray:
        return np.rint(values.clip(-self.limit, self.limit) / self.unit).astype(
            np.int64
        )
