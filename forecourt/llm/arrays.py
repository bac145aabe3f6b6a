"""Flat NumPy data structures for task-local processing: ragged arrays and an integer hash map."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with good bit mixing, taken from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def hash_columns(seed: int | np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per row of integer columns. The hash depends on column order."""
    hashes = np.asarray(seed, np.uint64)
    for column in columns:
        hashes = (hashes + column.astype(np.uint64, copy=False)) * GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
        hashes *= MIX_MULTIPLIER
    return hashes


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a code for each value (or matrix row) and the index of one occurrence of each code."""
    values = np.ascontiguousarray(values)
    if values.ndim == 1:
        array = pa.array(values)
    else:
        row_type = pa.binary(values.itemsize * values.shape[1])
        array = pa.Array.from_buffers(
            row_type, len(values), [None, pa.py_buffer(values.reshape(-1))]
        )
    encoded = array.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array. Row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build one row of bytes per string. The input must not contain nulls."""
        _, offsets, data = (strings := strings.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from a numeric Arrow list array. Null lists become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def rejoined(cls, chunks: Iterable["Ragged"]) -> "Ragged":
        """Reassemble full rows from ``cut_at`` chunks, which may have been transformed."""
        values, offsets = zip(*((chunk.values, chunk.offsets) for chunk in chunks))
        return cls(np.concatenate(values), sum(offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.offsets[:-1][self.lengths > 0]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        totals = np.zeros(
            len(self), np.float64 if weights.dtype.kind == "f" else np.int64
        )
        totals[self.lengths > 0] = np.add.reduceat(
            weights, self.starts, dtype=totals.dtype
        )
        return totals

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[row_indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[row_indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the ``lookup`` row it indexes, flattening within each row."""
        gathered = lookup.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Concatenate these rows with the rows of ``other``."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def between(self, start: int, stop: int) -> "Ragged":
        """Slice the flat values to ``[start, stop)``, preserving the number of rows."""
        return Ragged(self.values[start:stop], self.offsets.clip(start, stop) - start)

    def cut_at(self, positions: Iterable[int]) -> Iterator["Ragged"]:
        """Split into chunks at the given positions in the flat values."""
        return starmap(self.between, pairwise([0, *positions, len(self.values)]))

    def lagged(self, steps: int, fill: int | np.ndarray) -> np.ndarray:
        """Lag the values by ``steps`` within each row, padding the start with ``fill``.

        ``fill`` may be a matrix of the values that precede each row.
        """
        shifted = np.roll(self.values, steps)
        pad_lengths = np.minimum(self.lengths, steps)
        if np.ndim(fill):
            fill = fill[:, fill.shape[1] - steps :][
                np.arange(steps) < pad_lengths[:, None]
            ]
        shifted[concat_ranges(self.offsets[:-1], pad_lengths)] = fill
        return shifted

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


class IntMap:
    """A vectorized open-addressing hash table from non-negative integers to integers."""

    _FREE = -1

    def __init__(self, default: int) -> None:
        self._default = default
        self._allocate(bits=4)

    def __len__(self) -> int:
        return self._size

    def __getstate__(self) -> tuple[int, np.ndarray, np.ndarray]:
        """Serialize only the occupied slots to keep broadcasts small."""
        occupied = self._keys != self._FREE
        return self._default, self._keys[occupied], self._values[occupied]

    def __setstate__(self, state: tuple[int, np.ndarray, np.ndarray]) -> None:
        default, keys, values = state
        self.__init__(default)
        self.add(keys, values)

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._find(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert entries. Keys must be distinct and not already in the table."""
        size = self._size + len(keys)
        if 2 * size >= len(self._keys):
            occupied = self._keys != self._FREE
            keys = np.concatenate([self._keys[occupied], keys])
            values = np.concatenate([self._values[occupied], values])
            self._allocate((3 * size).bit_length())
        self._size = size
        while len(keys):
            slots = self._find(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _allocate(self, bits: int) -> None:
        self._size, self._shift = 0, np.uint64(64 - bits)
        self._keys = np.full(1 << bits, self._FREE, np.int64)
        self._values = np.full(1 << bits, self._default, np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first free slot if the key is absent."""
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> self._shift).view(np.int64)
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys != self._FREE))
        while len(collisions):
            slots[collisions] = next_slots = (slots[collisions] + 1) & (
                len(self._keys) - 1
            )
            slot_keys = self._keys[next_slots]
            collisions = collisions[
                (slot_keys != keys[collisions]) & (slot_keys != self._FREE)
            ]
        return slots
