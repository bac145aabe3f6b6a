"""Word shingle sets as sorted hash arrays, and Jaccard similarity search within a tile."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from forecourt.llm.arrays import Ragged, hash_columns
from forecourt.llm.frequency_sketch import FrequencySketch
from forecourt.llm.texts import WORD_BOUNDARY, Words, iter_windows

BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class Shingler:
    """Hashes the distinct word n-grams of length ``width``; a shorter text is one shingle."""

    width: int

    def sets(self, texts: pa.Array) -> Ragged:
        lowercased = map(pc.ascii_lower, iter_windows(texts, WORD_BOUNDARY))
        words = Ragged.rejoined(Words.split(window).hashed() for window in lowercased)
        hashes = 0
        for lag in range(self.width):
            hashes = hash_columns(hashes, lagged_words := words.lagged(lag, -1))
        is_complete = lagged_words >= 0
        is_complete[words.offsets[1:][words.lengths > 0] - 1] = True
        shingles = words.with_values(hashes.view(np.int64)).keep(is_complete)
        for row in range(len(shingles)):
            shingles[row].sort()
        is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
        is_first_occurrence[shingles.starts] = True
        return shingles.keep(is_first_occurrence)

    def whole(self, texts: pa.Array) -> dict[str, object]:
        sets = self.sets(texts)
        digests = [xxh3_128_digest(sets[row]) for row in range(len(sets))]
        return {"size": sets.lengths, "shingles": sets.to_lists(), "digest": digests}

    def slice(self, texts: pa.Array, percent: int) -> dict[str, object]:
        """Return each set's full size and its shingles in a fixed ``percent`` of the hash space."""
        sets = self.sets(texts)
        in_sample = ((sets.values >> 48) + (1 << 15)) * 100 < percent << 16
        return {"size": sets.lengths, "shingles": sets.keep(in_sample).to_lists()}


def rarest_shingles(
    sketch: FrequencySketch, percent: int, lists: pa.Array
) -> dict[str, object]:
    """Return each set's rarest shingles for prefix filtering.

    Prefixes are long enough that any two similar sets share a shingle in them. This holds for any
    global ordering, so approximate frequencies cause no false negatives.
    """
    sets = Ragged.of_lists(lists)
    # The sets are already sorted by hash, so a stable sort breaks frequency ties by hash.
    order = np.argsort(sets.owners << 8 | sketch.levels_of(sets.values), kind="stable")
    min_overlap = -(-percent * sets.lengths // 100)
    in_prefix = np.arange(len(order)) <= np.repeat(
        sets.offsets[1:] - min_overlap, sets.lengths
    )
    return {"rarest": sets.with_values(sets.values[order]).keep(in_prefix).to_lists()}


def bitmap_signatures(sets: Ragged) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, in which each shingle toggles one hashed bit.

    Shared shingles cancel when two bitmaps are XORed, so the popcount of the result is a lower
    bound on the size of the symmetric difference.
    """
    num_words = int(sets.lengths.max()) * BITS_PER_SHINGLE // 64 + 1
    word, bit = np.divmod((sets.values >> 8) % (64 * num_words), 64)
    signatures = np.zeros(len(sets) * num_words, np.uint64)
    np.bitwise_xor.at(
        signatures, sets.owners * num_words + word, np.uint64(1) << bit.view(np.uint64)
    )
    return signatures.reshape(len(sets), num_words)


def link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return edges connecting the sets in a tile with Jaccard similarity of at least ``percent``.

    Sets that share a ``root`` or are already in the same component are not compared, so the
    result has fewer edges than the tile has sets. Set sizes and bitmap popcounts give an upper
    bound on the overlap, and only pairs that can still reach the threshold are intersected.
    """
    tile = tile.sort_by("size")
    sets = Ragged.of_lists(tile["shingles"].combine_chunks())
    sizes = sets.lengths
    signatures = bitmap_signatures(sets)
    roots = tile["root"].to_numpy()
    candidate_starts = np.searchsorted(100 * sizes, percent * sizes)
    labels = roots.copy()
    for row in range(1, len(sets)):
        start = candidate_starts[row]
        candidates = start + np.flatnonzero(labels[start:row] != labels[row])
        size_sums = sizes[candidates] + sizes[row]
        hamming = np.bitwise_count(signatures[candidates] ^ signatures[row]).sum(
            1, dtype=np.int64
        )
        min_overlap = -(-percent * size_sums // (100 + percent))
        slack = (size_sums - hamming) // 2 - min_overlap
        pending = np.flatnonzero(slack >= 0)
        pending = pending[np.argsort(-slack[pending])]
        while len(pending):
            best, pending = pending[0], pending[1:]
            if (
                _intersection_size(sets[row], sets[candidates[best]])
                >= min_overlap[best]
            ):
                min_label, max_label = sorted((labels[row], labels[candidates[best]]))
                labels[labels == max_label] = min_label
                pending = pending[labels[candidates[pending]] != min_label]
    is_relabeled = labels != roots
    return pa.table({"node": roots[is_relabeled], "other": labels[is_relabeled]})


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted arrays."""
    return np.count_nonzero(left[np.searchsorted(left[:-1], right)] == right)
