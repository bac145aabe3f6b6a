"""Vectorized byte-pair encoding (BPE) merges over batches of words."""

import heapq

import numpy as np

from forecourt.llm.arrays import IntMap, Ragged, lengths_to_offsets, concat_ranges

# A rule is packed into one integer: rank in the high 32 bits, merged symbol in the low 32 bits.
LOW_32_MASK = (1 << 32) - 1
NO_RULE = 1 << 62
TOMBSTONE = -1

# Round-based merging takes one round per merge, so its cost is quadratic in word length.
LONGEST_WORD_IN_ROUNDS = 512


class MergeRules:
    """Ranked BPE merge rules, applied lowest rank first, then leftmost, until none match."""

    def __init__(self, rules: dict[tuple[int, int], tuple[int, int]]) -> None:
        """``rules`` maps (left, right) to (rank, merged symbol). Lower ranks merge first."""
        left, right = np.array(list(rules), np.int64).reshape(-1, 2).T
        rank, merged = np.array(list(rules.values()), np.int64).reshape(-1, 2).T
        self._pairs = left << 32 | right
        self._rules = rank << 32 | merged
        self._table = IntMap(NO_RULE)
        self._table.add(self._pairs, self._rules)

    def tokens(self, words: Ragged) -> Ragged:
        """Return the symbols of each word after applying all merges."""
        symbols = self.merge(words)
        return words.with_values(symbols.astype(np.int32)).keep(symbols != TOMBSTONE)

    def merge(self, words: Ragged) -> np.ndarray:
        """Return each final symbol at its start position, with ``TOMBSTONE`` everywhere else."""
        symbols = words.values.astype(np.int64)
        lengths = words.lengths
        use_rounds = (lengths > 1) & (lengths <= LONGEST_WORD_IN_ROUNDS)
        self._merge_in_rounds(
            symbols, words.offsets[:-1][use_rounds], lengths[use_rounds]
        )
        if len(long_word_rows := np.flatnonzero(lengths > LONGEST_WORD_IN_ROUNDS)):
            rules = dict(zip(self._pairs.tolist(), self._rules.tolist()))
            for row in long_word_rows:
                word = words.with_values(symbols)[row]
                word[:] = _merge_by_heap(word.tolist(), rules)
        return symbols

    def _merge_in_rounds(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply one merge per unfinished word in each round, then compact the working arrays."""
        positions = concat_ranges(starts, sizes)

        def lookup_rules(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return self._table.get(symbols[left] << 32 | symbols[right])

        rules = lookup_rules(positions, np.roll(positions, -1))
        rules[np.cumsum(sizes) - 1] = NO_RULE
        while len(sizes):
            offsets = lengths_to_offsets(sizes)
            sort_keys = rules & ~LOW_32_MASK | np.arange(len(rules))
            best = np.minimum.reduceat(sort_keys, offsets[:-1])
            has_merge = best < NO_RULE
            merge_idx = best[has_merge] & LOW_32_MASK
            symbols[positions[merge_idx]] = rules[merge_idx] & LOW_32_MASK
            symbols[positions[merge_idx + 1]] = TOMBSTONE

            rules[merge_idx] = NO_RULE
            interior = merge_idx[merge_idx + 2 < offsets[1:][has_merge]]
            rules[interior] = lookup_rules(positions[interior], positions[interior + 2])
            interior = merge_idx[merge_idx > offsets[:-1][has_merge]]
            rules[interior - 1] = lookup_rules(
                positions[interior - 1], positions[interior]
            )

            active = np.repeat(has_merge, sizes)
            active[merge_idx + 1] = False
            active = np.flatnonzero(active)
            rules = rules[active]
            positions = positions[active]
            sizes = sizes[has_merge] - 1


def _merge_by_heap(symbols: list[int], rules: dict[int, int]) -> list[int]:
    """Merge one long word in O(n log n) using a heap, in the same order as round-based merging."""
    size = len(symbols)
    prev_idx = list(range(-1, size))
    next_idx = list(range(1, size + 1))
    heap: list[int] = []

    def lookup_rule(left: int) -> int:
        if left < 0 or next_idx[left] == size:
            return NO_RULE
        return rules.get(symbols[left] << 32 | symbols[next_idx[left]], NO_RULE)

    def push_candidate(left: int) -> None:
        if (rule := lookup_rule(left)) != NO_RULE:
            heapq.heappush(heap, rule & ~LOW_32_MASK | left)

    for left in range(size):
        push_candidate(left)
    while heap:
        rank, left = divmod(heapq.heappop(heap), 1 << 32)
        if (rule := lookup_rule(left)) >> 32 == rank:
            right = next_idx[left]
            symbols[left], symbols[right] = rule & LOW_32_MASK, TOMBSTONE
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_candidate(prev_idx[left])
            push_candidate(left)
    return symbols
