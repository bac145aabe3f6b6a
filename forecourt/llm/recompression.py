"""Run-length grammar for longest common extension (LCE) queries on a sequence.

Recompression (Jeż, 2015) alternates two steps until one symbol remains. Block compression
replaces each run of a symbol with a nonterminal. Pair compression partitions the alphabet into left
and right symbols and replaces each left-right pair. Both steps are local, so equal substrings
compress identically except at their ends, and a query takes one step up and one down per level.
"""

from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import hash_columns, factorize


@dataclass(frozen=True)
class Level:
    """One grammar level. Rule k of the next level expands to ``symbols[bounds[k]:bounds[k + 1]]``."""

    symbols: np.ndarray
    bounds: np.ndarray
    has_blocks: bool

    def alike(self, positions: np.ndarray) -> np.ndarray:
        return self.symbols[positions[0]] == self.symbols[positions[1]]

    def copies(self, positions: np.ndarray, rules: np.ndarray) -> np.ndarray:
        """Count consecutive copies of the same symbol at both positions, within their ``rules``."""
        run_length = (
            (self.bounds[rules + 1] - positions).min(axis=0) if self.has_blocks else 1
        )
        return self.alike(positions) * run_length


@dataclass(frozen=True)
class Grammar:
    """The levels of a recompressed sequence, starting with the original sequence."""

    levels: list[Level]

    @classmethod
    def of(cls, symbols: np.ndarray) -> "Grammar":
        """Build a grammar from non-negative symbols. The first and last must each occur only once.

        A hash partitions the symbols into left and right, so pair compression shrinks the sequence
        by a quarter on average. Rule IDs are collision-free, so results do not depend on the hash.
        """
        levels, symbols = [], symbols.astype(np.int32)
        next_symbol = int(symbols.max()) + 1
        while len(symbols) > 1:
            has_blocks = len(levels) % 2 == 0
            if has_blocks:
                merges_with_next = symbols[1:] == symbols[:-1]
            else:
                is_left = hash_columns(len(levels) << 32, symbols) >= 1 << 63
                merges_with_next = is_left[:-1] & ~is_left[1:]
            bounds = np.flatnonzero(np.r_[True, ~merges_with_next, True]).astype(
                np.int32
            )
            levels.append(Level(symbols, bounds, has_blocks))

            sizes = np.diff(bounds)
            merged = np.flatnonzero(sizes > 1)
            size_or_right = sizes[merged] if has_blocks else symbols[bounds[merged] + 1]
            symbols = symbols[bounds[:-1]]
            codes, distinct = factorize(
                symbols[merged].astype(np.int64) << 32 | size_or_right
            )
            symbols[merged] = next_symbol + codes
            next_symbol += len(distinct)
        return cls(levels)

    def mirrored(self) -> "Grammar":
        """Return the grammar of the reversed sequence."""
        return Grammar(
            [
                Level(
                    level.symbols[::-1],
                    len(level.symbols) - level.bounds[::-1],
                    level.has_blocks,
                )
                for level in self.levels
            ]
        )

    def extensions(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct positions."""
        return self._first_differences(0, np.stack([first, second]))[0] - first

    def _first_differences(self, depth: int, positions: np.ndarray) -> np.ndarray:
        """Advance each pair of positions on a level to its first mismatch.

        A pair first advances past any rules it starts inside. If it still matches, the next level
        finds the first mismatching rules, whose common prefix can only repeat their first symbol.
        """
        level = self.levels[depth]
        rules = np.searchsorted(level.bounds, positions.astype(np.int32), "right") - 1
        starts_inside = (level.bounds[rules] != positions).any(axis=0)
        positions = positions + starts_inside * level.copies(positions, rules)
        if len(matching := np.flatnonzero(level.alike(positions))):
            rules = self._first_differences(
                depth + 1, (rules + starts_inside)[:, matching]
            )
            starts = level.bounds[rules]
            positions[:, matching] = starts + level.copies(starts, rules)
        return positions
