"""Interpolated Kneser-Ney models over n-grams of integer symbols, stored in sorted hash arrays."""

from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import hash_columns

# The lowest order is interpolated with a uniform distribution over this many symbols.
ALPHABET_SIZE = 1 << 16


@dataclass(frozen=True)
class SortedTable:
    """Map from 64-bit hashes to numbers, using binary search. Each entry takes 12 bytes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


def suffix_hashes(ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the (context, n-gram) hashes of the suffixes of each order, starting at unigrams."""
    order = ngrams.shape[1]
    seed = np.zeros(len(ngrams), np.uint64)
    contexts = [
        hash_columns(seed, *ngrams.T[start:-1]) for start in reversed(range(order))
    ]
    return [(context, hash_columns(context, ngrams[:, -1])) for context in contexts]


@dataclass(frozen=True)
class KneserNey:
    """Context backoff weights and discounted n-gram probabilities per order, from unigrams up."""

    orders: tuple[tuple[SortedTable, SortedTable], ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "KneserNey":
        """Fit a model to distinct n-grams of the highest order, one per row, and their counts."""
        orders = []
        for _ in range(ngrams.shape[1]):
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = (n1 + 1) / (n1 + 2 * n2 + 2)
            context_hashes, ngram_hashes = suffix_hashes(ngrams)[-1]
            context_hashes, context_idx = np.unique(context_hashes, return_inverse=True)
            totals = np.bincount(context_idx, counts)
            backoffs = (discount * np.bincount(context_idx) / totals).astype(np.float32)
            probs = ((counts - discount) / totals[context_idx]).astype(np.float32)
            sort_idx = np.argsort(ngram_hashes)
            orders.append(
                (
                    SortedTable(context_hashes, backoffs),
                    SortedTable(ngram_hashes[sort_idx], probs[sort_idx]),
                )
            )
            # Lower orders use continuation counts: how many distinct symbols precede an n-gram.
            lower_order_hashes = hash_columns(
                np.zeros(len(ngrams), np.uint64), *ngrams.T[1:]
            )
            _, first_idx, counts = np.unique(
                lower_order_hashes, return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]
        return cls(tuple(reversed(orders)))

    def bits(self, hashes: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return the surprisal in bits of each n-gram's last symbol, given its ``suffix_hashes``."""
        probability = np.float64(1 / ALPHABET_SIZE)
        for (backoffs, probs), (context_hashes, ngram_hashes) in zip(
            self.orders, hashes, strict=True
        ):
            probability = (
                probs.get(ngram_hashes, 0)
                + backoffs.get(context_hashes, 1) * probability
            )
        return -np.log2(probability)
