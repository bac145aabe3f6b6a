"""A hashed maximum-entropy language model with a class-factored softmax.

    P(word | context) = P(class | context) P(subclass | class, context) P(word | subclass)

The first two factors are softmaxes over sums of weights selected by hashed n-gram and skip-gram
features. The third is the word's relative frequency within its subclass; the most frequent words
each have their own subclass. With all weights at zero, the model reduces to the unigram model.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import IntMap, Ragged, hash_columns
from forecourt.llm.texts import Words, hash_strings
from forecourt.llm.workers import Batches, blocks

# End-of-text token. It cannot collide with a word because words are never empty.
END = ""

FAN_OUT = 8
NUM_SUBCLASSES = FAN_OUT * FAN_OUT
RARE_SUBCLASS = NUM_SUBCLASSES - 1

# Lags of the context words in each feature: bigram, trigram and skip-bigram.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,))
CONTEXT_WORDS = max(map(max, FEATURE_TEMPLATES))

BATCH_TOKENS = 4096

# A row's update is gradient / (PRIOR_PRECISION + CURVATURE * error_sum), as in online Newton. Its
# error sum is the cumulative probability that its predictions have assigned to incorrect classes.
PRIOR_PRECISION = 2.0
CURVATURE = 0.5

# Gradients are shuffled in pages of this many rows so that they can be summed in parallel.
PAGE_ROWS = 1024
PAGE_SCHEMA = "page long, sums binary"


def tokenize(texts: pa.Array) -> Words:
    """Split each text into words with A-Z lowercased, and append ``END``."""
    words = Words.split(pc.ascii_lower(texts))
    offsets = words.codes.offsets
    end_token = pa.array([END], words.distinct.type)
    codes = np.insert(words.codes.values, offsets[1:], len(words.distinct))
    codes = Ragged(codes, offsets + np.arange(len(offsets)))
    return Words(codes, pa.concat_arrays([words.distinct, end_token]))


def build_word_map(words: pa.Array, values: np.ndarray, default: int) -> IntMap:
    """Build a map from each word's hash to the value at the same index."""
    table = IntMap(default)
    hashes, indices = np.unique(hash_strings(words), return_index=True)
    table.add(hashes, values[indices])
    return table


class WordClasses:
    """Bins frequent words into subclasses of roughly equal probability mass.

    All other words share the last subclass.
    """

    def __init__(self, words: pa.Array, probabilities: np.ndarray) -> None:
        """``words`` must be sorted by descending frequency. Leftover mass goes to rare words."""
        cumulative_mass = np.cumsum(np.append(0, probabilities))
        bounds = [0]
        for remaining in range(RARE_SUBCLASS, 0, -1):
            assigned = cumulative_mass[bounds[-1]]
            stop = np.searchsorted(
                cumulative_mass, assigned + (cumulative_mass[-1] - assigned) / remaining
            )
            bounds.append(min(max(stop, bounds[-1] + 1), len(words)))
        bounds[-1:] = len(words), len(words) + 1
        subclasses = np.repeat(np.arange(NUM_SUBCLASSES), np.diff(bounds))
        self._subclasses = build_word_map(words, subclasses, default=RARE_SUBCLASS)

        rare_mass = max(1 - cumulative_mass[-1], np.finfo(float).eps)
        self.masses = np.bincount(
            subclasses, np.append(probabilities, rare_mass), NUM_SUBCLASSES
        )
        grid = self.masses.reshape(FAN_OUT, FAN_OUT)
        # Row 0 holds the class priors; row 1 + c holds the subclass priors within class c.
        self.priors = np.vstack([grid.sum(axis=1), grid]).astype(np.float32)

    def subclasses(self, hashes: np.ndarray) -> np.ndarray:
        return self._subclasses.get(hashes).astype(np.int16)


@dataclass(frozen=True)
class SoftmaxBatch:
    """A batch of softmax inputs: the active weight rows, the priors and the target indices."""

    tokens: slice
    rows: np.ndarray
    priors: np.ndarray
    chosen: np.ndarray

    def odds(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unnormalized probabilities and each softmax's normalizing constant."""
        odds = weights.take(self.rows[0], axis=0)
        for rows in self.rows[1:]:
            odds += weights.take(rows, axis=0)
        np.exp(odds, out=odds)
        odds *= self.priors
        return odds, np.einsum("ij->i", odds)


@dataclass(frozen=True)
class MaxEnt:
    """Model parameters: word classes and one weight row per hashed feature."""

    classes: WordClasses
    weights: np.ndarray

    @classmethod
    def untrained(cls, classes: WordClasses, hash_bits: int) -> "MaxEnt":
        return cls(
            classes, np.zeros((max(1 << hash_bits, PAGE_ROWS), FAN_OUT), np.float32)
        )

    def context_gain(self, hashes: Ragged, subclasses: np.ndarray) -> np.ndarray:
        """Return each token's log10 likelihood ratio of this model to the unigram model."""
        ratio = 1 / self.classes.masses[subclasses]
        for softmax in self._choices(hashes, subclasses):
            odds, totals = softmax.odds(self.weights)
            ratio[softmax.tokens] *= odds.take(softmax.chosen) / totals
        return np.log10(ratio)

    def gradients(self, batches: Batches) -> Batches:
        """Yield pages holding each row's log-likelihood gradient, followed by its error sum."""
        gradient_sums = np.zeros(self.weights.shape)
        error_sums = np.zeros(len(self.weights))
        # View as complex to update two weights at once, since scatter-add cost is per element.
        pairs = gradient_sums.view(complex).ravel()
        pair_offsets = np.arange(FAN_OUT // 2)
        for words in (
            tokenize(texts) for batch in batches for texts in blocks(batch["text"])
        ):
            hashes = hash_strings(words.distinct)
            codes = words.codes
            subclasses = self.classes.subclasses(hashes)[codes.values]
            for softmax in self._choices(
                codes.with_values(hashes[codes.values]), subclasses
            ):
                odds, totals = softmax.odds(self.weights)
                gradient = (odds / -totals[:, None]).astype(float).ravel()
                gradient[softmax.chosen] = errors = 1 + gradient[softmax.chosen]
                for rows in softmax.rows:
                    np.add.at(error_sums, rows, errors)
                    pair_indices = rows[:, None] * len(pair_offsets) + pair_offsets
                    np.add.at(pairs, pair_indices.ravel(), gradient.view(complex))
        pages = np.column_stack([gradient_sums, error_sums]).reshape(
            -1, PAGE_ROWS, FAN_OUT + 1
        )
        yield from _pages_to_batches(dict(enumerate(pages)))

    def stepped(
        self, pages: pa.Table, error_sums: np.ndarray
    ) -> tuple["MaxEnt", np.ndarray]:
        """Apply one gradient step and return the updated model and cumulative error sums."""
        totals = _sum_pages(pages.to_batches())
        sums = np.vstack([totals[page] for page in range(len(error_sums) // PAGE_ROWS)])
        error_sums = error_sums + sums[:, -1]
        updates = sums[:, :-1] / (PRIOR_PRECISION + CURVATURE * error_sums[:, None])
        return (
            MaxEnt(self.classes, self.weights + updates.astype(np.float32)),
            error_sums,
        )

    def _choices(
        self, hashes: Ragged, subclasses: np.ndarray
    ) -> Iterator[SoftmaxBatch]:
        num_rows = len(self.weights)
        priors = self.classes.priors
        for start in range(0, len(subclasses), BATCH_TOKENS):
            tokens = slice(start, start + BATCH_TOKENS)
            rows = self._feature_rows(hashes, tokens)
            class_ids, subclass_ids = np.divmod(subclasses[tokens], FAN_OUT)
            offsets = FAN_OUT * np.arange(len(class_ids))
            yield SoftmaxBatch(tokens, rows, priors[0], offsets + class_ids)
            subclass_rows = (rows + (1 + class_ids)) & (num_rows - 1)
            yield SoftmaxBatch(
                tokens,
                subclass_rows,
                priors.take(1 + class_ids, axis=0),
                offsets + subclass_ids,
            )

    def _feature_rows(self, hashes: Ragged, tokens: slice) -> np.ndarray:
        """Return the weight row index for each feature and each token in a batch."""
        overlap = min(tokens.start, CONTEXT_WORDS)
        window = hashes.between(tokens.start - overlap, tokens.stop)
        lagged = {
            n: window.lagged(n, -1)[overlap:] for n in range(1, CONTEXT_WORDS + 1)
        }
        keys = [
            hash_columns(seed, *map(lagged.get, lags))
            for seed, lags in enumerate(FEATURE_TEMPLATES)
        ]
        return (np.array(keys) >> np.uint64(64 - math.log2(len(self.weights)))).view(
            np.int64
        )


def add_pages(batches: Batches) -> Batches:
    """Sum the gradient pages from multiple tasks."""
    return _pages_to_batches(_sum_pages(batches))


def _pages_to_batches(pages: dict[int, np.ndarray]) -> Batches:
    if nonzero := {
        page: sums.astype(np.float32).tobytes()
        for page, sums in pages.items()
        if sums.any()
    }:
        yield pa.record_batch({"page": list(nonzero), "sums": list(nonzero.values())})


def _sum_pages(batches: Batches) -> dict[int, np.ndarray]:
    totals = defaultdict(lambda: np.zeros((PAGE_ROWS, FAN_OUT + 1)))
    for row in (row for batch in batches for row in batch.to_pylist()):
        totals[row["page"]] += np.frombuffer(row["sums"], np.float32).reshape(
            PAGE_ROWS, -1
        )
    return totals
