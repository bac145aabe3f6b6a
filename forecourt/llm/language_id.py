"""Language identification using one Kneser-Ney character n-gram model per language."""

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import quoted
from forecourt.llm.arrays import GOLDEN_RATIO_64, Ragged, factorize
from forecourt.llm.frames import (
    materialize,
    deterministic_uniform,
    with_struct_fields,
    sanitize_text,
)
from forecourt.llm.kneser_ney import KneserNey, suffix_hashes
from forecourt.llm.texts import (
    CHARACTER_BOUNDARY,
    NUM_CODE_POINTS,
    decode_utf8,
    all_unicode_characters,
    to_code_points,
    iter_windows,
)
from forecourt.llm.workers import Batches, make_block_udf, blocks, map_batches
from forecourt.operators.joins import LookupTable
from forecourt.operators.ranking import top_n_per_key

UNDETERMINED = "und"
SPACE = ord(" ")

# Every Nth sampled document is held out from training to calibrate the rejection thresholds.
CALIBRATION_PERIOD = 5


@functools.cache
def _build_alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables by code point: the normalized symbol and an is-letter flag.

    A normalized symbol is a lowercase letter, a combining mark or a space.
    """
    all_chars = all_unicode_characters()
    letters, marks = (
        regex.sub(rf"\P{{{category}}}+", "", all_chars) for category in "LM"
    )
    symbols = np.full(NUM_CODE_POINTS, SPACE, np.uint32)
    is_letter = np.zeros(NUM_CODE_POINTS, bool)
    symbols[to_code_points(letters + marks)] = [
        ord(char.lower()[0]) for char in letters + marks
    ]
    is_letter[to_code_points(letters)] = True
    return symbols, is_letter


def _extract_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[Ragged, np.ndarray]]:
    """Yield dictionary-encoded n-grams for each window: codes per text and the n-gram per code.

    An n-gram belongs to the window in which it ends. When a text spans several windows, its last
    n-gram is carried over as context for the next one.
    """
    context = np.full((len(texts), order), SPACE, np.uint32)
    for window in iter_windows(texts, CHARACTER_BOUNDARY):
        code_points, _ = decode_utf8(Ragged.of_bytes(window))
        symbols = code_points.with_values(_build_alphabet()[0].take(code_points.values))
        symbols = symbols.keep(
            (symbols.values != SPACE) | (symbols.lagged(1, context) != SPACE)
        )
        columns = [symbols.lagged(lag, context) for lag in reversed(range(order))]
        hashes = np.zeros(len(symbols.values), np.uint64)
        for column in columns:
            hashes += column
            hashes *= GOLDEN_RATIO_64
        codes, unique_indices = factorize(hashes)
        ngrams = np.column_stack([column[unique_indices] for column in columns])
        non_empty = symbols.lengths > 0
        context[non_empty] = ngrams[codes[symbols.offsets[1:][non_empty] - 1]]
        yield symbols.with_values(codes), ngrams


def _count_ngrams(batches: Batches, order: int) -> Batches:
    for batch in batches:
        languages = batch["language"].dictionary_encode()
        for index, language in enumerate(languages.dictionary):
            text_blocks = blocks(
                batch["text"].filter(languages.indices.to_numpy() == index)
            )
            for codes, ngrams in (
                window
                for texts in text_blocks
                for window in _extract_ngrams(texts, order)
            ):
                flat = Ragged(
                    ngrams.ravel().astype(np.int32), order * np.arange(len(ngrams) + 1)
                )
                yield pa.record_batch(
                    [
                        pa.repeat(language, len(ngrams)),
                        flat.to_lists(),
                        np.bincount(codes.values),
                    ],
                    ["language", "gram", "count"],
                )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their cross-entropy rejection thresholds."""

    order: int
    models: dict[str, KneserNey]
    limits: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        order: int = 4,
        documents_per_language: int = 2000,
        false_rejection_rate: float = 0.01,
        key: str = "doc_id",
        text: str = "text",
        language: str = "lang",
    ) -> "LanguageIdentifier":
        """Train on the full text of at most ``documents_per_language`` rows per language.

        Rows are sampled by a hash of key and text. Rows with a null language or no letters are
        ignored. N-grams are not pruned, so the sample size bounds what is collected and broadcast.

        Each language's rejection threshold is the midpoint between the median cross-entropy of its
        held-out texts and that of the same texts reversed. The threshold is raised if it would
        reject more than ``false_rejection_rate`` of the held-out texts.
        """
        valid_df = labelled_df.select(
            F.col(quoted(language)).cast("string").alias("language"),
            deterministic_uniform(quoted(key), quoted(text)).alias("draw"),
            sanitize_text(text).alias("text"),
        ).where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
        sample_df = materialize(_sample_per_language(valid_df, documents_per_language))
        is_held_out = F.col("rank") % CALIBRATION_PERIOD == 0
        counts = (
            map_batches(
                sample_df.where(~is_held_out).select("language", "text"),
                functools.partial(_count_ngrams, order=order),
                "language string, gram array<int>, count long",
            )
            .groupBy("language", "gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = counts["language"].combine_chunks().dictionary_encode()
        ngrams = counts["gram"].combine_chunks().flatten().to_numpy().reshape(-1, order)
        models = {}
        for index, name in enumerate(languages.dictionary.to_pylist()):
            mask = languages.indices.to_numpy() == index
            models[name] = KneserNey.estimate(
                ngrams[mask], counts["count"].to_numpy()[mask]
            )
        uncalibrated = cls(order, dict(sorted(models.items())))
        # Include the first text as a fallback for languages with too few texts to hold any out.
        return uncalibrated._calibrated(
            sample_df.where(is_held_out | (F.col("rank") == 1)), false_rejection_rate
        )

    def identify(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``cross_entropy`` (bits per symbol), ``score`` and ``rejected``.

        ``lang_pred`` is the language with the lowest cross-entropy, with ties broken by name.
        ``score`` ranges from 0 to 1 and equals 0.5 at that language's threshold; texts scoring
        lower are ``rejected``. Texts that are null or have no letters are ``und`` and rejected,
        with score 0 and null cross-entropy. If no models were trained, all other texts are also
        ``und`` but are not rejected.

        Rows are classified independently without a shuffle, so duplicates are preserved and empty
        input gives empty output. Very long texts are processed in windows without truncation.
        Existing columns with any of the four output names are overwritten.
        """
        schema = (
            "lang_pred string, cross_entropy double, score double, rejected boolean"
        )
        classify_udf = make_block_udf(documents.sparkSession, self._judge, schema)
        return with_struct_fields(documents, classify_udf(sanitize_text(text)))

    def _judge(self, texts: pa.Array) -> dict[str, object]:
        # Row 0 represents "undetermined"; its infinite cost ranks it behind every model.
        bits = np.zeros((1 + len(self.models), len(texts)))
        bits[0] = np.inf
        lengths = np.zeros(len(texts), np.int64)
        has_letter = np.zeros(len(texts), bool)
        for codes, ngrams in _extract_ngrams(texts, self.order):
            hashes = suffix_hashes(ngrams)
            for row, model in enumerate(self.models.values(), start=1):
                bits[row] += codes.sums(model.bits(hashes).take(codes.values))
            has_letter |= (
                codes.sums(_build_alphabet()[1][ngrams[:, -1]].take(codes.values)) > 0
            )
            lengths += codes.lengths
        best = bits.argmin(axis=0) * has_letter
        entropy = np.where(best, bits.min(axis=0), 0) / np.maximum(lengths, 1)
        thresholds = np.array(
            [-np.inf, *(self.limits.get(name, np.inf) for name in self.models)]
        )
        return {
            "lang_pred": pa.array([UNDETERMINED, *self.models]).take(best),
            "cross_entropy": pa.array(entropy, mask=best == 0),
            # Per-symbol posterior against a background model whose cross-entropy is the threshold.
            "score": 1 / (1 + np.exp2(entropy - thresholds[best])),
            "rejected": np.where(best, entropy > thresholds[best], ~has_letter),
        }

    def _calibrated(
        self, texts: DataFrame, false_rejection_rate: float
    ) -> "LanguageIdentifier":
        both_directions = F.posexplode(F.array("text", F.reverse("text"))).alias(
            "backwards", "text"
        )
        forward_entropy = F.when(F.col("backwards") == 0, F.col("cross_entropy"))
        reversed_entropy = F.when(F.col("backwards") == 1, F.col("cross_entropy"))
        midpoint = (F.median(forward_entropy) + F.median(reversed_entropy)) / 2
        thresholds_df = (
            self.identify(texts.select("language", both_directions))
            .groupBy("language")
            .agg(
                F.greatest(
                    midpoint, F.percentile(forward_entropy, 1 - false_rejection_rate)
                ).alias("limit")
            )
        )
        return replace(self, limits=dict(thresholds_df.dropna().collect()))


def _sample_per_language(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` rows per language with the lowest ``draw`` values.

    A prefilter limits the shuffle to about twice that many rows.
    """
    counted_df = LookupTable.of(df.groupBy("language").count()).join_to(
        df, ["language"], "inner"
    )
    candidates_df = counted_df.where(F.col("draw") * F.col("count") < 2 * size)
    return top_n_per_key(candidates_df, ["language"], ["draw"], size, "rank").drop(
        "draw", "count"
    )
