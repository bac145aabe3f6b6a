"""Exact word and line statistics for texts, and the ratios used as quality model features."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import Ragged, factorize
from forecourt.llm.texts import CHARACTER_BOUNDARY, Words, decode_utf8, iter_windows

SYMBOLS = "#*$%&|<>"
SENTENCE_TERMINATORS = ".!?。"
PHRASE_WORDS = 3
PHRASES_AT_ONCE = 1 << 18

CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS.count,
    "n_digits": str.isdigit,
    "n_letters": str.isalpha,
    "n_capitals": str.isupper,
}

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each ratio's numerator and denominator.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
    "sentences_per_word": ("n_sentences", "n_words"),
}


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every count named in ``COUNT_COLUMNS`` and ``RATIOS`` for each text."""
    words = Words.split(texts)
    codes = words.codes
    counts_per_word = _word_counts(words.distinct)
    return {
        "n_words": codes.lengths,
        "n_repeat_words": _count_repeated_phrase_words(codes),
        "n_stutters": codes.sums(codes.values == codes.lagged(1, -1)),
        **{
            name: codes.sums(counts[codes.values])
            for name, counts in counts_per_word.items()
        },
        **_line_counts(texts),
    }


def compute_ratios(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return one row per text and one column per ``RATIOS`` entry. 0/0 is treated as 0."""
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in RATIOS.values()
        ]
    )


def _word_counts(words: pa.Array) -> dict[str, np.ndarray]:
    totals = sum(map(_character_counts, iter_windows(words, CHARACTER_BOUNDARY)))
    counts = dict(zip(CHARACTER_CLASSES, totals))
    ends_sentence = pc.is_in(
        pc.utf8_slice_codeunits(words, -1), pa.array(list(SENTENCE_TERMINATORS))
    )
    return counts | {
        "word_chars": pc.utf8_length(words).to_numpy(),
        "n_letterless_words": counts["n_letters"] == 0,
        "n_sentences": ends_sentence.to_numpy(zero_copy_only=False),
    }


def _character_counts(words: pa.Array) -> np.ndarray:
    """Count characters, with one row per ``CHARACTER_CLASSES`` entry and one column per word."""
    code_points, _ = decode_utf8(Ragged.of_bytes(words))
    codes, unique_indices = factorize(code_points.values)
    chars = list(map(chr, code_points.values[unique_indices].tolist()))
    class_masks = (
        np.fromiter(map(predicate, chars), bool, len(chars))
        for predicate in CHARACTER_CLASSES.values()
    )
    return np.array([code_points.sums(mask[codes]) for mask in class_masks])


def _count_repeated_phrase_words(codes: Ragged) -> np.ndarray:
    """Count the words in each text that belong to an n-gram occurring more than once in that text.

    Equal n-grams have equal code sums, so long inputs are bucketed by that sum and processed one
    bucket at a time.
    """
    codes = codes.with_values(codes.values.astype(np.int32))
    # An n-gram padded at the start of a text is unique within that text, so it never matches.
    columns = [
        codes.owners.astype(np.int32),
        *(codes.lagged(lag, -1) for lag in range(PHRASE_WORDS)),
    ]
    num_buckets = len(codes.values) // PHRASES_AT_ONCE + 1
    bucket_ids = sum(columns) % num_buckets
    in_repeated_ngram = np.zeros(len(codes.values), bool)
    for bucket in range(num_buckets):
        ngram_ends = np.flatnonzero(bucket_ids == bucket)
        ngram_ids, _ = factorize(
            np.column_stack([column[ngram_ends] for column in columns])
        )
        repeated_ends = ngram_ends[np.bincount(ngram_ids)[ngram_ids] > 1]
        for lag in range(PHRASE_WORDS):
            in_repeated_ngram[repeated_ends - lag] = True
    return codes.sums(in_repeated_ngram)


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    raw_lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(raw_lines.values)).to_numpy() > 0
    )
    codes = raw_lines.values.dictionary_encode().indices.to_numpy()
    lines = Ragged(codes, raw_lines.offsets.to_numpy()).keep(has_word)
    num_distinct = np.bincount(
        np.unique(lines.owners << 32 | lines.values) >> 32, minlength=len(lines)
    )
    return {"n_lines": lines.lengths, "n_dup_lines": lines.lengths - num_distinct}
