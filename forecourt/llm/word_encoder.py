"""Token id encoding for a lowercasing BPE tokenizer that marks word ends and drops whitespace."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forecourt.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from forecourt.llm.texts import WORD_BOUNDARY, Words, iter_windows
from forecourt.llm.vocabularies import ByteVocabulary

# Latin, Greek and Cyrillic letters for which normalisation is just one-to-one lowercasing.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ώЀ-џ]+$"

_PROBE_TEXT = "Ærø's  CAFÉ,\tΟΔΟΣ Москва! 2025 naïvely?"


class WordEncoder:
    """Encodes each distinct word in a block once.

    Words of plain letters, the vast majority, use vectorised BPE merging. Their trailing
    punctuation and all other words fall back to the ``tokenizers`` library.
    """

    def __init__(self, tokenizer_path: str) -> None:
        vocabulary = ByteVocabulary.read(tokenizer_path)
        self._library = Tokenizer.from_file(tokenizer_path)
        self._library.no_truncation()
        self._library.no_padding()
        self._rules = vocabulary.merge_rules()
        self._byte_ids = vocabulary.byte_ids()
        self._last_byte_ids = vocabulary.byte_ids(vocabulary.word_end)
        probe = pa.array([_PROBE_TEXT])
        if not np.array_equal(
            self.encode(probe).values, self._by_library(probe).values
        ):
            raise ValueError(
                f"{tokenizer_path} does not encode lower-cased words one by one"
            )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without adding special tokens."""
        return Ragged.rejoined(
            map(self._encode_window, iter_windows(texts, WORD_BOUNDARY))
        )

    def _encode_window(self, texts: pa.Array) -> Ragged:
        words = Words.split(texts)
        stems = pc.ascii_rtrim(words.distinct, string.punctuation)
        stems = pc.if_else(pc.match_substring_regex(stems, _PLAIN_WORD), stems, "")
        suffixes = _strip_prefix_bytes(
            words.distinct, pc.binary_length(stems).to_numpy()
        )
        stems = pc.utf8_lower(stems).dictionary_encode()
        suffixes = suffixes.dictionary_encode()
        token_ids = self._by_merging(stems.dictionary).followed_by(
            self._by_library(suffixes.dictionary)
        )
        index_pairs = np.column_stack(
            [stems.indices, suffixes.indices.to_numpy() + len(stems.dictionary)]
        )
        ids_per_word = Ragged(
            index_pairs.ravel(), 2 * np.arange(len(index_pairs) + 1)
        ).expand(token_ids)
        return words.codes.expand(ids_per_word)

    def _by_merging(self, words: pa.Array) -> Ragged:
        word_bytes = Ragged.of_bytes(words)
        symbols = self._byte_ids[word_bytes.values]
        last_positions = word_bytes.offsets[1:][word_bytes.lengths > 0] - 1
        symbols[last_positions] = self._last_byte_ids[word_bytes.values[last_positions]]
        return self._rules.tokens(word_bytes.with_values(symbols))

    def _by_library(self, words: pa.Array) -> Ragged:
        encode = self._library.encode
        token_ids = [
            encode(word, add_special_tokens=False).ids for word in words.to_pylist()
        ]
        return Ragged.of_lists(pa.array(token_ids, pa.list_(pa.int32())))


def _strip_prefix_bytes(words: pa.Array, prefix_lengths: np.ndarray) -> pa.Array:
    """Remove the first ``prefix_lengths[i]`` bytes from word i."""
    word_bytes = Ragged.of_bytes(words)
    lengths = word_bytes.lengths - prefix_lengths
    suffixes = Ragged(
        word_bytes.values[
            concat_ranges(word_bytes.offsets[:-1] + prefix_lengths, lengths)
        ],
        lengths_to_offsets(lengths),
    )
    return suffixes.to_binary().cast(pa.large_string())
