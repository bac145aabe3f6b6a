"""Byte-pair encoding (BPE) and decoding for tokenizers in the ``tokenizers`` JSON format.

Each word is stored as a doubly linked list of symbols, with candidate merges in a priority queue
ordered by rank, so encoding an n-byte word takes O(n log n) time. Only normalization and
pre-tokenization are delegated to the tokenizer's own rules, because they depend on the Unicode
tables it was built with. Words of plain letters need no such tables and take a fast path.
"""

import re
import string
from array import array
from collections.abc import Callable, Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.functions.text import quoted
from forecourt.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from forecourt.llm.frames import sanitize_text, with_struct_fields
from forecourt.llm.texts import WORD_BOUNDARY, Words, iter_windows
from forecourt.llm.vocabularies import BYTE_TO_CHAR, ByteVocabulary
from forecourt.llm.workers import make_block_udf

# Limits for the per-worker cache of token IDs by word. It is cleared when full (about 75 MB).
REMEMBERED_WORDS = 1 << 19
MAX_CACHED_WORD_LENGTH = 48

# Latin, Greek and Cyrillic letters that normalization leaves unchanged or lowercases one-to-one.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ώЀ-џ]+$"

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_PROBE_TEXT = "  Ærø's  CAFÉ,\tΟΔΟΣ Москва!\n 2025 naïvely? ĳſ "

# Marks a symbol that has been merged into its left neighbor.
_TOMBSTONE = -1


class MergeQueue:
    """Ranked BPE merge rules, each mapping a (left, right) symbol pair to a merged symbol."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]) -> None:
        self._merges = list(merges)
        self._ranks = {
            left << 32 | right: rank
            for rank, (left, right, _) in enumerate(self._merges)
        }

    def apply(self, word: list[int]) -> list[int]:
        """Merge adjacent pairs in rank order, leftmost first on ties, until no rule applies.

        Uses lazy deletion: stale heap entries are skipped when popped instead of being removed.
        """
        get_rank, merges = self._ranks.get, self._merges
        # The sentinel follows the last symbol and, at index -1, also precedes the first.
        symbols = [*word, _TOMBSTONE]
        prev_links = list(range(-1, len(word)))
        next_links = list(range(1, len(symbols)))
        heap = [
            (rank, pos)
            for pos, (left, right) in enumerate(pairwise(word))
            if (rank := get_rank(left << 32 | right)) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _TOMBSTONE
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank(symbols[prev_pos] << 32 | merged)) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank(merged << 32 | symbols[next_pos])) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class _WordMergeCache(dict[bytes, bytes]):
    """Cache of packed token IDs by normalized word. Merges are applied on a cache miss."""

    def __init__(self, queue: MergeQueue, vocabulary: ByteVocabulary) -> None:
        self._queue = queue
        self._inner_ids = vocabulary.byte_ids().tolist()
        self._last_ids = vocabulary.byte_ids(vocabulary.word_end).tolist()

    def __missing__(self, word: bytes) -> bytes:
        symbols = [self._inner_ids[byte] for byte in word]
        if word:
            symbols[-1] = self._last_ids[word[-1]]
        ids = array("i", self._queue.apply(symbols)).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


class BpeCodec:
    """Encodes and decodes batches of texts, applying merges once per distinct word."""

    def __init__(self, tokenizer_path: str) -> None:
        vocabulary = ByteVocabulary.read(tokenizer_path)
        tokenizer = Tokenizer.from_file(tokenizer_path)
        config = vocabulary.description
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        token_to_id = config["model"]["vocab"]
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        queue = MergeQueue(
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        )
        self._merged = _WordMergeCache(queue, vocabulary)
        sample, *_ = self._words(" A")
        self._lowers = sample.islower()
        self._keeps_blank = sample.startswith(b" ")
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splits_in_bulk = all(
            token[0] in string.punctuation for token in self._added
        )

        # A tokenizer without a decoder outputs the raw token strings joined by spaces.
        self._separator = b"" if config["decoder"] else b" "
        to_bytes = _token_to_bytes if config["decoder"] else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (token_to_id | self._added).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )

        tokenizer.no_truncation()
        tokenizer.no_padding()
        expected = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        actual = self._encode_window(pa.array([_PROBE_TEXT]))
        decoded = self._decode(actual)[0].as_py()
        if (actual.values.tolist(), decoded) != (
            expected,
            tokenizer.decode(expected, False),
        ):
            raise ValueError(
                f"{tokenizer_path} does not work on the words between blanks alone"
            )

    def encode(self, texts: pa.Array) -> dict[str, object]:
        return {"ids": self._encode(texts).to_lists()}

    def decode(self, id_lists: pa.Array) -> dict[str, object]:
        id_lists = id_lists.cast(pa.list_(pa.int64()))
        ids = Ragged.of_lists(id_lists).with_values(
            id_lists.flatten().fill_null(-1).to_numpy()
        )
        is_token = self._spellings.is_valid().to_numpy(zero_copy_only=False)
        ids = ids.keep((ids.values >= 0) & (ids.values < len(is_token)))
        return {"decoded": self._decode(ids.keep(is_token[ids.values]))}

    def round_trip(self, texts: pa.Array) -> dict[str, object]:
        ids = self._encode(texts)
        return {"ids": ids.to_lists(), "decoded": self._decode(ids)}

    def _encode(self, texts: pa.Array) -> Ragged:
        return Ragged.rejoined(
            map(self._encode_window, iter_windows(texts, WORD_BOUNDARY))
        )

    def _encode_window(self, texts: pa.Array) -> Ragged:
        """Encode in segments, splitting before each word's leading space, which no token spans."""
        data = Ragged.of_bytes(texts)
        is_start = (data.values == ord(" ")) & ~_IS_SPACE_LEAD_BYTE[
            np.roll(data.values, -1)
        ]
        is_start[data.offsets[1:][data.lengths > 0] - 1] = False
        is_start[data.starts] = True
        segments = Words.cut(data, is_start)
        words, remainders = (
            part.dictionary_encode() for part in self._split(segments.distinct)
        )
        ids = _encode_each(self._merged.__getitem__, words.dictionary)
        ids = ids.followed_by(_encode_each(self._encode_stretch, remainders.dictionary))
        index_pairs = np.column_stack(
            [words.indices, remainders.indices.to_numpy() + len(words.dictionary)]
        )
        return segments.codes.expand(
            Ragged(index_pairs.ravel(), 2 * np.arange(len(index_pairs) + 1)).expand(ids)
        )

    def _split(self, segments: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split each segment into a normalized plain word and a remainder.

        The word is empty unless the segment is a plain word with optional trailing punctuation.
        """
        data = Ragged.of_bytes(segments)
        words = pc.ascii_rtrim(segments.cast(pa.large_string()), string.punctuation)
        is_plain = pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD), self._splits_in_bulk
        )
        words = pc.if_else(is_plain, words, "")
        remainder_lengths = data.lengths - pc.binary_length(words).to_numpy()
        remainders = Ragged(
            data.values[
                concat_ranges(data.offsets[1:] - remainder_lengths, remainder_lengths)
            ],
            lengths_to_offsets(remainder_lengths),
        )
        words = words if self._keeps_blank else pc.ascii_ltrim(words, " ")
        return pc.utf8_lower(words) if self._lowers else words, remainders.to_binary()

    def _encode_stretch(self, text: bytes) -> bytes:
        ids = array("i")
        for part in self._added_pattern.split(text.decode()):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word in self._words(part):
                ids.frombytes(self._merged[word])
        return ids.tobytes()

    def _words(self, text: str) -> list[bytes]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        words = self._splitter.pre_tokenize_str(normalized)
        return [bytes(map(_CHAR_TO_BYTE.get, word)) for word, _ in words]

    def _decode(self, ids: Ragged) -> pa.Array:
        tokens = pa.LargeListArray.from_arrays(
            ids.offsets, self._spellings.take(ids.values)
        )
        joined = pc.binary_join(tokens, pa.scalar(self._separator, pa.large_binary()))
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )


_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(BYTE_TO_CHAR)}


def _encode_each(encode: Callable[[bytes], bytes], texts: pa.Array) -> Ragged:
    """Apply ``encode`` to each text and unpack the resulting bytes into int32 token IDs."""
    encoded = list(
        map(encode, texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
    )
    packed = Ragged.of_bytes(pa.array(encoded, pa.large_binary()))
    return Ragged(packed.values.view(np.int32), packed.offsets // 4)


def _token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token to raw bytes. Tokens outside that alphabet are UTF-8 encoded."""
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def encode_bpe(
    documents: DataFrame, tokenizer_path: str, text: str = "text"
) -> DataFrame:
    """Add or replace an ``ids`` column with the token IDs of each text, without truncation.

    Special tokens are not added, but any that appear in the text are mapped to their IDs. Null or
    empty text yields an empty list. Very long texts are processed in windows with the same result.
    Rows are encoded independently without a shuffle, so duplicates are preserved and empty input
    yields empty output.
    """
    codec = BpeCodec(tokenizer_path)
    encode_udf = make_block_udf(documents.sparkSession, codec.encode, "ids array<int>")
    return with_struct_fields(documents, encode_udf(sanitize_text(text)))


def decode_bpe(rows: DataFrame, tokenizer_path: str, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column by concatenating the vocabulary strings of each list of token IDs.

    Special tokens are kept. A null or empty list yields an empty string, null and unknown IDs are
    skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    decode_udf = make_block_udf(
        rows.sparkSession, BpeCodec(tokenizer_path).decode, "decoded string"
    )
    return with_struct_fields(rows, decode_udf(F.col(quoted(ids))))


def round_trip_bpe(
    documents: DataFrame, tokenizer_path: str, text: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` in one pass, equivalent to ``encode_bpe`` then ``decode_bpe``."""
    schema = "ids array<int>, decoded string"
    round_trip_udf = make_block_udf(
        documents.sparkSession, BpeCodec(tokenizer_path).round_trip, schema
    )
    return with_struct_fields(documents, round_trip_udf(sanitize_text(text)))
