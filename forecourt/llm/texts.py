"""Utilities for splitting a block of texts into code points, words or bounded-size windows."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from forecourt.llm.arrays import Ragged

NUM_CODE_POINTS = 0x110000
WINDOW_BYTES = 1024 * 1024

# Where a window may start: at any character, or at a space after a visible ASCII character.
CHARACTER_BOUNDARY = re.compile(rb"[^\x80-\xbf]")
WORD_BOUNDARY = re.compile(rb"(?<=[!-~]) ")


def iter_windows(texts: pa.Array, boundary: re.Pattern[bytes]) -> Iterator[pa.Array]:
    """Iterate over texts in windows of about ``WINDOW_BYTES``, split at ``boundary`` matches.

    Every window contains all rows, with those outside the window left empty. Counts can therefore
    be summed across windows, and per-character arrays stay small even for a very long text.
    """
    data, split_offsets = Ragged.of_bytes(texts), [0]
    search_end = len(data.values) - WINDOW_BYTES // 2
    while match := boundary.search(
        data.values.data, split_offsets[-1] + WINDOW_BYTES, max(search_end, 0)
    ):
        split_offsets.append(match.start())
    if len(split_offsets) == 1:
        return iter([texts])
    return (
        window.to_binary().cast(texts.type) for window in data.cut_at(split_offsets[1:])
    )


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a character."""
    return data & 0xC0 != 0x80


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def decode_utf8(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Decode UTF-8 texts, returning their code points and the byte offset of each code point."""
    byte_offsets = np.flatnonzero(is_character_start(texts.values))
    code_points = to_code_points(str(texts.values, "utf-8"))
    return (
        Ragged(code_points, np.searchsorted(byte_offsets, texts.offsets)),
        byte_offsets,
    )


def all_unicode_characters() -> str:
    """Return every Unicode character except surrogates, for building lookup tables."""
    code_points = np.r_[0:0xD800, 0xE000:NUM_CODE_POINTS].astype("<u4")
    return code_points.tobytes().decode("utf-32-le")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a non-negative 63-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))
    return (hashes >> np.uint64(1)).view(np.int64)


@dataclass(frozen=True)
class Words:
    """Texts as dictionary-encoded words, so each distinct word is processed once per block."""

    codes: Ragged
    distinct: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace: space, tab, LF, VT, FF and CR."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.values.dictionary_encode()
        codes = Ragged(
            encoded.indices.to_numpy(), word_lists.offsets.to_numpy().astype(np.int64)
        )
        # Drop the empty strings produced by leading or trailing whitespace.
        is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
        codes = codes.keep(is_word[codes.values])
        remapped_codes = (np.cumsum(is_word) - 1)[codes.values]
        return cls(
            codes.with_values(remapped_codes), encoded.dictionary.filter(is_word)
        )

    @classmethod
    def cut(cls, texts: Ragged, is_word_start: np.ndarray) -> "Words":
        """Split texts at the bytes set in ``is_word_start``. Each text's first byte must be set."""
        starts = np.flatnonzero(is_word_start)
        words = Ragged(texts.values, np.append(starts, len(texts.values)))
        encoded = words.to_binary().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            Ragged(codes, np.searchsorted(starts, texts.offsets)), encoded.dictionary
        )

    def hashed(self) -> Ragged:
        """Return each text's word hashes, which unlike the codes are stable across blocks."""
        return self.codes.with_values(hash_strings(self.distinct)[self.codes.values])
