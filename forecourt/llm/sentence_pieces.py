"""SentencePiece BPE encoding and decoding on flat arrays.

Rows are processed independently without a shuffle: duplicates are preserved, empty input produces
empty output, and result columns overwrite input columns of the same name. Only the vocabulary is
broadcast.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from forecourt.functions.text import quoted
from forecourt.llm.arrays import Ragged
from forecourt.llm.frames import with_struct_fields, sanitize_text
from forecourt.llm.merging import MergeRules
from forecourt.llm.texts import (
    WORD_BOUNDARY,
    NUM_CODE_POINTS,
    Words,
    decode_utf8,
    is_character_start,
    iter_windows,
)
from forecourt.llm.workers import make_block_udf

SPACE_MARK = "▁"
IDS_SPELLED_AT_ONCE = 1 << 18

# Detects unsupported model types, normalizers and whitespace rules, which encode this differently.
_PROBE_TEXT = "  Unsurprisingly, Ｗide ﬁgures\tcost  12345 \U000e0100 tokenizations "


class SentencePieceCodec:
    """Codec for a BPE model with byte fallback, identity normalization and a dummy prefix space."""

    def __init__(self, model_path: str) -> None:
        model = SentencePieceProcessor(model_file=model_path)
        vocab_ids = range(model.vocab_size())
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(i).replace(SPACE_MARK, " "): i
            for i in vocab_ids
            if not any(is_reserved(i) for is_reserved in reserved_checks)
        }
        ranks = np.unique(
            [-model.get_score(i) for i in vocab_ids], return_inverse=True
        )[1].tolist()
        self._rules = MergeRules(
            {
                (pieces[piece[:split]], pieces[piece[split:]]): (ranks[i], i)
                for piece, i in pieces.items()
                for split in range(1, len(piece))
                if piece[:split] in pieces and piece[split:] in pieces
            }
        )
        self._unknown_id = model.unk_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._character_ids = np.full(NUM_CODE_POINTS, -1, np.int32)
        token_bytes = [b""] * len(vocab_ids)
        for piece, i in pieces.items():
            token_bytes[i] = piece.encode()
            if len(piece) == 1:
                self._character_ids[ord(piece)] = i
        self._opens_with_space = np.array([token[:1] == b" " for token in token_bytes])
        self._separates = _build_boundary_table(Ragged.of_bytes(pa.array(token_bytes)))
        for byte, i in enumerate(self._byte_ids):
            token_bytes[i] = bytes([byte])
        token_bytes[self._unknown_id] = model.decode([self._unknown_id]).encode()
        self._spellings = Ragged.of_bytes(pa.array(token_bytes))
        if self._encode(pa.array([_PROBE_TEXT])).values.tolist() != model.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"{model_path} is not a lossless BPE model with byte fallback"
            )
        if not self._separates[ord("!") : ord("~") + 1, ord(" ")].all():
            raise ValueError(
                f"{model_path} has pieces that reach from one word into the next"
            )

    def encode(self, texts: pa.Array) -> dict[str, object]:
        return {"ids": self._encode(texts).to_lists()}

    def decode(self, ids: pa.Array) -> dict[str, object]:
        rows = Ragged.of_lists(ids)
        in_vocab = (rows.values >= 0) & (rows.values < len(self._spellings))
        values = np.where(in_vocab, rows.values, self._unknown_id).astype(np.int64)
        return {"decoded": self._decode(rows.with_values(values))}

    def round_trip(self, texts: pa.Array) -> dict[str, object]:
        encoded = self.encode(texts)
        return encoded | self.decode(encoded["ids"])

    def _encode(self, texts: pa.Array) -> Ragged:
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        prefixed = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return Ragged.rejoined(
            map(self._encode_window, iter_windows(prefixed, WORD_BOUNDARY))
        )

    def _encode_window(self, window: pa.Array) -> Ragged:
        data = Ragged.of_bytes(window)
        byte_pairs = np.roll(data.values, 1).astype(np.uint16) << 8 | data.values
        is_word_start = self._separates.take(byte_pairs)
        is_word_start[data.starts] = True
        words = Words.cut(data, is_word_start)
        symbols = self._first_symbols(Ragged.of_bytes(words.distinct))
        return words.codes.expand(self._rules.tokens(symbols))

    def _first_symbols(self, words: Ragged) -> Ragged:
        """Return one symbol per character, or one per byte for out-of-vocabulary characters."""
        code_points, positions = decode_utf8(words)
        widths = np.diff(positions, append=len(words.values))
        ids = np.repeat(self._character_ids[code_points.values], widths)
        is_oov = ids < 0
        ids[is_oov] = self._byte_ids[words.values[is_oov]]
        return words.with_values(ids).keep(is_oov | is_character_start(words.values))

    def _decode(self, ids: Ragged) -> pa.Array:
        is_control = (self._spellings.lengths == 0)[ids.values]
        if is_control.any():
            # A control token decodes to nothing, but it terminates an incomplete UTF-8 sequence.
            is_continuation = np.isin(ids.values, self._byte_ids[0x80:0xC0])
            ids.values[np.roll(is_control, 1) & is_continuation] = self._byte_ids[0xFF]
            ids = ids.keep(~is_control)
        has_prefix_space = np.zeros(len(ids), bool)
        has_prefix_space[ids.lengths > 0] = self._opens_with_space[
            ids.values[ids.starts]
        ]
        chunks = ids.cut_at(
            range(IDS_SPELLED_AT_ONCE, len(ids.values), IDS_SPELLED_AT_ONCE)
        )
        decoded = Ragged.rejoined(
            chunk.expand(self._spellings) for chunk in chunks
        ).to_binary()
        decoded = pc.if_else(
            has_prefix_space, pc.binary_replace_slice(decoded, 0, 1, b""), decoded
        )
        try:
            return decoded.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in decoded.to_pylist()
            )
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])


def _build_boundary_table(pieces: Ragged) -> np.ndarray:
    """Build a lookup table of byte pairs that straddle a character boundary no piece crosses."""
    is_boundary = np.tile(is_character_start(np.arange(256)), (257, 1))
    previous_bytes = pieces.with_values(pieces.values.astype(np.int64)).lagged(1, 256)
    is_boundary[previous_bytes, pieces.values] = False
    return is_boundary[:256]


def encode_pieces(
    documents: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``ids``, the token IDs of each full text without BOS or EOS. Null text has no tokens."""
    encode_udf = make_block_udf(
        documents.sparkSession, SentencePieceCodec(model_path).encode, "ids array<int>"
    )
    return with_struct_fields(documents, encode_udf(sanitize_text(text_col)))


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text decoded from each list of token IDs.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary IDs decode as the
    unknown token, and each invalid UTF-8 byte becomes U+FFFD.
    """
    decode_udf = make_block_udf(
        df.sparkSession, SentencePieceCodec(model_path).decode, "decoded string"
    )
    return with_struct_fields(df, decode_udf(F.col(quoted(ids_col))))


def round_trip_pieces(
    documents: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` in one pass, to show where tokenization is lossy."""
    schema = "ids array<int>, decoded string"
    round_trip_udf = make_block_udf(
        documents.sparkSession, SentencePieceCodec(model_path).round_trip, schema
    )
    return with_struct_fields(documents, round_trip_udf(sanitize_text(text_col)))
