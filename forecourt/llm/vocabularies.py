"""Tokenizer file loading. Files are read on the driver; executors receive compiled tables."""

import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np

from forecourt.llm.merging import MergeRules

# Byte-level vocabularies map printable bytes to themselves, and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_CHAR = [
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

    description: dict[str, Any]

    @classmethod
    def read(cls, path: str) -> "ByteVocabulary":
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(config)

    @property
    def word_end(self) -> str:
        return self.description["model"].get("end_of_word_suffix") or ""

    def byte_ids(self, suffix: str = "") -> np.ndarray:
        """Return the token id of each single byte with ``suffix`` appended."""
        vocab = self.description["model"]["vocab"]
        return np.array([vocab[char + suffix] for char in BYTE_TO_CHAR], np.int32)

    def token_bytes(self) -> list[bytes]:
        char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_TO_CHAR)}
        vocab = self.description["model"]["vocab"]
        return [token.translate(char_to_byte).encode("latin-1") for token in vocab]

    def merge_rules(self) -> MergeRules:
        vocab, merges = (self.description["model"][key] for key in ("vocab", "merges"))
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        return MergeRules(
            {
                (vocab[left], vocab[right]): (rank, vocab[left + right])
                for rank, (left, right) in enumerate(pairs)
            }
        )
