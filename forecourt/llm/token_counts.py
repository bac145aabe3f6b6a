"""Exact token counts from a tokenizer compiled into finite-state transducers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from forecourt.llm.arrays import Ragged
from forecourt.llm.frames import with_struct_fields, sanitize_text
from forecourt.llm.merge_transducer import MergeTransducer
from forecourt.llm.texts import WORD_BOUNDARY, iter_windows
from forecourt.llm.vocabularies import ByteVocabulary
from forecourt.llm.word_splitter import WordSplitter
from forecourt.llm.workers import make_block_udf


class TokenCounter:
    """Chains two transducers: one splits texts into words, the other counts tokens per word."""

    def __init__(self, tokenizer_path: str) -> None:
        vocabulary = ByteVocabulary.read(tokenizer_path)
        added_tokens = vocabulary.description["added_tokens"]
        pre_tokenizer = vocabulary.description["pre_tokenizer"] or {}
        if (
            vocabulary.description["normalizer"]
            or vocabulary.word_end
            or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            != ("ByteLevel", False)
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                f"{tokenizer_path} does not split texts by the byte-level pattern"
            )
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = "|".join(map(regex.escape, longest_first)) or r"[^\s\S]"
        self._splitter = WordSplitter()
        self._transducer = MergeTransducer(vocabulary)

    def count(self, texts: pa.Array) -> dict[str, object]:
        segments = pc.split_pattern_regex(texts, self._special)
        segment_counts = sum(
            map(self._count_ordinary, iter_windows(segments.values, WORD_BOUNDARY))
        )
        counts_by_text = Ragged(segment_counts, segments.offsets.to_numpy())
        return {
            "n_tokens": counts_by_text.sums(segment_counts) + counts_by_text.lengths - 1
        }

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        words = self._splitter.split(Ragged.of_bytes(texts))
        tokens_per_word = self._transducer.count(Ragged.of_bytes(words.distinct))
        return words.codes.sums(tokens_per_word[words.codes.values])


def count_tokens(
    documents: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count of each text under a byte-level BPE tokenizer.

    No BOS or EOS token is added, and a special token in the text counts as one token. Null and
    empty texts have 0 tokens. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. An existing ``n_tokens`` column is overwritten. No shuffle is
    needed, and the broadcast size is proportional to the vocabulary.
    """
    counter = TokenCounter(tokenizer_path)
    count_udf = make_block_udf(documents.sparkSession, counter.count, "n_tokens long")
    return with_struct_fields(documents, count_udf(sanitize_text(text_col)))
