"""Quality filtering with two heuristic rules and boosted trees over document statistics."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import quoted
from forecourt.llm.frames import with_struct_fields, sanitize_text
from forecourt.llm.monotone_trees import BoostingParams, FlatTrees
from forecourt.llm.text_statistics import (
    COUNT_COLUMNS,
    RATIOS,
    compute_text_counts,
    compute_ratios,
)
from forecourt.llm.workers import make_block_udf

# The quality score is non-increasing in ratios marked -1 and non-decreasing in those marked 1.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "digit_share": -1,
    "letter_share": 1,
    "capital_share": -1,
    "letterless_word_share": -1,
    "repeat_word_share": -1,
    "stutter_share": -1,
    "dup_line_share": -1,
}


def _ratio_columns(texts: pa.Array) -> dict[str, object]:
    return dict(zip(RATIOS, compute_ratios(compute_text_counts(texts)).T))


@dataclass(frozen=True)
class QualityFilter:
    """A trained tree ensemble with thresholds for the heuristic rules and the model score."""

    trees: FlatTrees
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_size: int = 20_000,
        constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
        settings: BoostingParams = BoostingParams(),
        key: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ) -> "QualityFilter":
        """Train on at most ``sample_size`` labelled documents, sampled by a hash of the key.

        A label of 0 means low quality and any other value high quality. Null labels and labels
        with no matching document are ignored, and a key with conflicting labels counts as low
        quality. Unless both classes are present, every text scores 0.5, so only the rules apply.
        """
        texts_df = documents.select(
            F.col(quoted(key)).alias("key"), sanitize_text(text_col).alias("text")
        )
        sampled_labels_df = (
            labels.groupBy(F.col(quoted(key)).alias("key"))
            .agg(F.bool_and(F.col(quoted(label_col)).cast("boolean")).alias("good"))
            .dropna()
            .join(texts_df.select("key").distinct(), "key", "left_semi")
            .orderBy(F.xxhash64("key"))
            .limit(sample_size)
        )
        schema = ", ".join(f"{name} double" for name in RATIOS)
        ratios_udf = make_block_udf(documents.sparkSession, _ratio_columns, schema)
        sample = (
            with_struct_fields(
                texts_df.join(F.broadcast(sampled_labels_df), "key"),
                ratios_udf(F.col("text")),
            )
            .drop("text")
            .distinct()
            .orderBy(F.xxhash64("key"), *RATIOS)
            .limit(sample_size)
            .toArrow()
        )
        features = np.column_stack([sample[name].to_numpy() for name in RATIOS])
        feature_constraints = [constraints.get(name, 0) for name in RATIOS]
        return cls(
            FlatTrees.fit(
                features, sample["good"].to_numpy(), feature_constraints, settings
            )
        )

    def judge(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add five count columns, ``base_failed``, ``quality_score`` (0 to 1) and ``kept``.

        Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code
        points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
        line) and ``n_repeat_words`` (words in repeated trigrams). ``base_failed`` flags texts with
        too few words or too many repeated words. ``kept`` is true if a text passes both rules and
        scores at least ``min_score``.

        Null or empty text has all-zero counts and fails. Rows are scored independently without a
        shuffle, so duplicates are preserved and empty input produces empty output. Existing
        columns with the output names are overwritten.
        """
        fields = [f"{name} long" for name in COUNT_COLUMNS]
        fields += ["base_failed boolean", "quality_score double", "kept boolean"]
        quality_udf = make_block_udf(
            documents.sparkSession, self._judge, ", ".join(fields)
        )
        return with_struct_fields(documents, quality_udf(sanitize_text(text_col)))

    def _judge(self, texts: pa.Array) -> dict[str, object]:
        counts = compute_text_counts(texts)
        num_words = counts["n_words"]
        num_repeated = counts["n_repeat_words"]
        fails_rules = (num_words < self.min_words) | (
            100 * num_repeated > self.max_repeat_percent * num_words
        )
        score = self.trees.probability(compute_ratios(counts))
        passes_filter = ~fails_rules & (score >= self.min_score)
        return {
            **counts,
            "base_failed": fails_rules,
            "quality_score": score,
            "kept": passes_filter,
        }
