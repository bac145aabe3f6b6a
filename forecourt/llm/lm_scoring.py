"""Document scoring with a maximum-entropy language model trained on the corpus."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import quoted
from forecourt.llm.arrays import IntMap, Ragged
from forecourt.llm.frames import (
    freeing_shuffles,
    materialize,
    sanitize_text,
    with_struct_fields,
)
from forecourt.llm.maxent import (
    PAGE_SCHEMA,
    MaxEnt,
    WordClasses,
    add_pages,
    tokenize,
    build_word_map,
)
from forecourt.llm.texts import hash_strings
from forecourt.llm.workers import (
    Batches,
    make_block_udf,
    blocks,
    map_batches,
    mapped_batches,
)
from forecourt.operators.joins import LookupTable

# Additive smoothing constant for the baseline model.
PSEUDO_COUNT = 0.1

# Words below this relative frequency are assigned to the subclass of rare and unknown words.
RARE_WORD_FRACTION = 1e-5

# At this many tokens per weight row, a task's input text is about the same size as its gradient.
TOKENS_PER_WEIGHT_ROW = 4

_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class UnigramModel:
    """Training token statistics and two word probability estimators derived from them."""

    tokens: int
    types: int
    seen_once: int
    seen_twice: int

    def baseline(self, count: np.ndarray | Column) -> np.ndarray | Column:
        """Return the additively smoothed probability, with one extra type for all unknown words."""
        return (count + PSEUDO_COUNT) / (self.tokens + PSEUDO_COUNT * (self.types + 1))

    def of_known(self, count: np.ndarray | Column) -> np.ndarray | Column:
        """Return the probability under absolute discounting, which is used within a subclass."""
        return (count - self._discount) / max(self.tokens, 1)

    @property
    def of_unknown(self) -> float:
        """Probability of an unseen word: equal to a singleton's, taken from the discounted mass."""
        return (1 - self._discount) / max(self.tokens, 1)

    @property
    def _discount(self) -> float:
        return (self.seen_once + 1) / (self.seen_once + 2 * self.seen_twice + 2)


@dataclass(frozen=True)
class _Scorer:
    """The broadcast part of the model: its weights and the counts of frequent words."""

    maxent: MaxEnt
    unigrams: UnigramModel
    counts: IntMap

    def __call__(self, texts: pa.Array) -> dict[str, object]:
        """Return each text's partial scores from broadcast data, plus its rare word counts."""
        words = tokenize(texts)
        codes = words.codes
        hashes = hash_strings(words.distinct)
        counts = self.counts.get(hashes)
        is_frequent, counts = counts > 0, counts.clip(1)

        def sum_per_text(per_word: np.ndarray) -> np.ndarray:
            return codes.sums(per_word[codes.values])

        subclasses = self.maxent.classes.subclasses(hashes)[codes.values]
        gain = self.maxent.context_gain(
            codes.with_values(hashes[codes.values]), subclasses
        )
        rare_codes = codes.keep(~is_frequent[codes.values])
        pairs, pair_counts = np.unique(
            rare_codes.owners << 32 | rare_codes.values, return_counts=True
        )
        text_ids, word_ids = np.divmod(pairs, 1 << 32)
        entries = pa.StructArray.from_arrays(
            [words.distinct.take(word_ids), pair_counts], ["word", "times"]
        )
        return {
            "n_tokens": codes.lengths,
            "n_known": sum_per_text(is_frequent),
            "base_score": sum_per_text(
                is_frequent * np.log10(self.unigrams.baseline(counts))
            ),
            "score": sum_per_text(
                is_frequent * np.log10(self.unigrams.of_known(counts))
            )
            + codes.sums(gain),
            "rare": Ragged(
                entries, np.searchsorted(text_ids, np.arange(len(texts) + 1))
            ).to_lists(),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A language model with fixed-size weights and a vocabulary that grows with the corpus."""

    scorer: _Scorer
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        hash_bits: int = 18,
        frequent_words: int = 500_000,
        steps: int = 8,
        text: str = "text",
    ) -> "LanguageModel":
        """Count all tokens, then train for one epoch of mini-batch gradient descent.

        Texts are assigned by hash to one of ``steps`` mini-batches. Spark sums each batch's
        gradient before a single weight update, so the model is independent of partitioning. A
        word's subclass is determined by its relative frequency, regardless of corpus size.

        Only ``2 ** hash_bits`` weight rows and the counts of the top ``frequent_words`` words are
        broadcast. The remaining counts are looked up with a join, so ``frequent_words`` does not
        affect scores once it reaches 1 / ``RARE_WORD_FRACTION``. Null texts are treated as empty,
        long texts are not truncated, and duplicate rows are counted each time they occur.
        """
        texts = documents.select(sanitize_text(text).alias("text"))
        partial_counts_df = map_batches(texts, _count_words, "word string, count long")
        vocabulary = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        totals_df = vocabulary.selectExpr(
            "coalesce(sum(count), 0)",
            "count(*)",
            "count_if(count = 1)",
            "count_if(count = 2)",
        )
        unigrams = UnigramModel(*totals_df.first())
        top_words = _most_frequent_words(vocabulary, frequent_words)
        words = top_words["word"].combine_chunks()
        counts = top_words["count"].to_numpy()
        num_clustered = np.count_nonzero(
            counts >= unigrams.tokens * max(RARE_WORD_FRACTION, 1 / frequent_words)
        )
        classes = WordClasses(
            words[:num_clustered], unigrams.of_known(counts[:num_clustered])
        )
        maxent = _run_gradient_descent(
            MaxEnt.untrained(classes, hash_bits), texts, unigrams.tokens, steps
        )
        return cls(
            _Scorer(maxent, unigrams, build_word_map(words, counts, default=0)),
            vocabulary,
        )

    @property
    def train_tokens(self) -> int:
        return self.scorer.unigrams.tokens

    def score(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each document's key, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        Texts are split on ASCII whitespace with A-Z lowercased, and an end token is appended.
        ``n_known`` is the number of tokens seen in training. ``score`` is the model's log10
        probability of the full text, and ``base_score`` is that of a smoothed unigram model.

        A null or empty text consists of just the end token. Long texts are not truncated and need
        a few numbers of memory per word. Each input row produces one output row, even if keys are
        duplicated or null. Empty input gives empty output, and other columns are ignored. Only
        words outside the broadcast vocabulary are shuffled, to look up their counts.
        """
        schema = (
            "n_tokens long, n_known long, base_score double, score double,"
            " rare array<struct<word: string, times: long>>"
        )
        score_udf = make_block_udf(documents.sparkSession, self.scorer, schema)
        df = documents.select(
            F.col(quoted(key)).alias("key"), sanitize_text(text).alias("text")
        )
        df = with_struct_fields(df, score_udf(F.col("text"))).drop("text")
        df = materialize(df.withColumn("row", F.monotonically_increasing_id()))

        unigrams = self.scorer.unigrams
        count = F.col("count")
        occurrences = F.col("times")
        probability = F.coalesce(unigrams.of_known(count), F.lit(unigrams.of_unknown))
        baseline = unigrams.baseline(F.coalesce(count, F.lit(0)))
        rare_scores_df = (
            LookupTable.of_stored(self.vocabulary)
            .join_to(df.select("row", F.inline("rare")), ["word"])
            .groupBy("row")
            .agg(
                F.sum(F.when(count.isNotNull(), occurrences)).alias("rare_n_known"),
                _fixed_point_sum(occurrences * F.log10(baseline)).alias(
                    "rare_base_score"
                ),
                _fixed_point_sum(occurrences * F.log10(probability)).alias(
                    "rare_score"
                ),
            )
        )
        return df.join(rare_scores_df, "row", "left").select(
            F.col("key").alias(key),
            "n_tokens",
            *(
                (F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))).alias(name)
                for name in _SUM_COLUMNS
            ),
        )


def num_gradient_tasks(
    num_tokens: float, num_partitions: float, cores: int, weight_rows: int
) -> int:
    """Return the task count for a step with ``num_tokens`` tokens, or ``num_partitions`` of input.

    Aims for one task per partition's worth of input, or one per core if that is more. The count
    is capped so that tasks do not send gradients larger than the text they process.
    """
    max_useful_tasks = math.ceil(num_tokens / (TOKENS_PER_WEIGHT_ROW * weight_rows))
    return max(1, min(max_useful_tasks, max(cores, math.ceil(num_partitions))))


def _run_gradient_descent(
    maxent: MaxEnt, texts: DataFrame, num_tokens: int, steps: int
) -> MaxEnt:
    spark = texts.sparkSession
    error_sums = np.zeros(len(maxent.weights))
    num_partitions = texts.rdd.getNumPartitions()
    cores = spark.sparkContext.defaultParallelism
    num_tasks = num_gradient_tasks(
        num_tokens / steps, num_partitions / steps, cores, len(error_sums)
    )
    for step in range(steps):
        batch_df = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(steps)) == step
        ).coalesce(num_tasks)
        with freeing_shuffles(spark), mapped_batches(
            batch_df, maxent.gradients, PAGE_SCHEMA
        ) as pages:
            gradient = (
                pages.repartition("page").mapInArrow(add_pages, PAGE_SCHEMA).toArrow()
            )
        maxent, error_sums = maxent.stepped(gradient, error_sums)
    return maxent


def _fixed_point_sum(values: Column) -> Column:
    """Sum in fixed point so that identical texts get identical scores regardless of row order."""
    scale = float(1 << 32)
    return F.sum(F.rint(values * scale).cast("long")) / scale


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        for words in map(tokenize, blocks(batch["text"])):
            counts = np.bincount(words.codes.values)
            yield pa.record_batch({"word": words.distinct, "count": counts})


def _most_frequent_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` most frequent words, using a histogram to find the cutoff count.

    The histogram is small: there are fewer than sqrt(2 * number of tokens) distinct counts.
    """
    histogram = vocabulary.groupBy("count").agg(F.count("*").alias("words"))
    histogram = histogram.toArrow().sort_by([("count", "descending")])
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= max_words
    ]
    top_df = vocabulary.where(
        F.col("count") >= int(top_counts[-1]) if len(top_counts) else F.lit(False)
    )
    return top_df.toArrow().sort_by([("count", "descending"), ("word", "ascending")])
