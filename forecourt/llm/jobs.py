"""Jobs that run the corpus operators on the tables in a data directory, with production settings.

Each job returns a compact report. Call the operators directly for the full texts, IDs and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.byte_pairs import round_trip_bpe
from forecourt.llm.conversations import build_conversation_examples
from forecourt.llm.embedding_dedup import find_embedding_duplicates
from forecourt.llm.frames import materialize, sanitize_text
from forecourt.llm.jaccard_join import find_near_duplicate_groups
from forecourt.llm.language_id import LanguageIdentifier
from forecourt.llm.line_dedup import drop_repeated_lines
from forecourt.llm.lm_scoring import LanguageModel
from forecourt.llm.packing import SequenceLimits, pack_examples, span
from forecourt.llm.periodic_runs import find_periodic_runs
from forecourt.llm.quality import QualityFilter
from forecourt.llm.sentence_pieces import round_trip_pieces
from forecourt.llm.sharding import assign_shards
from forecourt.llm.text_statistics import COUNT_COLUMNS
from forecourt.llm.token_counts import count_tokens
from forecourt.llm.vocabularies import resolve_tokenizer_path
from forecourt.llm.whitening import Whitening, distinct_vectors
from forecourt.operators.partitioning import repartition_small_scan

COUNTING_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
MAX_PADDING = 8
RECORD_HEADER_BYTES = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(modulus: int) -> Column:
    """Flag a deterministic holdout of 1 in ``modulus`` documents. Null IDs are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % modulus)
        .eqNullSafe(0)
        .alias("held_out")
    )


def fit_language_identifier(documents: DataFrame) -> LanguageIdentifier:
    """Fit a language identifier on the labelled documents, excluding a 20% holdout."""
    return LanguageIdentifier.fit(documents.where(~held_out(5)))


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences with loss on every token, splitting them to avoid padding.

    The segment limit equals the token limit, so that short documents can also fill a sequence.
    """
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    spans = F.array(span("text"))
    limits = SequenceLimits(segments=SequenceLimits.tokens)
    packed = pack_examples(
        documents, spans, tokenizer_path, END_OF_DOCUMENT_ID, limits, MAX_PADDING
    )
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "ids",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context limit."""
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    return count_tokens(
        documents, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, group and keep flag at a cosine threshold of 0.9."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-likelihood predictions as rejected."""
    documents = read_table(spark, data_dir, "documents")
    predictions = fit_language_identifier(documents).identify(
        repartition_small_scan(documents)
    )
    return predictions.select(
        "doc_id", held_out(5), "lang_pred", "score", "cross_entropy", "rejected"
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 40, seed: int = 0
) -> DataFrame:
    """Return each document's size, checksum, shard and slot in a shuffle balanced by row count.

    Adding a shard reassigns most rows, so ``grown_shard`` is always null.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (
            F.octet_length(sanitize_text("text")).cast("long") + RECORD_HEADER_BYTES
        ).alias("size"),
        F.crc32(sanitize_text("text")).alias("text_crc32"),
    )
    return assign_shards(records, shards, seed=seed).select(
        *records.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its IDs and decoded text."""
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    return round_trip_pieces(
        documents, resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model fitted on a 90% training split."""
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    model = LanguageModel.fit(documents.where(~held_out(10)))
    return model.score(documents).select(
        "doc_id",
        held_out(10),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped as duplicates of earlier documents, and hash the remaining text."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document segment in 4,096-token sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def packed_conversations(
    spark: SparkSession,
    data_dir: str,
    segments: int = 16,
    loss_tokens: int = 3584,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack instruction data into 4,096-token sequences, with token IDs and a loss mask per segment.

    Only assistant turns contribute to the loss. A conversation is split only if it exceeds a limit
    on its own.
    """
    examples = materialize(
        build_conversation_examples(read_table(spark, data_dir, "conversations"))
    )
    packed = pack_examples(
        examples,
        F.col("spans"),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        SequenceLimits(segments=segments, loss_tokens=loss_tokens),
        key="example",
    )
    return packed.select("example.*", "*").drop("example")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and trained tree model."""
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    quality_filter = QualityFilter.fit(documents, read_table(spark, data_dir, "labels"))
    scored = quality_filter.judge(documents)
    return scored.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "quality_score"
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its IDs and decoded text."""
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    return round_trip_bpe(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 16
) -> DataFrame:
    """Return each vector's top principal components at unit variance, fitted on distinct vectors."""
    embeddings = read_table(spark, data_dir, "embeddings")
    whitening = Whitening.fit(distinct_vectors(embeddings), components)
    return whitening.transform(embeddings).select("vec_id", "whitened")


def collapsed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutively repeated passages in each document and collapse each run to one copy."""
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    return find_periodic_runs(documents).select(
        "doc_id", "n_words", "runs", "collapsed"
    )
