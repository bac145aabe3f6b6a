"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the data directory. All but the
last preserve the input schema. Every stage accepts an empty DataFrame and processes very long
texts without truncation.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.frames import materialize
from forecourt.llm.jaccard_join import deduplicate_by_group, find_near_duplicate_groups
from forecourt.llm.jobs import fit_language_identifier, pack_documents, read_table
from forecourt.llm.line_dedup import drop_repeated_lines
from forecourt.llm.quality import QualityFilter
from forecourt.operators.partitioning import with_column_evaluated_once

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Minimum word count for a document that loses most of its text to line deduplication.
MIN_DOCUMENT_WORDS = 50


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the row in ``document`` so operators cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the labelled languages.

    A null ``lang`` only excludes the document from training. If no document is labelled, only
    texts without letters are dropped. Duplicate rows are kept or dropped together.
    """
    return (
        fit_language_identifier(docs)
        .identify(_nest_document(docs))
        .where("NOT rejected")
        .select("document.*")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts rejected by the quality rules or by a tree model trained on the ``labels`` table.

    Null and empty texts fail the minimum word count. Duplicate rows are kept or dropped together.
    """
    quality_filter = QualityFilter.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality_filter.judge(_nest_document(docs)).where("kept").select("document.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first one, and update ``n_chars``.

    A document is dropped if it loses over half its characters and has fewer than
    ``MIN_DOCUMENT_WORDS`` words left. This is typical of duplicates, which the next stage could no
    longer detect. Null and empty texts are kept as empty strings. Rows that share an id count as
    one document.
    """
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", length)
    is_mostly_removed = (F.col("n_dropped") > 0) & (
        2 * F.length("text") < F.length("document.text")
    )
    is_short = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) < MIN_DOCUMENT_WORDS
    deduped_df = with_column_evaluated_once(
        drop_repeated_lines(_nest_document(docs)), "kept", F.col("text")
    )
    deduped_df = deduped_df.withColumn("text", F.col("kept")).where(
        ~(is_mostly_removed & is_short)
    )
    return deduped_df.select(updated_doc.alias("updated")).select("updated.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group and deduplicate identical rows.

    Null texts and texts without words are never grouped, so they are kept.
    """
    return deduplicate_by_group(docs, find_near_duplicate_groups(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    A null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
