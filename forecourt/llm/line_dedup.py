"""Line-level deduplication across documents, for boilerplate such as menus and licence notices."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import quoted
from forecourt.llm.frames import materialize, sanitize_text
from forecourt.operators.joins import LookupTable

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate lines across documents, and add ``n_lines`` (original count) and ``n_dropped``.

    Lines are compared by a 128-bit hash after trimming ASCII whitespace and lowercasing A-Z. A
    line of at least ``min_length`` code points that occurs in at least ``min_documents`` documents
    is kept only in the document with the smallest key, which retains all of its occurrences.

    A null or empty text counts as one empty line and is returned as an empty string. A text whose
    lines are all dropped is also returned empty. Rows that share a key count as one document and
    are all preserved. Rows with a null key do not count as documents, but lines duplicated across
    other documents are still removed from them. Empty input gives empty output. Existing
    ``n_lines`` and ``n_dropped`` columns are overwritten.

    Only hashes and positions are shuffled to find duplicates. To handle skew, frequent lines are
    pre-aggregated within each task and salted in the join. Texts are shuffled only if the
    positions are too large to broadcast.
    """
    original_text = sanitize_text(text)
    input_columns = documents.drop("n_lines", "n_dropped").columns
    rows_df = documents.select(
        F.struct(*map(quoted, input_columns)).alias("row"),
        F.struct(
            F.col(quoted(key)).alias("key"), F.xxhash64(original_text).alias("hash")
        ).alias("doc"),
    )
    lines = F.split(sanitize_text(F.col("row")[text]), "\n")
    hashed_df = materialize(
        _hash_lines(rows_df.select("doc", F.posexplode(lines)), min_length)
    )
    duplicates_df = (
        hashed_df.groupBy("high", "low")
        .agg(
            F.count_distinct("doc.key").alias("holders"),
            F.min("doc.key").alias("keeper"),
        )
        .where(F.col("holders") >= min_documents)
        .drop("holders")
    )
    dropped_positions_df = (
        LookupTable.of_stored(materialize(duplicates_df))
        .join_to(hashed_df, ["high", "low"], "inner")
        .where(~F.col("doc.key").eqNullSafe(F.col("keeper")))
        .groupBy("doc")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    joined_df = LookupTable.of_stored(materialize(dropped_positions_df)).join_to(
        rows_df, ["doc"]
    )
    joined_df = joined_df.withColumn("lines", lines)
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(kept_positions, lambda pos: F.col("lines")[pos]), "\n"
    )
    output_text = F.when(
        F.col("dropped").isNull(), sanitize_text(F.col("row")[text])
    ).otherwise(deduped_text)
    return joined_df.select(
        F.col("row").withField(quoted(text), output_text).alias("row"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")


def _hash_lines(lines_df: DataFrame, min_length: int) -> DataFrame:
    line = F.col("line")
    trimmed_df = lines_df.select(
        "doc", "pos", F.btrim("col", F.lit(ASCII_WHITE_SPACE)).alias("line")
    )
    # lower() also affects non-ASCII letters, so use it only on pure ASCII lines. The rest fall
    # back to translate(), which is much slower.
    lowercased = F.when(
        F.length(line) == F.octet_length(line), F.lower(line)
    ).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    return (
        trimmed_df.where(F.length(line) >= min_length)
        .withColumn("line", lowercased)
        .select(
            "doc",
            "pos",
            F.xxhash64(line).alias("high"),
            F.xxhash64(F.lit(1), line).alias("low"),
        )
    )
