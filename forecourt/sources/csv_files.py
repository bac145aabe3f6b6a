"""CSV export readers and writers. Values are strings with whitespace, quotes and newlines intact.

Exports are read with ``csv_records``, which splits files of any size across tasks and allows
each file in a directory to have its own header and line endings.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.labels import DANISH_HEADERS
from forecourt.operators.merge import conform_to_schema
from forecourt.sources.csv_records import LINEAGE_COLUMNS, read_records
from forecourt.sources.schemas import ALTERNATE_COLUMNS, LEADING_COLUMNS, TABLES

CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Fail if a header does not match the declared schema, instead of silently misaligning columns.
READ_OPTIONS = {**CSV_DIALECT, "multiLine": "true", "enforceSchema": "false"}


def order_export_columns(column_names: Iterable[str]) -> list[str]:
    """Return the leading columns in their fixed order, then the rest sorted by code point."""
    column_names = set(column_names)
    return [name for name in LEADING_COLUMNS if name in column_names] + sorted(
        column_names - {*LEADING_COLUMNS}
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with headers to a new directory, with nulls and empty strings both blank."""
    df.write.options(**CSV_DIALECT, emptyValue="").partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output. Each file came from a single task, so it needs no splitting."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def with_row_no(records_df: DataFrame, offset: int = 0) -> DataFrame:
    """Add ``row_no``, using the existing value if present and ``source_row + offset`` otherwise."""
    existing_row_no = (
        F.col("row_no").cast("bigint")
        if "row_no" in records_df.columns
        else F.lit(None)
    )
    return records_df.withColumn(
        "row_no", F.coalesce(existing_row_no, F.col("source_row") + offset)
    )


def read_numbered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as string columns, plus ``row_no`` and ``LINEAGE_COLUMNS``.

    Raises ``FileNotFoundError`` if ``path`` has no CSV file with a header.
    """
    records_df = read_records(spark, str(path))
    if set(records_df.columns) == set(LINEAGE_COLUMNS):
        raise FileNotFoundError(f"no CSV file with a header at {path}")
    return with_row_no(records_df)


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a crawler export into the ``raw_listings`` schema, plus ``source_row``.

    Missing columns are filled with nulls.
    """
    return conform_to_schema(
        read_numbered_csv(spark, path), TABLES["raw_listings"], keep=["source_row"]
    )


def read_legacy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a legacy export with English or Danish headers into the ``legacy_listings`` schema."""
    return conform_to_schema(
        rename_danish_headers(read_numbered_csv(spark, path)), TABLES["legacy_listings"]
    )


def rename_danish_headers(df: DataFrame) -> DataFrame:
    """Rename the Danish headers of the oldest exports to the ``legacy_listings`` column names."""
    column_mapping = {
        old: ALTERNATE_COLUMNS.get(new, new) for old, new in DANISH_HEADERS.items()
    }
    return df.withColumnsRenamed(
        {old: column_mapping[old] for old in df.columns if old in column_mapping}
    )
