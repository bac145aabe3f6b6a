"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import quoted
from forecourt.operators.joins import LookupTable
from forecourt.operators.partitioning import get_shuffle_partitions
from forecourt.sources.scratch import stage

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Above this many shuffle partitions per core, narrow DataFrames are repartitioned before writing.
FILES_PER_CORE = 4

# Per-session stack of previous shuffle cleanup settings, with one entry per active context.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = Lock()


def sanitize_text(text: str | Column) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(quoted(text)) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name."""
    temp_name = f"result_{uuid.uuid4().hex}"
    extended_df = df.withColumn(temp_name, struct_col)
    field_names = extended_df.schema[temp_name].dataType.names
    return (
        extended_df.drop(*field_names)
        .select("*", F.col(f"{temp_name}.*"))
        .drop(temp_name)
    )


def deterministic_uniform(*columns: str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / (1 << 52)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for queries that are built and run in the ``with`` block.

    With concurrent contexts, the last one to exit restores the session's original setting.
    """
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return stage(df)


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but avoid small files for DataFrames with only a few numbers per row.

    The shuffle partition count is sized for full texts, so with one file per partition the cost of
    writing and opening the files would outweigh that of the data.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_overpartitioned = get_shuffle_partitions(df) > FILES_PER_CORE * num_cores
    return materialize(df.repartition(num_cores) if is_overpartitioned else df)


def build_narrow_lookup(df: DataFrame) -> LookupTable:
    """Materialize a narrow DataFrame and measure its size for use as a lookup table in joins."""
    return LookupTable.of_stored(materialize_narrow(df))
