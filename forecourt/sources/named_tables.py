"""Tables in the session catalog, which SQL users can query by name.

A table bucketed by a unique key can be joined on that key without a shuffle. Each new version is
written to its own directory, and a single catalog call then switches the table's location. Readers
see either the old or the new version, a failed job changes nothing, and no file is ever deleted.
"""

import json
import math
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.text import sql_text
from forecourt.operators.partitioning import estimate_source_bytes
from forecourt.sources.warehouse import ConcurrentChangeError

# Rows take about 10x their on-disk size in memory, and one task sorts a bucket and all its changes.
BUCKET_BYTES = 16 << 20
MAX_BUCKETS = 100_000


class NamedTable:
    """An existing unpartitioned Parquet table, with its metadata captured at construction."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        if not spark.catalog.tableExists(name):
            raise LookupError(f"there is no table named {name}")
        self._spark, self.name = spark, name
        self._layout = metadata = self._describe()
        if metadata.get("provider", "").lower() != "parquet" or metadata.get(
            "partition_columns"
        ):
            raise ValueError(f"{name} is not a Parquet table without partitions")

    @classmethod
    def create(
        cls,
        rows: DataFrame,
        name: str,
        folder: str,
        key: str,
        buckets: int | None = None,
    ) -> "NamedTable":
        """Create a table in a new directory, bucketed by a unique key.

        Defaults to one bucket per core or one per 16 MB of source data, whichever gives more.
        """
        cores = rows.sparkSession.sparkContext.defaultParallelism
        buckets = buckets or min(
            max(cores, math.ceil(estimate_source_bytes(rows) / BUCKET_BYTES)),
            MAX_BUCKETS,
        )
        _save_as_table(
            rows.repartition(buckets, key), name, folder, buckets, [key], [key]
        )
        return cls(rows.sparkSession, name)

    @property
    def buckets(self) -> int:
        return int(self._layout.get("num_buckets", 0))

    def read(self) -> DataFrame:
        return self._spark.table(self.name)

    def laid_out(self, rows: DataFrame) -> DataFrame:
        """Repartition rows to match the table's buckets, so that each task writes one file."""
        if not self.buckets:
            return rows
        return rows.repartition(self.buckets, *self._layout["bucket_columns"])

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, preserving its schema and bucketing.

        The new version goes to a sibling directory, so ``rows`` may be derived from the table.
        """
        spark = self._spark
        metadata = self._layout
        version = uuid.uuid4().hex
        location = f"{metadata['location'].rpartition('/')[0]}/{metadata['table_name']}-{version}"
        bucket_columns = metadata.get("bucket_columns")
        sort_columns = metadata.get("sort_columns")
        # Bucketed writes need a table. The staging table is external, so its files survive the drop.
        try:
            _save_as_table(
                rows.to(self.read().schema),
                f"draft_{version}",
                location,
                self.buckets,
                bucket_columns,
                sort_columns,
            )
        finally:
            spark.sql(f"DROP TABLE IF EXISTS draft_{version}")
        if self._describe()["location"] != metadata["location"]:
            raise ConcurrentChangeError(
                f"{self.name} changed while its next version was written"
            )
        spark.sql(
            f"ALTER TABLE IDENTIFIER({sql_text(self.name)}) SET LOCATION {sql_text(location)}"
        )
        spark.catalog.refreshTable(self.name)
        self._layout = self._describe()

    def _describe(self) -> dict[str, Any]:
        statement = f"DESCRIBE TABLE EXTENDED IDENTIFIER({sql_text(self.name)}) AS JSON"
        return json.loads(self._spark.sql(statement).first()[0])


def _save_as_table(
    rows: DataFrame,
    name: str,
    path: str,
    num_buckets: int,
    bucket_columns: Sequence[str],
    order: Sequence[str],
) -> None:
    writer = rows.write.format("parquet").option("path", path)
    if num_buckets:
        writer = writer.bucketBy(num_buckets, *bucket_columns)
    if order:
        writer = writer.sortBy(*order)
    writer.saveAsTable(name)
