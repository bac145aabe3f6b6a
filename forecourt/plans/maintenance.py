"""Table maintenance jobs: compaction and retention."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.scratch import create_local_df
from forecourt.sources.warehouse import Warehouse


def compact_table(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the small files written by streaming and import jobs into evenly sized files.

    Compacting ``cars`` also merges in its pending updates.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    with warehouse.transaction("compact_table") as txn:
        return txn.replace(table, warehouse.read(table).hint("rebalance"))


def retention_worklist(
    spark: SparkSession, data_dir: str, keep_versions: int = 10
) -> DataFrame:
    """List the paths referenced only by versions older than the latest ``keep_versions``.

    No job deletes data. Pass this list to an external cleanup process once no other warehouse
    folder or running job depends on those versions.
    """
    if keep_versions < 1:
        raise ValueError("the current version must be kept")
    paths = Warehouse(spark, data_dir, data_dir).superseded_folders(keep_versions)
    return create_local_df(spark, zip(paths), "path string")
