"""Readers and writers for full-crawl state: link lists, checkpoints and extracted listings.

Until a job has written its own files, state is read from the ``listing_links`` and
``crawl_checkpoints`` tables. Checkpoints are stored as JSON Lines. Long lists are sharded, one
line per shard, so that no task holds an entire run; a run's state is the union of its shards.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import named, quoted
from forecourt.operators.crawl import get_latest_checkpoints
from forecourt.operators.joins import LookupTable
from forecourt.operators.merge import conform_to_schema
from forecourt.sources.csv_files import (
    order_export_columns,
    read_numbered_csv,
    with_row_no,
    write_csv,
)
from forecourt.sources.csv_records import read_records
from forecourt.sources.schemas import LISTING_COLUMNS, TABLES
from forecourt.sources.warehouse import Transaction, Warehouse

LINK_LIST = "link_list_csv"
DETAIL_EXPORTS = "detail_csv"
PENDING_DETAIL_EXPORTS = "detail_csv_awaiting_load"
CHECKPOINT_LOG = "crawl_checkpoint_log"
CHECKPOINTS = {"links": "links_checkpoint", "details": "details_checkpoint"}

LINK_COLUMNS = ("uri", "image_url", "external_id")
# Run ID assigned to links and checkpoints whose files do not specify one.
DEFAULT_RUN_ID = 0
ITEMS_PER_SHARD = 50_000

_CHECKPOINT_FIELD_TYPES = {
    "links": {"completed_combos": "array<int>", "seen_uris": "array<string>"},
    "details": {"processed_ids": "array<string>"},
}


def read_links(warehouse: Warehouse, path: str | None = None) -> DataFrame:
    """Read the link lists of all runs, conformed to the ``listing_links`` schema.

    If ``path`` is given, read those CSV files instead, with ``run_id`` as a column or a
    partition directory.
    """
    if path:
        links_df = read_numbered_csv(warehouse.spark, path)
    elif link_dirs := warehouse.folders(LINK_LIST):
        # Files are stored under <link dir>/run_id=<run>/. Directories are ranked in write order.
        dir_ranks = {
            link_dir.rpartition("/")[2]: rank for rank, link_dir in enumerate(link_dirs)
        }
        records_df = read_records(
            warehouse.spark,
            link_dirs,
            lambda file_path: dir_ranks[file_path.split("/")[-3]],
            subfolders=True,
        )
        run_id = F.regexp_extract("source_file", r"/run_id=([^/]*)/[^/]*$", 1).try_cast(
            "long"
        )
        links_df = with_row_no(records_df).withColumn("run_id", run_id)
    else:
        return warehouse.read("listing_links")
    defaults = {"run_id": DEFAULT_RUN_ID, "uri": "", "external_id": ""}
    return conform_to_schema(links_df, TABLES["listing_links"]).fillna(defaults)


def write_links(links_df: DataFrame, order: Sequence[str], path: str) -> None:
    """Write links as CSV partitioned by ``run_id``, sorted across each partition's files."""
    sorted_df = links_df.repartitionByRange("run_id", *order).sortWithinPartitions(
        "run_id", *order
    )
    write_csv(sorted_df.select("run_id", *LINK_COLUMNS), path, partition_by=["run_id"])


def read_checkpoint(
    warehouse: Warehouse, phase: str, initial_path: str | None = None
) -> DataFrame:
    """Read a phase's checkpointed lists, with one or more rows per run.

    ``initial_path`` is a JSON checkpoint to start from if no job has written a newer one.
    """
    field_types = _CHECKPOINT_FIELD_TYPES[phase]
    if path := warehouse.folders(CHECKPOINTS[phase]) or initial_path:
        schema = ", ".join(
            [
                "run_id bigint",
                *(f"{name} {dtype}" for name, dtype in field_types.items()),
            ]
        )
        state_df = warehouse.spark.read.schema(schema).json(path, mode="FAILFAST")
        return state_df.fillna({"run_id": DEFAULT_RUN_ID})
    return get_latest_checkpoints(
        warehouse.read("crawl_checkpoints"), phase, *field_types
    )


def write_checkpoint(
    state_lists: Mapping[str, DataFrame],
    path: str,
    now: datetime,
    items_per_shard: int = ITEMS_PER_SHARD,
) -> None:
    """Write named lists as sharded JSON Lines. Each must have distinct ``(run_id, item)`` rows."""
    items_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [df.toDF("run_id", name) for name, df in state_lists.items()],
    )
    shard_counts_df = items_df.groupBy("run_id").agg(
        F.ceil(F.count("*") / items_per_shard).alias("shards")
    )
    shard_id = F.pmod(F.xxhash64(*state_lists), F.col("shards")).alias("shard")
    shards_df = (
        LookupTable.of(shard_counts_df)
        .join_to(items_df, ["run_id"])
        .groupBy("run_id", shard_id)
        .agg(*named({name: F.sort_array(F.collect_list(name)) for name in state_lists}))
    )
    shards_df.withColumn("timestamp", F.lit(now.isoformat())).write.json(path)


def export_and_queue_details(
    warehouse: Warehouse, txn: Transaction, processed_df: DataFrame
) -> None:
    """Export the listings extracted from the processed links, and queue the export for loading."""
    export_dir = txn.new_folder(DETAIL_EXPORTS, append=True)
    listings_df = processed_df.where("extracted").select(
        "page_id", *LISTING_COLUMNS, "other_attributes"
    )
    write_details(listings_df, export_dir)
    txn.folders[PENDING_DETAIL_EXPORTS] = [
        *warehouse.folders(PENDING_DETAIL_EXPORTS),
        export_dir,
    ]


def write_details(listings_df: DataFrame, path: str) -> None:
    """Write flattened pages as a wide CSV, expanding each ``other_attributes`` key to a column."""
    attribute_keys = (
        listings_df.select(F.explode(F.map_keys("other_attributes")))
        .distinct()
        .collect()
    )
    attribute_columns = {
        name: F.col("other_attributes")[name] for (name,) in attribute_keys
    }
    wide_df = listings_df.withColumns(attribute_columns).drop("other_attributes")
    write_csv(
        wide_df.selectExpr(*map(quoted, order_export_columns(wide_df.columns))), path
    )
