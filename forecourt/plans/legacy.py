"""Jobs that load the legacy export, in which listings are keyed by URL.

Each job reads the CSV at ``csv_path`` if given, or the ``legacy_listings`` table.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.identity import stable_id
from forecourt.functions.times import timestamp
from forecourt.operators import integrity, merge
from forecourt.operators.joins import LookupTable
from forecourt.operators.legacy_cleaning import BATCH_COLUMNS, prepare_loadable_rows
from forecourt.operators.partitioning import repartition_small_scan
from forecourt.reporting import count_rows
from forecourt.settings import JOB_TIME
from forecourt.sources.csv_files import read_legacy_csv
from forecourt.sources.schemas import CARS
from forecourt.sources.scratch import create_local_df, stage
from forecourt.sources.warehouse import Warehouse

_UPDATED_COLUMNS = [name for name in BATCH_COLUMNS if name != "url"]
_BATCH_SCHEMA = StructType([CARS[name] for name in BATCH_COLUMNS])
_SCHEMA_ERROR_STATUSES = ("missing", "wrong_type")
_COLUMN_CHECK_SCHEMA = """
    table_name string, column_name string, column_no int, stored_type string,
    expected_type string, status string, loadable boolean
"""


def check_cars_schema(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    table_name: str = "cars",
) -> DataFrame:
    """Compare a stored cars table's schema with the schema the bulk load requires.

    Checks the Parquet file or folder at ``table_path`` if given, or ``cars``, reading only the
    footers. The table is ``loadable`` unless a column is missing or has the wrong type.
    """
    if table_path:
        stored_schema = spark.read.parquet(table_path).schema
    else:
        stored_schema = Warehouse(spark, data_dir).stored_schema("cars")
    column_checks = merge.compare_schema(stored_schema, _BATCH_SCHEMA)
    loadable = all(
        check["status"] not in _SCHEMA_ERROR_STATUSES for check in column_checks
    )
    rows = [
        check | {"table_name": table_name, "loadable": loadable}
        for check in column_checks
    ]
    return create_local_df(spark, rows, _COLUMN_CHECK_SCHEMA)


def legacy_bulk_load(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    output_dir: str | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Clean, validate and repair the export, then append it to ``cars`` with new ids.

    Integrity issues are reported without failing the load. The load fails if a required column
    is missing from the target table or has the wrong type. Returns the appended cars.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    listings = _read_loadable_rows(warehouse, csv_path)
    merge.check_columns(listings, warehouse.stored_schema("cars"), BATCH_COLUMNS)
    listings = stage(listings)
    batch = integrity.repair_ranges(listings)
    audit_columns = dict.fromkeys(("created_at", "updated_at"), timestamp(now))
    cars = batch.withColumns(
        {"id": stable_id(uuid.uuid4().hex, "row_no"), **audit_columns}
    )
    issues = (
        integrity.run_integrity_checks(listings, now.year)
        .where("NOT passed")
        .drop("passed")
    )
    with warehouse.transaction("legacy_bulk_load") as txn:
        appended = txn.append(
            "cars", merge.conform_to_schema(cars, CARS, keep=["row_no"])
        )
        counts = count_rows(
            listings, appended=True, **integrity.out_of_range_conditions()
        )
        txn.record(
            appended=counts.pop("appended"),
            repairs=counts,
            issues=dict(issues.collect()),
        )
    return appended.select(
        "row_no",
        "url",
        "brand",
        "model",
        "price",
        "year",
        "mileage",
        "fuel_type",
        "transmission",
        "doors",
        "seats",
        "battery_capacity",
        "acceleration",
    )


def legacy_update_by_url(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the cars that match the export on URL, without inserting. Returns all cars."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    batch = prepare_batch(warehouse, csv_path)
    updated = merge.update_rows(warehouse.read("cars"), batch, "url", _UPDATED_COLUMNS)
    with warehouse.transaction("legacy_update_by_url") as txn:
        written = txn.replace("cars", updated.drop("changed_count"))
        counts = written.selectExpr(
            "count(*) AS stored",
            "count(DISTINCT if(matched, url, NULL)) AS matching_urls",
            "count_if(matched) AS updated",
        )
        txn.record(**counts.first().asDict())
    return written.select(
        "id",
        "matched",
        "external_id",
        "url",
        "brand",
        "price",
        "mileage",
        "fuel_type",
        "horsepower",
        "seats",
        "location",
        "image_path",
    )


def legacy_update_changed_only(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Match existing cars to the export on URL and write only the changed rows.

    Returns each matched car with its changed-column count and its old and new price.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    cars = warehouse.read("cars").withColumn("price_before", F.col("price"))
    updated = merge.update_rows(
        cars, prepare_batch(warehouse, csv_path), "url", _UPDATED_COLUMNS
    )
    matched = stage(
        updated.where("matched").withColumn("changed", F.col("changed_count") > 0)
    )
    with warehouse.transaction("legacy_update_changed_only") as txn:
        txn.count(
            matched, matched=True, changed=F.col("changed"), unchanged=~F.col("changed")
        )
        if txn.counters["changed"]:
            txn.correct_cars(matched.where("changed"))
    return matched.selectExpr(
        "id", "url", "changed", "changed_count", "price_before", "price AS price_after"
    )


def _read_loadable_rows(warehouse: Warehouse, csv_path: str | None) -> DataFrame:
    export = (
        read_legacy_csv(warehouse.spark, csv_path)
        if csv_path
        else warehouse.read("legacy_listings")
    )
    return prepare_loadable_rows(repartition_small_scan(export))


def prepare_batch(warehouse: Warehouse, csv_path: str | None) -> LookupTable:
    """Return the cleaned and repaired export as a lookup table with one row per URL."""
    return LookupTable.of(
        integrity.repair_ranges(_read_loadable_rows(warehouse, csv_path))
    )
