"""Jobs that load the crawler's export into ``cars`` by insert, upsert or backfill."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import cleaning, integrity, loading, merge, price_history
from forecourt.operators.partitioning import repartition_small_scan
from forecourt.reporting import report
from forecourt.settings import JOB_TIME
from forecourt.sources import csv_files
from forecourt.sources.csv_records import LINEAGE_COLUMNS, read_records
from forecourt.sources.schemas import TABLES
from forecourt.sources.warehouse import Warehouse


def import_listings_csv(
    spark: SparkSession,
    data_dir: str,
    csv_path: str,
    output_dir: str | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Insert valid listings that are not yet in ``cars``, leaving existing rows unchanged.

    Listings are deduplicated by keeping the first valid row. The job is idempotent: a rerun
    inserts nothing. Returns the inserted cars.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    batch = loading.locate_first_valid_listings(
        csv_files.read_listings_csv(spark, csv_path), ["row_no"]
    )
    inserted = loading.build_new_cars(batch, warehouse.read("cars"), now)
    with warehouse.transaction("import_listings_csv") as txn:
        if batch.usable_rows:
            inserted = txn.append("cars", inserted, inserted=True)
        txn.record(**batch.insert_counters(txn.counters.get("inserted", 0)))
    return inserted.select(
        "external_id",
        "url",
        "brand",
        "model",
        "description",
        "price",
        "mileage",
        "fuel_type",
        "transmission",
        "horsepower",
    )


def import_crawler_folder(
    spark: SparkSession,
    data_dir: str,
    csv_folder: str,
    output_dir: str | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Import a folder of raw crawler CSV files as one batch and track each record's outcome.

    Files may have different schemas and are ordered by file name. The first valid record of each
    new listing is inserted. Outcomes are written to ``import_outcomes`` in the same transaction.
    Returns the outcomes, with the car columns populated for inserted records.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    records = merge.conform_to_schema(
        read_records(spark, str(csv_folder)), TABLES["raw_listings"], LINEAGE_COLUMNS
    )
    batch = loading.locate_first_valid_listings(records, order=[])
    inserted = loading.build_new_cars(
        batch, warehouse.read("cars"), now, keep=["source_row"]
    )
    with warehouse.transaction("import_crawler_folder") as txn:
        txn.record(**dict.fromkeys(loading.OUTCOMES, 0))
        if batch.usable_rows:
            inserted = txn.append("cars", inserted)
        outcomes = loading.classify_import_outcomes(records, inserted, LINEAGE_COLUMNS)
        if batch.usable_rows:
            outcome_conditions = {
                name: F.col("outcome") == name for name in loading.OUTCOMES
            }
            outcomes = txn.replace("import_outcomes", outcomes, **outcome_conditions)
    return outcomes.join(inserted.drop(loading.KEY), "source_row", "left")


def listing_price_history(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the ``price_history`` table to retain the asking prices the load jobs discard.

    Each row covers consecutive snapshots of a listing with the same price (SCD Type 2). Reverting
    to an earlier price starts a new period, and each listing's last period is open-ended.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    snapshots = price_history.extract_price_snapshots(read_export(warehouse, csv_path))
    with warehouse.transaction("listing_price_history") as txn:
        return txn.replace(
            "price_history",
            price_history.build_price_periods(snapshots),
            listings=F.col("period_no") == 1,
            price_cuts=F.col("price_change") < 0,
            price_rises=F.col("price_change") > 0,
        )


def import_dry_run_counts(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Return an import's skipped, inserted and final row counts without writing anything."""
    warehouse = Warehouse(spark, data_dir)
    return loading.compute_dry_run_counts(
        read_export(warehouse, csv_path), warehouse.read("cars")
    )


def quarantine_invalid_listings(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine invalid export rows, keeping all their columns and adding a rejection reason."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    export = read_export(warehouse, csv_path).drop("source_row")
    validated = export.withColumn("reason", cleaning.rejection_reason())
    with warehouse.transaction("quarantine_invalid_listings") as txn:
        rejected = txn.replace(
            "quarantined_listings", validated.dropna(subset=["reason"])
        )
    return rejected.select(
        "row_no", "reason", "external_id", "url", "brand", "model", "price"
    )


def upsert_listings(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    output_dir: str | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Upsert each listing's latest complete export row into ``cars``, then verify the table.

    Existing listings are overwritten but keep their id; new ones are inserted. Returns every
    car with its upsert ``action``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    cars = warehouse.read("cars")
    batch = loading.clean_latest_listings(read_export(warehouse, csv_path), now)
    with warehouse.transaction("upsert_listings") as txn:
        written = txn.replace(
            "cars",
            loading.upsert_cars(cars, batch.listings),
            rows_before=F.col("action") != "inserted",
            rows_after=True,
            net_change=F.col("action") == "inserted",
        )
        txn.record(
            **loading.count_missing_required(batch), dropped_rows=batch.rejected_rows
        )
    report("verify_cars_table", **integrity.summarise_table(written).first().asDict())
    return written.select(
        F.when(F.col("action") != "inserted", F.col("id")).alias("stored_id"),
        "external_id",
        "action",
        "brand",
        "model",
        "price",
        "mileage",
        "image_downloaded",
        "updated_at",
    )


def backfill_car_fields(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the 22 backfill columns from each car's latest export row, including nulls.

    Nothing is inserted. Returns every car, with a flag for whether it matched an export row.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return _backfill(
        warehouse, csv_path, "backfill_car_fields", merge.OverwritePolicy.ALWAYS
    ).select(
        "id",
        "matched",
        "price",
        "horsepower",
        "torque_nm",
        "engine_size",
        "gear_count",
        "width",
        "tank_capacity",
        "co2_emission",
        "first_registration",
        "location",
    )


def fill_missing_car_fields(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill only null fields, preserving all existing values.

    Returns every car's 22 backfill columns, with the number of nulls filled.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    filled = _backfill(
        warehouse, csv_path, "fill_missing_car_fields", merge.OverwritePolicy.ONLY_NULLS
    )
    filled_count = F.col("changed_count").alias("filled_count")
    return filled.select("id", "matched", filled_count, *cleaning.backfill_columns())


def export_listings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the current and legacy exports by column name and write them as one wide CSV.

    Returns the rows read back from the output files, each with its non-null field count.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    raw, legacy = (
        warehouse.read(f"{source}_listings").withColumn("source", F.lit(source))
        for source in ("raw", "legacy")
    )
    combined = raw.unionByName(legacy, allowMissingColumns=True)
    fields = csv_files.order_export_columns(
        set(combined.columns) - {"source", "row_no"}
    )
    export = combined.select("source", "row_no", *fields)
    with warehouse.transaction("export_listings_csv") as txn:
        path = txn.new_folder("listings_csv")
        csv_files.write_csv(repartition_small_scan(export), path)
    return csv_files.read_csv(spark, path, export.schema).selectExpr(
        "source",
        "row_no",
        "external_id",
        "url",
        "brand",
        "price",
        "description",
        "equipment",
        "details_model_year",
        "details_geartype",
        " + ".join(f"int({name} IS NOT NULL)" for name in fields) + " AS filled_fields",
    )


def read_export(warehouse: Warehouse, csv_path: str | None) -> DataFrame:
    """Read ``csv_path`` if given, or the ``raw_listings`` table, with a ``source_row`` column."""
    if csv_path is None:
        return warehouse.read("raw_listings").withColumn("source_row", F.col("row_no"))
    return csv_files.read_listings_csv(warehouse.spark, csv_path)


def _backfill(
    warehouse: Warehouse,
    csv_path: str | None,
    job_name: str,
    policy: merge.OverwritePolicy,
) -> DataFrame:
    cars = warehouse.read("cars")
    columns = cleaning.backfill_columns()
    batch = loading.get_latest_values(
        repartition_small_scan(read_export(warehouse, csv_path)), columns
    )
    updated = merge.update_rows(
        cars, batch.listings, loading.KEY, list(columns), policy
    )
    unmatched = merge.get_unmatched_rows(cars, batch.listings, [loading.KEY])
    with warehouse.transaction(job_name) as txn:
        written = txn.replace(
            "cars",
            updated,
            updated=F.col("matched"),
            changed=F.col("changed_count") > 0,
        )
        not_found = batch.rejected_rows + (
            unmatched.agg(F.sum("copies")).first()[0] or 0
        )
        txn.record(not_found=not_found, input_rows=batch.input_rows)
    return written
