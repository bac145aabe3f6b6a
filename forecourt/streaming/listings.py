"""Streaming jobs over listing exports with the ``raw_listings`` schema.

There is no watermark: state is persisted in tables, so a listing may reappear after any
length of time and late rows are never dropped.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import named
from forecourt.models import package
from forecourt.models.linear import LeastSquares
from forecourt.models.training import model_output_name, train_and_save
from forecourt.operators import cleaning, loading, merge
from forecourt.operators.joins import LookupTable
from forecourt.operators.loading import KEY
from forecourt.plans.features import build_core_matrix
from forecourt.session import short_methods
from forecourt.settings import CURRENT_YEAR, JOB_TIME
from forecourt.sources.schemas import CARS, TABLES
from forecourt.sources.scratch import stage
from forecourt.sources.warehouse import CAR_UPDATES, Transaction, Warehouse
from forecourt.streaming import runner
from forecourt.streaming.runner import FileFormat

CAPTURES_TABLE = "listing_captures"
PREDICTIONS_TABLE = "listing_predictions"
BASELINE_MODEL = "LeastSquares"


def stream_import_listings(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str | None = None,
    file_format: FileFormat = "parquet",
    files_per_batch: int | None = None,
    follow: bool = False,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Insert each new listing once, from its first valid row, as export files arrive in order.

    Returns ``imported_listings``, the log of inserted cars and their source rows.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def insert_batch(listings: DataFrame, txn: Transaction) -> None:
        inserted = _insert_new_listings(warehouse, txn, listings, now, "row_no")
        txn.append(
            "imported_listings",
            merge.conform_to_schema(inserted, TABLES["imported_listings"]),
        )

    landing = runner.Landing(landing_dir, "raw_listings", file_format, files_per_batch)
    runner.commit_each_batch(
        landing, warehouse, "stream_import_listings", insert_batch, follow
    )
    return warehouse.read("imported_listings")


def stream_crawler_csv(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Insert each new listing once from raw crawler CSV files, which must arrive in file name order.

    The files may have different columns and line endings, and need no row numbers. Returns the
    cars inserted by the stream, each with the ``source_file`` of its first valid row.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def insert_batch(listings: DataFrame, txn: Transaction) -> None:
        inserted = _insert_new_listings(warehouse, txn, listings, now, "source_file")
        txn.append("imported_files", inserted.select(KEY, "source_file"))

    landing = runner.Landing(landing_dir, "raw_listings", "csv", files_per_batch)
    runner.commit_each_batch(
        landing, warehouse, "stream_crawler_csv", insert_batch, follow
    )
    imported = LookupTable.of_stored(warehouse.read("imported_files"))
    return imported.join_to(warehouse.read("cars"), [KEY], "inner")


def stream_upsert_listings(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str | None = None,
    file_format: FileFormat = "parquet",
    files_per_batch: int | None = None,
    follow: bool = False,
    now: datetime = JOB_TIME,
    compact_every: int = 100,
) -> DataFrame:
    """Upsert each listing's highest ``row_no`` into ``cars`` as export files arrive in any order.

    Applied captures are committed together with the table, so stale captures that arrive late are
    detected. Batches are append-only: new listings go to ``cars`` and existing ones to its update
    log. After ``compact_every`` batches with updates, the next batch compacts the log into ``cars``.
    Returns the current state of each listing written by the stream.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def upsert_batch(listings: DataFrame, txn: Transaction) -> None:
        batch = loading.clean_latest_listings(listings, now)
        txn.record(input_rows=batch.input_rows, dropped_rows=batch.rejected_rows)
        upserts = stage(_filter_stale_captures(warehouse, batch.listings))
        txn.count(upserts, updated=F.col("was_stored"), inserted=~F.col("was_stored"))
        txn.append(
            CAPTURES_TABLE, merge.conform_to_schema(upserts, TABLES[CAPTURES_TABLE])
        )
        if len(warehouse.folders(CAR_UPDATES)) >= compact_every:
            merged = loading.upsert_cars(
                warehouse.read("cars"), LookupTable.of_stored(upserts)
            )
            txn.replace("cars", merged)
            return
        txn.append(
            "cars", merge.conform_to_schema(upserts.where("NOT was_stored"), CARS)
        )
        if txn.counters["updated"]:
            updates = upserts.where("was_stored")
            txn.append(
                CAR_UPDATES, merge.conform_to_schema(updates, TABLES[CAR_UPDATES])
            )

    landing = runner.Landing(landing_dir, "raw_listings", file_format, files_per_batch)
    runner.commit_each_batch(
        landing, warehouse, "stream_upsert_listings", upsert_batch, follow
    )
    latest_captures = (
        warehouse.read(CAPTURES_TABLE)
        .groupBy(KEY)
        .agg(
            F.max("row_no").alias("row_no"),
            F.bool_and("was_stored").alias("was_stored"),
        )
    )
    cars = warehouse.read("cars").select(KEY, "brand", "model", "price", "mileage")
    return latest_captures.join(cars.dropDuplicates([KEY]), KEY)


def stream_score_listings(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    file_format: FileFormat = "parquet",
    files_per_batch: int | None = None,
    follow: bool = False,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Predict a price for each valid incoming listing and append it to ``listing_predictions``.

    Without ``model_dir``, the first run trains and saves the least-squares baseline and later runs
    reuse it. The model is never trained on streamed data. Returns all predictions so far.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    if not (model_dir or warehouse.location(model_output_name(BASELINE_MODEL))):
        train_and_save(
            warehouse,
            BASELINE_MODEL,
            LeastSquares(),
            build_core_matrix(warehouse, current_year),
        )
    model = package.load(
        spark, model_dir or warehouse.location(model_output_name(BASELINE_MODEL))
    )

    def score_batch(listings: DataFrame, txn: Transaction) -> None:
        valid_listings = listings.where(cleaning.rejection_reason().isNull())
        predictions = model.predict(
            valid_listings.select("row_no", *named(cleaning.car_columns()))
        )
        txn.append(
            PREDICTIONS_TABLE,
            merge.conform_to_schema(predictions, TABLES[PREDICTIONS_TABLE]),
        )

    landing = runner.Landing(landing_dir, "raw_listings", file_format, files_per_batch)
    runner.commit_each_batch(
        landing, warehouse, "stream_score_listings", score_batch, follow
    )
    return warehouse.read(PREDICTIONS_TABLE)


def _insert_new_listings(
    warehouse: Warehouse,
    txn: Transaction,
    listings: DataFrame,
    now: datetime,
    lineage_column: str,
) -> DataFrame:
    """Append listings not yet in ``cars`` and return them with their ``lineage_column``."""
    batch = loading.locate_first_valid_listings(listings, ["row_no"])
    cars = warehouse.read_without_updates("cars")
    new_cars = loading.build_new_cars(batch, cars, now, [lineage_column])
    with short_methods(new_cars.sparkSession):
        inserted = txn.append("cars", new_cars, inserted=True)
    txn.record(**batch.insert_counters(txn.counters["inserted"]))
    return inserted


def _filter_stale_captures(warehouse: Warehouse, listings: LookupTable) -> DataFrame:
    """Return listings newer than any applied capture of their key, with a ``was_stored`` flag.

    Captures below the batch's minimum ``row_no`` cannot supersede it, so the scan skips older files.
    """
    min_row_no = listings.rows.agg(F.min("row_no")).first()[0]
    recent_captures = warehouse.read(CAPTURES_TABLE).where(
        F.col("row_no") >= min_row_no
    )
    candidate_captures = merge.prefilter_by_keys(recent_captures, listings, [KEY])
    latest_applied = candidate_captures.groupBy(KEY).agg(F.max("row_no").alias("best"))
    existing_keys = merge.get_existing_keys(
        warehouse.read_without_updates("cars"), listings, [KEY]
    )
    return (
        listings.rows.join(latest_applied, KEY, "left")
        .where("best IS NULL OR row_no > best")
        .join(existing_keys.withColumn("was_stored", F.lit(True)), KEY, "left")
        .fillna({"was_stored": False})
    )
