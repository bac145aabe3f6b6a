"""The full crawl: collect links from search pages, extract listing details, and load cars.

Each phase commits its output together with its checkpoint, and resumes from the last
commit. A crawl that is interrupted at any point can safely be rerun.
"""

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.concurrency import run_concurrently
from forecourt.functions.urls import page_url
from forecourt.operators import crawl, detail_pages, loading
from forecourt.operators.joins import LookupTable
from forecourt.operators.merge import conform_to_schema
from forecourt.settings import JOB_TIME
from forecourt.sources import crawl_state
from forecourt.sources.csv_records import read_records
from forecourt.sources.schemas import TABLES
from forecourt.sources.scratch import checkpoint
from forecourt.sources.warehouse import Warehouse


def crawl_plan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned search with its counts of completed runs and landed pages."""
    warehouse = Warehouse(spark, data_dir)
    completions = _read_completed_combos(warehouse).groupBy("combo_no")
    pages = (
        warehouse.read("search_pages")
        .where(F.col("kind") == "filter")
        .groupBy("combo_no")
    )
    return (
        crawl.build_crawl_plan(spark)
        .join(completions.agg(F.count("*").alias("runs_completed")), "combo_no", "left")
        .join(
            pages.agg(F.count_distinct("page_id").alias("pages_landed")),
            "combo_no",
            "left",
        )
        .fillna(0, ["runs_completed", "pages_landed"])
    )


def crawl_fetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page to fetch for every search that a full crawl has not finished."""
    warehouse = Warehouse(spark, data_dir)
    pages = warehouse.read("search_pages")
    completed = _read_completed_combos(warehouse)
    search_progress = (
        crawl.get_visited_pages(pages, completed)
        .groupBy(*crawl.COMBO_KEY)
        .agg(F.max("page_no").alias("pages_read"), F.max("is_last").alias("finished"))
    )
    runs = pages.where(F.col("kind") == "filter").select("run_id").distinct()
    combo_numbers = F.explode(F.sequence(F.lit(0), F.lit(crawl.COMBINATION_COUNT - 1)))
    unfinished = (
        runs.withColumn("combo_no", combo_numbers)
        .join(completed, crawl.COMBO_KEY, "left_anti")
        .join(search_progress, crawl.COMBO_KEY, "left")
        .where(~F.col("finished").eqNullSafe(True))
        .withColumn("page_no", F.zeroifnull("pages_read") + 1)
    )
    # The plan always has COMBINATION_COUNT rows, so it is safe to broadcast.
    worklist = unfinished.join(F.broadcast(crawl.build_crawl_plan(spark)), "combo_no")
    return worklist.select(
        *crawl.COMBO_KEY, "page_no", page_url("url", "page_no").alias("url")
    )


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl phase's progress and estimated time remaining at every checkpoint.

    Checkpoints logged by ``crawl_with_checkpoints`` are ordered after the input checkpoints.
    """
    warehouse = Warehouse(spark, data_dir)
    input_checkpoints = warehouse.read("crawl_checkpoints")
    sizes = crawl.get_checkpoint_sizes(input_checkpoints)
    if warehouse.folders(crawl_state.CHECKPOINT_LOG):
        checkpoint_log = warehouse.read(crawl_state.CHECKPOINT_LOG)
        sizes = sizes.union(
            crawl.get_logged_checkpoint_sizes(checkpoint_log, input_checkpoints)
        )
    return crawl.estimate_progress(sizes, crawl_state.read_links(warehouse))


def crawl_collect_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Scan each run's landed search pages and append unseen links to its link list.

    Writes the link lists as CSV and a JSON checkpoint. Returns the new links.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return _collect_links(warehouse, crawl_state.read_links(warehouse), now)


def crawl_extract_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    links_csv: str | None = None,
    checkpoint_json: str | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Parse the latest page of every unprocessed link into a row of a wide listing export.

    ``links_csv`` and ``checkpoint_json`` are optional files that override the saved crawl
    state. Writes the export and a checkpoint that also marks failed links as processed.
    Returns every link processed by this call, with a subset of its extracted fields.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    extraction_results = _extract_details(
        warehouse, crawl_state.read_links(warehouse, links_csv), now, checkpoint_json
    )
    return extraction_results.select(
        "row_no",
        "run_id",
        "uri",
        "extracted",
        "external_id",
        "url",
        "title",
        "price",
        "equipment",
        "details_mileage_km",
        "model_body_type",
        "attr_power_hp",
        "image_url",
        "image_filename",
    )


def full_crawl_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    phase: Literal["links", "details", "all"] = "all",
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Run the link phase, the detail phase, or both followed by the insert of all new cars.

    Returns the output of the last phase: the new links, processed links or inserted cars.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    links = crawl_state.read_links(warehouse)
    if phase == "links":
        return _collect_links(warehouse, links, now)
    if phase == "details":
        return _extract_details(warehouse, links, now)
    if phase != "all":
        raise ValueError(f"unknown crawl phase {phase!r}")
    new_links = _collect_links(warehouse, links, now).select(
        "run_id", *crawl_state.LINK_COLUMNS
    )
    _extract_details(
        warehouse, links.unionByName(new_links, allowMissingColumns=True), now
    )
    return _load_details(warehouse, now).select(
        "external_id",
        "page_id",
        "url",
        "brand",
        "model",
        "price",
        "mileage",
        "fuel_type",
        "horsepower",
    )


def _read_completed_combos(warehouse: Warehouse) -> DataFrame:
    return crawl.explode_checkpoint_list(
        crawl_state.read_checkpoint(warehouse, "links"), "completed_combos", "combo_no"
    )


def _collect_links(
    warehouse: Warehouse, saved_links: DataFrame, now: datetime
) -> DataFrame:
    completed = _read_completed_combos(warehouse)
    seen_uris = crawl.explode_checkpoint_list(
        crawl_state.read_checkpoint(warehouse, "links"), "seen_uris", "uri"
    )
    visited_pages = checkpoint(
        crawl.get_visited_pages(warehouse.read("search_pages"), completed)
    )
    new_links = checkpoint(crawl.get_unseen_links(visited_pages, seen_uris))
    # A search that stopped at a missing page stays incomplete, so late-arriving pages are processed.
    checkpoint_lists = {
        "completed_combos": completed.union(
            visited_pages.where("is_last").select(*crawl.COMBO_KEY)
        ),
        "seen_uris": seen_uris.union(new_links.select("run_id", "uri")),
    }
    links = saved_links.unionByName(new_links, allowMissingColumns=True)
    existing_first_order = ["combo_no", "page_no", "link_no", "row_no"]
    with warehouse.transaction("crawl_collect_links") as txn:
        links_dir = txn.new_folder(crawl_state.LINK_LIST)
        checkpoint_dir = txn.new_folder(crawl_state.CHECKPOINTS["links"])
        writes = [
            lambda: crawl_state.write_links(links, existing_first_order, links_dir),
            lambda: crawl_state.write_checkpoint(checkpoint_lists, checkpoint_dir, now),
        ]
        run_concurrently(warehouse.spark, writes)
        txn.record(new_links=new_links.count())
    return new_links


def _extract_details(
    warehouse: Warehouse,
    links: DataFrame,
    now: datetime,
    checkpoint_json: str | None = None,
) -> DataFrame:
    saved_checkpoint = crawl_state.read_checkpoint(
        warehouse, "details", checkpoint_json
    )
    processed_ids = LookupTable.of(
        crawl.explode_checkpoint_list(saved_checkpoint, "processed_ids", "external_id")
    )
    pending_links = checkpoint(
        processed_ids.join_to(links, crawl.LISTING_KEY, "left_anti")
    )
    extraction_results = detail_pages.extract_linked_listings(
        warehouse.read("detail_pages"), pending_links
    )
    checkpoint_lists = {
        "processed_ids": processed_ids.rows.union(
            pending_links.select(*crawl.LISTING_KEY).distinct()
        )
    }
    with warehouse.transaction("crawl_extract_details") as txn:
        checkpoint_dir = txn.new_folder(crawl_state.CHECKPOINTS["details"])
        writes = [
            lambda: crawl_state.export_and_queue_details(
                warehouse, txn, extraction_results
            ),
            lambda: crawl_state.write_checkpoint(checkpoint_lists, checkpoint_dir, now),
        ]
        run_concurrently(warehouse.spark, writes)
        txn.count(
            extraction_results,
            extracted=F.col("extracted"),
            failed_pages=~F.col("extracted"),
        )
    return extraction_results


def _load_details(warehouse: Warehouse, now: datetime) -> DataFrame:
    exports = read_records(
        warehouse.spark, warehouse.folders(crawl_state.PENDING_DETAIL_EXPORTS)
    )
    page_id = F.col("page_id") if "page_id" in exports.columns else F.lit(None)
    with_page_id = exports.withColumn("page_id", page_id.cast("long"))
    listings = conform_to_schema(
        with_page_id, TABLES["raw_listings"], keep=["page_id", "source_row"]
    )
    batch = loading.locate_first_valid_listings(listings, ["page_id"])
    new_cars = loading.build_new_cars(
        batch, warehouse.read("cars"), now, keep=["page_id"]
    )
    with warehouse.transaction("full_crawl_load") as txn:
        inserted_cars = txn.append("cars", new_cars, inserted=True)
        txn.folders[crawl_state.PENDING_DETAIL_EXPORTS] = []
        txn.record(**batch.insert_counters(txn.counters["inserted"]))
    return inserted_cars
