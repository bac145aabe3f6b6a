"""Jobs for the scheduled incremental refresh from the newest-first feed, and for crawl logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.urls import feed_url, image_file_name, page_url
from forecourt.operators import (
    cleaning,
    crawl_logs,
    detail_pages,
    feed,
    images,
    loading,
)
from forecourt.operators.ranking import first_per_key, top_n_per_key
from forecourt.reporting import count_rows, report
from forecourt.settings import JOB_TIME
from forecourt.sources.scratch import checkpoint, create_local_df, stage
from forecourt.sources.warehouse import Warehouse

TRIAL_RUN_LIMIT = 10
RECENT_LOG_COUNT = 3

_OUTCOME_SCHEMA = """
    uri string, run_id long, outcome string, external_id string, price double,
    image_downloaded boolean
"""


def feed_scan_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop point and stop reason of each run's feed scan."""
    warehouse = Warehouse(spark, data_dir)
    return feed.get_scan_stop_points(
        warehouse.read("search_pages"), warehouse.read("cars")
    )


def feed_fetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page to fetch or retry for each scan that ran out of links before catching up."""
    stalled_scans_df = feed_scan_horizon(spark, data_dir).where("reason = 'no_links'")
    url = page_url(feed_url(), "stop_page")
    return stalled_scans_df.select(
        "run_id", F.col("stop_page").alias("page_no"), url.alias("url")
    )


def feed_new_listings(
    spark: SparkSession, data_dir: str, cap: int = TRIAL_RUN_LIMIT
) -> DataFrame:
    """Return each scan's new listings, numbered in feed order, flagging those within ``cap``."""
    warehouse = Warehouse(spark, data_dir)
    listings_df = feed.new_listings(
        warehouse.read("search_pages"), warehouse.read("cars")
    )
    return listings_df.withColumn("within_cap", F.col("new_no") <= cap)


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dry_run: bool = False,
    max_new_listings: int | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Insert new listings from the feed and close each scanned source's latest open crawl log.

    ``max_new_listings`` limits each run to its first N new links. A dry run writes nothing.
    Any other run returns an empty result if ``cars`` is empty: the scan could never catch up,
    so a full crawl must run first. The job reports failure when failed pages outnumber inserted
    cars. Returns each new link with its outcome: 'inserted', 'duplicate', 'skipped' (invalid)
    or 'error' (missing page).
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    cars_df = warehouse.read("cars")
    if not dry_run and cars_df.isEmpty():
        report("incremental_refresh", not_written="cars is empty")
        return create_local_df(spark, [], _OUTCOME_SCHEMA)
    candidates_df = _read_new_listings(warehouse, max_new_listings)
    batch = loading.locate_first_valid_listings(
        candidates_df, ["run_id", "new_no"], F.col("rejection")
    )
    new_cars_df = loading.build_new_cars(batch, cars_df, now, keep=["uri", "has_image"])
    new_cars_df = new_cars_df.withColumn("image_downloaded", F.col("has_image")).drop(
        "has_image"
    )

    if dry_run:
        outcomes_df = _classify_outcomes(candidates_df, new_cars_df)
        counts = _count_outcomes(outcomes_df)
        report(
            "incremental_refresh",
            ok=_is_run_successful(counts),
            not_written="dry run",
            **counts,
        )
        return outcomes_df
    with warehouse.transaction("incremental_refresh") as txn:
        outcomes_df = _classify_outcomes(candidates_df, txn.append("cars", new_cars_df))
        txn.replace(
            "scraping_logs", _close_scanned_source_logs(warehouse, outcomes_df, now)
        )
        txn.record(**_count_outcomes(outcomes_df))
        txn.ok = _is_run_successful(txn.counters)
    return outcomes_df


def close_crawl_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Close each source's latest open log, computing its counters from the run's fetched pages."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    logs_df = warehouse.read("scraping_logs")
    counters_df = crawl_logs.compute_fetch_counters(
        crawl_logs.get_latest_open_logs(logs_df),
        *map(warehouse.read, ("detail_pages", "cars", "image_files")),
    )
    with warehouse.transaction("close_crawl_logs") as txn:
        written_df = txn.replace(
            "scraping_logs", crawl_logs.close_logs(logs_df, counters_df, now)
        )
    return written_df.select(
        "id", "source_name", "closed_now", "completed_at", *crawl_logs.COUNTER_COLUMNS
    )


def recent_crawl_logs(
    spark: SparkSession, data_dir: str, count: int = RECENT_LOG_COUNT
) -> DataFrame:
    """Return the latest crawl runs for each source, flagging those that are still open."""
    logs_df = Warehouse(spark, data_dir).read("scraping_logs")
    recent_df = top_n_per_key(
        logs_df, ["source_name"], [F.desc("started_at"), F.desc("id")], count, "recency"
    )
    return recent_df.select(
        "source_name",
        "recency",
        "id",
        "success",
        "started_at",
        "completed_at",
        crawl_logs.is_open().alias("is_open"),
    )


def _read_new_listings(warehouse: Warehouse, max_per_run: int | None) -> DataFrame:
    """Return one row per new URI, with its page's raw fields, ``has_image`` and ``rejection``."""
    new_links_df = feed.new_listings(
        warehouse.read("search_pages"), warehouse.read("cars")
    )
    if max_per_run is not None:
        new_links_df = new_links_df.where(F.col("new_no") <= max_per_run)
    deduped_df = checkpoint(first_per_key(new_links_df, ["uri"], ["run_id", "new_no"]))
    image_file = F.when(F.col("image_url") != "", image_file_name("external_id"))
    flagged_df = images.with_file_exists_flag(
        deduped_df, warehouse.read("image_files"), image_file, "has_image"
    )
    pages_df = detail_pages.latest_listings(warehouse.read("detail_pages"), deduped_df)
    rejection = F.when(F.col("page_id").isNull(), cleaning.UNREADABLE_PAGE_REASON)
    listings_df = flagged_df.drop("external_id").join(pages_df, "uri", "left")
    return stage(
        listings_df.withColumn(
            "rejection", rejection.otherwise(cleaning.rejection_reason())
        )
    )


def _classify_outcomes(candidates_df: DataFrame, inserted_df: DataFrame) -> DataFrame:
    is_valid = F.col("rejection").isNull()
    fallback_outcome = (
        F.when(is_valid, "duplicate")
        .when(F.col("rejection") == cleaning.UNREADABLE_PAGE_REASON, "error")
        .otherwise("skipped")
    )
    joined_df = candidates_df.join(
        inserted_df.selectExpr("uri", "'inserted' AS outcome"), "uri", "left"
    )
    return checkpoint(
        joined_df.select(
            "uri",
            "run_id",
            F.coalesce("outcome", fallback_outcome).alias("outcome"),
            F.when(is_valid, cleaning.listing_key()).alias("external_id"),
            F.when(is_valid, cleaning.price_and_mileage()["price"]).alias("price"),
            F.when(is_valid, F.col("has_image")).alias("image_downloaded"),
        )
    )


def _count_outcomes(outcomes_df: DataFrame) -> dict[str, int]:
    outcome_names = ("inserted", "duplicate", "skipped", "error")
    return count_rows(
        outcomes_df, **{name: F.col("outcome") == name for name in outcome_names}
    )


def _is_run_successful(counts: dict[str, int]) -> bool:
    return counts["error"] <= counts["inserted"]


def _close_scanned_source_logs(
    warehouse: Warehouse, outcomes_df: DataFrame, now: datetime
) -> DataFrame:
    """Return all crawl logs, closing the latest open log of each source whose feed was scanned."""
    logs_df = warehouse.read("scraping_logs")
    is_inserted = F.col("outcome") == "inserted"
    run_counts_df = outcomes_df.groupBy("run_id").agg(
        F.count("*").alias("cars_scraped"),
        F.count_if(is_inserted).alias("cars_new"),
        F.lit(0).alias("cars_updated"),
        F.count_if(is_inserted & F.col("image_downloaded")).alias("images_downloaded"),
    )
    source_counts_df = (
        feed.get_feed_runs(warehouse.read("search_pages"))
        .join(logs_df.select(F.col("id").alias("run_id"), "source_name"), "run_id")
        .join(run_counts_df, "run_id", "left")
        .groupBy("source_name")
        .agg(*[F.sum(name).alias(name) for name in crawl_logs.COUNTER_COLUMNS])
    )
    counters_df = crawl_logs.get_latest_open_logs(logs_df).join(
        source_counts_df, "source_name"
    )
    return crawl_logs.close_logs(logs_df, counters_df, now)
