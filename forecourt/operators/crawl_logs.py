"""Operators for finding open crawl run logs and closing them with their final counters."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import timestamp
from forecourt.functions.urls import image_file_name, listing_number
from forecourt.operators.joins import LookupTable
from forecourt.operators.merge import update_rows
from forecourt.operators.ranking import last_per_key

COUNTER_COLUMNS = ("cars_scraped", "cars_new", "cars_updated", "images_downloaded")


def is_open() -> Column:
    return F.col("success").eqNullSafe(True) & F.col("completed_at").isNull()


def get_latest_open_logs(logs: DataFrame) -> DataFrame:
    """Return the ``id`` of the most recently started open log for each source."""
    open_logs = logs.where(is_open()).select("source_name", "id", "started_at")
    return last_per_key(open_logs, ["source_name"], ["started_at", "id"]).drop(
        "started_at"
    )


def close_logs(logs: DataFrame, counters: DataFrame, now: datetime) -> DataFrame:
    """Set the counters and ``completed_at`` on logs whose ``id`` is in ``counters``.

    Returns all logs, with ``closed_now`` flagging the matched rows.
    """
    updates = {name: F.zeroifnull(name).cast("int") for name in COUNTER_COLUMNS}
    updates["completed_at"] = timestamp(now)
    updated_logs = update_rows(
        logs, LookupTable.of(counters.withColumns(updates)), "id", list(updates)
    )
    return updated_logs.withColumnRenamed("matched", "closed_now").drop("changed_count")


def compute_fetch_counters(
    runs: DataFrame, pages: DataFrame, cars: DataFrame, files: DataFrame
) -> DataFrame:
    """Compute the counters for each ``id`` in ``runs`` from the listing pages that run fetched."""
    run_ids = LookupTable.of(runs.select("id"))
    fetched_urls = run_ids.join_to(
        pages.select(F.col("run_id").alias("id"), "url"), ["id"], "left_semi"
    )
    # Aggregate to one row per run and listing so promoted listings do not skew the joins below.
    listings = (
        fetched_urls.distinct()
        .groupBy("id", listing_number("url").alias("external_id"))
        .count()
    )
    stored_ids = cars.select("external_id", F.lit(True).alias("stored")).distinct()
    joined = listings.join(stored_ids, "external_id", "left").join(
        files.select("file_name"),
        image_file_name("external_id") == F.col("file_name"),
        "left",
    )
    new_url_count = F.when(F.col("stored").isNull(), F.col("count"))
    counters = joined.groupBy("id").agg(
        F.sum("count").alias("cars_scraped"),
        F.sum(new_url_count).alias("cars_new"),
        F.lit(0).alias("cars_updated"),
        F.sum(F.when(F.col("file_name").isNotNull(), new_url_count)).alias(
            "images_downloaded"
        ),
    )
    return run_ids.rows.join(counters, "id", "left")
