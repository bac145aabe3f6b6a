"""Incremental scan of the newest-first feed, stopping once it catches up with the stored cars.

The scan is logically sequential but needs no loop: each page is aggregated independently, and
running totals are computed with a window over each run's pages (at most ``MAX_PAGES`` rows).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import with_membership_flag
from forecourt.operators.partitioning import repartition_small_scan
from forecourt.operators.ranking import last_per_key
from forecourt.operators.search_pages import explode_links, parse_feed_pages
from forecourt.settings import LINKS_PER_PAGE
from forecourt.sources.scratch import checkpoint

# A scan stops after this many consecutive known links, or at the page limit.
KNOWN_STREAK_THRESHOLD = 60
MAX_PAGES = 200


def get_scanned_pages(search_pages: DataFrame, cars: DataFrame) -> DataFrame:
    """Return the non-empty pages read by each run's scan, with running totals.

    ``new`` holds the page's links that are not in ``cars``; ``reason`` is set if the scan stops there.
    """
    pages_in_range = repartition_small_scan(search_pages).where(
        F.col("page_no").between(1, MAX_PAGES)
    )
    parsed_pages = parse_feed_pages(pages_in_range).select(
        "run_id", "page_no", "page_id", "links"
    )
    latest_pages = checkpoint(
        last_per_key(parsed_pages, ["run_id", "page_no"], ["page_id"])
    )
    links = with_membership_flag(
        explode_links(latest_pages, "run_id", "page_no"), cars, "external_id", "known"
    )
    new_link = F.when(
        ~F.col("known"), F.struct("link_no", "uri", "external_id", "image_url")
    )
    pages = links.groupBy("run_id", "page_no").agg(
        F.count("*").alias("page_links"),
        F.sort_array(F.collect_list(new_link)).alias("new"),
    )

    run_window = Window.partitionBy("run_id").orderBy("page_no")
    pages = pages.withColumns(
        {
            "without_gap": F.row_number().over(run_window) == F.col("page_no"),
            "links_read": F.sum("page_links").over(run_window),
            "new_links": F.sum(F.size("new")).over(run_window),
        }
    )
    last_new_position = (
        F.col("links_read") - F.col("page_links") + F.array_max("new.link_no")
    )
    known_streak = F.col("links_read") - F.zeroifnull(
        F.max(last_new_position).over(run_window)
    )
    stop_reason = (
        F.when(F.col("known_streak") >= KNOWN_STREAK_THRESHOLD, "caught_up")
        .when(F.col("page_links") < LINKS_PER_PAGE, "short_page")
        .when(F.col("page_no") == MAX_PAGES, "page_limit")
    )
    prior_stop_count = F.count("reason").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pages.withColumn("known_streak", known_streak)
        .withColumn("reason", stop_reason)
        .withColumn("reached", F.col("without_gap") & (prior_stop_count == 0))
        .where("reached")
        .select(
            "run_id",
            "page_no",
            "new",
            "links_read",
            "new_links",
            "known_streak",
            "reason",
        )
    )


def get_feed_runs(search_pages: DataFrame) -> DataFrame:
    return search_pages.where(F.col("kind") == "feed").select("run_id").distinct()


def get_scan_stop_points(search_pages: DataFrame, cars: DataFrame) -> DataFrame:
    """Return the stop page, stop reason and final totals of each run's scan."""
    last_pages = last_per_key(
        get_scanned_pages(search_pages, cars).drop("new"), ["run_id"], ["page_no"]
    )
    is_exhausted = F.col("reason").isNull()
    total_cols = ["links_read", "new_links", "known_streak"]
    runs = (
        get_feed_runs(search_pages)
        .join(last_pages, "run_id", "left")
        .fillna(0, ["page_no", *total_cols])
    )
    return runs.select(
        "run_id",
        (F.col("page_no") + is_exhausted.cast("int")).alias("stop_page"),
        F.coalesce("reason", F.lit("no_links")).alias("reason"),
        *total_cols,
    )


def new_listings(search_pages: DataFrame, cars: DataFrame) -> DataFrame:
    """Return the new links found by each scan, with a 1-based ``new_no`` sequence per run."""
    prior_new_count = F.col("new_links") - F.size("new")
    links = get_scanned_pages(search_pages, cars).select(
        "run_id",
        "page_no",
        prior_new_count.alias("earlier"),
        F.posexplode("new").alias("position", "link"),
    )
    new_no = (F.col("earlier") + F.col("position") + 1).cast("int")
    return links.select("run_id", new_no.alias("new_no"), "page_no", "link.*")
