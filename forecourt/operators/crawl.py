"""Search plan generation, pagination and progress tracking for the full crawl."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.times import duration_text
from forecourt.functions.urls import filter_url
from forecourt.operators.joins import LookupTable
from forecourt.operators.partitioning import repartition_small_scan
from forecourt.operators.ranking import (
    first_per_key,
    last_per_key,
    with_row_number,
    with_running_totals,
)
from forecourt.operators.search_pages import explode_links, parse_filter_pages
from forecourt.settings import LINKS_PER_PAGE
from forecourt.sources.scratch import create_local_df

# The site returns at most this many pages per search, so the crawl splits the inventory into
# separate searches by year range, fuel code and price band.
MAX_PAGES = 100
YEAR_RANGES = [(year, year + 4) for year in range(1980, 2000, 5)] + [
    (year, year) for year in range(2000, 2026)
]
COMBUSTION_FUELS = (1, 2)
ALL_FUELS = (1, 2, 3, 6, 8, 11, 12)
FIRST_YEAR_OF_ALL_FUELS = 2008
PRICE_LIMITS = (
    25000,
    50000,
    75000,
    100000,
    150000,
    200000,
    300000,
    500000,
    1000000,
    5000000,
)

_PLAN_SCHEMA = (
    "combo_no int, year_from int, year_to int, fuel int, price_from int, price_to int"
)
COMBO_KEY = ["run_id", "combo_no"]
LISTING_KEY = ["run_id", "external_id"]


def _iter_search_combinations() -> Iterator[tuple[int, ...]]:
    price_bands = list(zip([0, *(limit + 1 for limit in PRICE_LIMITS)], PRICE_LIMITS))
    for year_range in YEAR_RANGES:
        fuels = (
            ALL_FUELS if year_range[0] >= FIRST_YEAR_OF_ALL_FUELS else COMBUSTION_FUELS
        )
        yield from (
            (*year_range, fuel, *price_band)
            for fuel in fuels
            for price_band in price_bands
        )


COMBINATION_COUNT = sum(1 for _ in _iter_search_combinations())


def build_crawl_plan(spark: SparkSession) -> DataFrame:
    """Return the ``COMBINATION_COUNT`` searches of a full crawl, each with its first-page URL."""
    rows = (
        (combo_no, *combo) for combo_no, combo in enumerate(_iter_search_combinations())
    )
    plan = create_local_df(spark, rows, _PLAN_SCHEMA)
    return plan.withColumn(
        "url", filter_url("fuel", "price_from", "price_to", "year_from", "year_to")
    )


def get_latest_checkpoints(
    checkpoints: DataFrame, phase: str, *array_cols: str
) -> DataFrame:
    """Return the given array columns from each run's latest checkpoint in ``phase``."""
    order_by = ["saved_at", "checkpoint_id"]
    phase_checkpoints = checkpoints.where(F.col("phase") == phase).select(
        "run_id", *order_by, *array_cols
    )
    return last_per_key(phase_checkpoints, ["run_id"], order_by).drop(*order_by)


def explode_checkpoint_list(
    checkpoints: DataFrame, array_col: str, item_col: str
) -> DataFrame:
    """Explode a checkpoint array column into one row per run and distinct non-null item."""
    return (
        checkpoints.select("run_id", F.explode(array_col).alias(item_col))
        .dropna()
        .distinct()
    )


def get_visited_pages(
    search_pages: DataFrame, completed_combos: DataFrame
) -> DataFrame:
    """Return the pages visited for each incomplete search combination, with their ``links``.

    Pagination starts at page 1 and continues while pages are full and the next page has been
    ingested. ``is_last`` marks the final page of a search. Each window partition holds at most
    ``MAX_PAGES`` rows.
    """
    in_range = F.col("combo_no").isNotNull() & F.col("page_no").between(1, MAX_PAGES)
    parsed_pages = parse_filter_pages(
        repartition_small_scan(search_pages).where(in_range)
    )
    latest_pages = last_per_key(
        parsed_pages.select(*COMBO_KEY, "page_no", "page_id", "links"),
        [*COMBO_KEY, "page_no"],
        ["page_id"],
    )
    is_full = F.size("links") >= LINKS_PER_PAGE
    preceding_window = (
        Window.partitionBy(*COMBO_KEY)
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        latest_pages.join(completed_combos, COMBO_KEY, "left_anti")
        .withColumn(
            "reached",
            F.count_if(is_full).over(preceding_window) == F.col("page_no") - 1,
        )
        .where("reached")
        .withColumn("is_last", ~is_full | (F.col("page_no") == MAX_PAGES))
        .select(*COMBO_KEY, "page_no", "links", "is_last")
    )


def get_unseen_links(visited_pages: DataFrame, seen_uris: DataFrame) -> DataFrame:
    """Return the first occurrence of each URI per run, excluding URIs the run has already seen."""
    links = explode_links(visited_pages, *COMBO_KEY, "page_no")
    deduplicated = first_per_key(
        links, ["run_id", "uri"], ["combo_no", "page_no", "link_no"]
    )
    return deduplicated.join(seen_uris, ["run_id", "uri"], "left_anti").select(
        "run_id", "uri", "external_id", "image_url", "combo_no", "page_no", "link_no"
    )


def with_checkpoint_totals(checkpoint_log: DataFrame) -> DataFrame:
    """Replace the logged increments with cumulative ``rows_saved`` and ``state_size`` per run and phase."""
    total_cols = {"rows_saved": "rows_added", "state_size": "state_added"}
    return with_running_totals(
        checkpoint_log, ["run_id", "phase"], "checkpoint_no", total_cols
    ).drop(*total_cols.values())


def get_checkpoint_sizes(checkpoints: DataFrame) -> DataFrame:
    """Return each checkpoint with its count of completed searches or listings as ``done``."""
    done_count = F.when(
        F.col("phase") == "links", F.array_size("completed_combos")
    ).otherwise(F.array_size("processed_ids"))
    return checkpoints.where(F.col("phase").isin("links", "details")).select(
        "checkpoint_id",
        "run_id",
        "phase",
        "saved_at",
        F.zeroifnull(done_count).cast("long").alias("done"),
    )


def get_logged_checkpoint_sizes(
    checkpoint_log: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Return the sizes of logged checkpoints, with IDs continuing from ``checkpoints`` in save order."""
    max_checkpoint_id = checkpoints.agg(F.max("checkpoint_id")).first()[0] or 0
    order_by = [F.desc("phase"), "checkpoint_no", "run_id"]
    numbered = with_row_number(
        with_checkpoint_totals(checkpoint_log), [], order_by, "number"
    )
    return numbered.select(
        F.col("number") + max_checkpoint_id, "run_id", "phase", "saved_at", "state_size"
    )


def estimate_progress(checkpoint_sizes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute percent complete and ETA from the output of ``get_checkpoint_sizes``.

    The ETA is extrapolated from the average throughput since the phase's first checkpoint.
    """
    is_link_phase = F.col("phase") == "links"
    total = F.when(is_link_phase, COMBINATION_COUNT).otherwise(F.zeroifnull("count"))
    baselines = (
        first_per_key(
            checkpoint_sizes, ["run_id", "phase"], ["saved_at", "checkpoint_id"]
        )
        .join(links.groupBy("run_id").count(), "run_id", "left")
        .select(
            "run_id",
            "phase",
            F.col("saved_at").alias("started_at"),
            F.col("done").alias("done_at_start"),
            total.alias("total"),
        )
    )
    elapsed_seconds = (
        (F.col("saved_at") - F.col("started_at")).cast("decimal(20,6)").cast("double")
    )
    done_since_start = F.col("done") - F.col("done_at_start")
    eta = F.when(
        done_since_start > 0,
        elapsed_seconds / done_since_start * (F.col("total") - F.col("done")),
    )
    joined = LookupTable.of(baselines).join_to(checkpoint_sizes, ["run_id", "phase"])
    return joined.select(
        "checkpoint_id",
        "run_id",
        "phase",
        "done",
        "total",
        F.expr("100 * done DIV nullif(total, 0) AS percent_done"),
        eta.alias("eta_seconds"),
        F.coalesce(duration_text(eta), F.lit("calculating...")).alias("eta_text"),
    )
