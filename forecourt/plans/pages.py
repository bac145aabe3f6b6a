"""Jobs that extract structured data from raw search and listing detail pages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import is_one_of, named, word_array
from forecourt.operators import detail_pages, search_pages
from forecourt.operators.partitioning import repartition_small_scan
from forecourt.operators.ranking import with_row_number
from forecourt.sources.schemas import LEADING_COLUMNS
from forecourt.sources.warehouse import Warehouse


def _read_pages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return repartition_small_scan(Warehouse(spark, data_dir).read(table))


def _read_parsed_pages(
    spark: SparkSession, data_dir: str, field_types: Mapping[str, str]
) -> DataFrame:
    return detail_pages.parse_pages(
        _read_pages(spark, data_dir, "detail_pages"), field_types
    )


def filter_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links, first image URLs and result counts from each filtered search page fetch."""
    pages = search_pages.parse_filter_pages(
        _read_pages(spark, data_dir, "search_pages")
    )
    links = search_pages.explode_links(
        pages.dropDuplicates(["page_id"]), "page_id", "run_id", "total_count"
    )
    return links.select(
        "page_id", "link_no", "run_id", "uri", "external_id", "image_url", "total_count"
    )


def feed_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links and image URLs from each fetch of a newest-first feed page."""
    pages = search_pages.parse_feed_pages(_read_pages(spark, data_dir, "search_pages"))
    links = search_pages.explode_links(
        pages.dropDuplicates(["page_id"]), "page_id", "run_id", "page_no"
    )
    return links.select(
        "page_id", "link_no", "run_id", "page_no", "uri", "external_id", "image_url"
    )


def detail_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each detail page's identifiers, price, equipment and seller, or its parse error."""
    parsed = _read_parsed_pages(spark, data_dir, detail_pages.LISTING_FIELD_TYPES)
    return parsed.select(
        "page_id", "status", *named(detail_pages.listing_fields())
    ).distinct()


def detail_page_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract publication dates and unitless values from each readable page's tracking data."""
    readable_pages = _read_parsed_pages(
        spark, data_dir, detail_pages.TRACKING_FIELD_TYPES
    ).where(detail_pages.is_readable())
    return readable_pages.select(
        "page_id", *named(detail_pages.tracking_fields())
    ).distinct()


def detail_page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each readable page's attributes into one row per English column name."""
    readable_pages = _read_parsed_pages(
        spark, data_dir, detail_pages.ATTRIBUTE_FIELD_TYPES
    ).where(detail_pages.is_readable())
    pages = detail_pages.with_attributes(readable_pages)
    deduplicated = pages.select("page_id", "attributes").dropDuplicates(["page_id"])
    return deduplicated.select(
        "page_id", F.explode("attributes").alias("column_name", "display_value")
    )


def detail_column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attribute columns found in the pages, in export order, to detect new labels."""
    column_name = F.col("column_name")
    column_counts = (
        detail_page_attributes(spark, data_dir)
        .groupBy(column_name)
        .agg(
            F.count("*").alias("page_count"),
            F.count_if(~F.col("display_value").isin("", "-")).alias("filled_count"),
        )
    )
    leading_position = F.nullifzero(
        F.array_position(word_array(*LEADING_COLUMNS), column_name)
    )
    numbered = with_row_number(
        column_counts, [], [leading_position.asc_nulls_last(), column_name], "column_no"
    )
    return numbered.select(
        column_name,
        F.col("column_no").cast("int"),
        is_one_of(column_name, *detail_pages.ATTRIBUTE_COLUMNS).alias("is_known"),
        "page_count",
        "filled_count",
    )
