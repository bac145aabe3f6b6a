"""Data quality jobs: profile the exports, and validate and repair the ``cars`` table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.vocabulary import FUEL_TYPES
from forecourt.operators import integrity, legacy_cleaning, profiling
from forecourt.operators.cleaning import get_source_column
from forecourt.settings import CURRENT_YEAR
from forecourt.sources.schemas import LISTING_COLUMNS
from forecourt.sources.warehouse import Warehouse

MERGE_KEYS = (
    ("raw_listings", "external_id"),
    ("raw_listings", "url"),
    ("legacy_listings", "url"),
    ("cars", "external_id"),
    ("cars", "url"),
)
PROFILED_COLUMNS = """
    external_id url brand model variant seller_name seller_city
    details_fuel_type details_color model_body_type
""".split()


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ``raw_listings`` columns that have missing values, highest count first."""
    return profiling.profile_missing_values(
        Warehouse(spark, data_dir).read("raw_listings"), LISTING_COLUMNS
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate values for each merge key in the exports and ``cars``."""
    warehouse = Warehouse(spark, data_dir)
    report_dfs = [
        profiling.profile_duplicate_keys(warehouse.read(table), key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "*"
        )
        for table, key in MERGE_KEYS
    ]
    return reduce(DataFrame.union, report_dfs)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of listings, sellers and categories using fixed-size sketches."""
    raw_df = Warehouse(spark, data_dir).read("raw_listings")
    return profiling.estimate_distinct_counts(raw_df, PROFILED_COLUMNS)


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each categorical value in the legacy export, before and after standardisation."""
    category_structs = [
        F.struct(
            F.lit(field).alias("field"),
            F.lit(stage).alias("stage"),
            value.alias("category"),
        )
        for field, standardised in legacy_cleaning.categories().items()
        for stage, value in (
            ("before", F.col(get_source_column(field))),
            ("after", standardised),
        )
    ]
    categories_df = (
        Warehouse(spark, data_dir)
        .read("legacy_listings")
        .select(F.inline(F.array(*category_structs)))
    )
    non_missing_df = categories_df.where(~F.col("category").isin("", "nan"))
    return profiling.rank_categories(non_missing_df, ["field", "stage"])


def top_fuel_types(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the most common fuel types in ``cars``."""
    sort_order = [F.desc("car_count"), F.asc_nulls_last("fuel_type")]
    top_df = _count_cars_by_fuel_type(spark, data_dir).orderBy(*sort_order).limit(count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("fuel_rank"), "*"
    )


def fuel_vocabulary_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ``cars`` has at most seven distinct fuel types, and list any unmapped values."""
    is_unmapped = ~F.col("fuel_type").isin(*FUEL_TYPES)
    return (
        _count_cars_by_fuel_type(spark, data_dir)
        .dropna()
        .agg(
            F.count("*").alias("distinct_fuels"),
            (F.count("*") <= len(FUEL_TYPES)).alias("passed"),
            F.sort_array(F.collect_list("fuel_type")).alias("fuel_types"),
            F.sort_array(F.collect_list(F.when(is_unmapped, F.col("fuel_type")))).alias(
                "unmapped"
            ),
            F.zeroifnull(F.sum(F.when(is_unmapped, F.col("car_count")))).alias(
                "unmapped_cars"
            ),
        )
    )


def integrity_report(
    spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Count the rows in ``cars`` that fail each required-field, range and URL uniqueness check."""
    return integrity.run_integrity_checks(
        Warehouse(spark, data_dir).read("cars"), current_year
    )


def verify_cars_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ``cars``: row count, key and image coverage, max listing ID and value ranges."""
    return integrity.summarise_table(Warehouse(spark, data_dir).read("cars"))


def repair_out_of_range(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``cars``, fixing out-of-range doors, seats, battery capacity and acceleration."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    cars_df = warehouse.read("cars")
    with warehouse.transaction("repair_out_of_range") as txn:
        txn.count(cars_df, **integrity.out_of_range_conditions())
        written_df = txn.replace("cars", integrity.repair_ranges(cars_df))
    return written_df.select("id", *integrity.VALID_RANGES, "repairs")


def _count_cars_by_fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    cars_df = Warehouse(spark, data_dir).read("cars")
    return cars_df.groupBy("fuel_type").agg(F.count("*").alias("car_count"))
