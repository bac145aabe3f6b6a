"""Data quality checks for stored cars, and repairs for out-of-range values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import nan_as_null
from forecourt.functions.text import named, null_if
from forecourt.operators.cleaning import DEFAULT_SEATS
from forecourt.settings import CURRENT_YEAR

# Inclusive (min, max) bounds per column.
VALID_RANGES = {
    "doors": (2, 5),
    "seats": (2, 9),
    "battery_capacity": (0, 200),
    "acceleration": (0, 50),
}
EARLIEST_YEAR = 1900


def _is_out_of_range(col_name: str, low: float, high: float) -> Column:
    return F.coalesce(~nan_as_null(col_name).between(low, high), F.lit(False))


def out_of_range_conditions() -> dict[str, Column]:
    """Return an out-of-range predicate for each repairable column. Null and NaN are not flagged."""
    return {
        name: _is_out_of_range(name, *bounds) for name, bounds in VALID_RANGES.items()
    }


def repair_ranges(cars: DataFrame) -> DataFrame:
    """Set out-of-range values to null (seats default to 5) and add a per-row ``repairs`` count."""
    out_of_range = out_of_range_conditions()
    repaired_cols = {
        name: F.when(F.col(name).between(*VALID_RANGES[name]), F.col(name))
        for name in out_of_range
    }
    repaired_cols["seats"] = repaired_cols["seats"].when(
        out_of_range["seats"], DEFAULT_SEATS
    )
    repair_count = sum(condition.cast("int") for condition in out_of_range.values())
    return cars.withColumns({**repaired_cols, "repairs": repair_count})


def run_integrity_checks(
    cars: DataFrame, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Return one row per check, with the number of cars that fail it."""
    out_of_range = out_of_range_conditions()
    row_checks = {
        "missing_brand": null_if("brand", "").isNull(),
        "missing_model": null_if("model", "").isNull(),
        "missing_price": nan_as_null("price").isNull(),
        "negative_price": F.col("price") < 0,
        "year_range": _is_out_of_range("year", EARLIEST_YEAR, current_year + 1),
        "doors_range": out_of_range["doors"],
        "seats_range": out_of_range["seats"],
        "battery_range": out_of_range["battery_capacity"],
        "acceleration_range": out_of_range["acceleration"],
    }
    violation_counts = {
        name: F.count_if(condition) for name, condition in row_checks.items()
    }
    # Wrap url in a struct so count_distinct counts null like any other value.
    duplicate_count = F.count("*") - F.count_distinct(F.struct("url"))
    row_results = cars.agg(*named(violation_counts)).unpivot(
        [], list(violation_counts), "check_name", "bad_rows"
    )
    duplicate_result = cars.agg(F.lit("duplicate_url"), duplicate_count)
    return row_results.union(duplicate_result).withColumn(
        "passed", F.col("bad_rows") == 0
    )


def summarise_table(cars: DataFrame) -> DataFrame:
    """Return a one-row summary of counts, coverage and value ranges for post-load validation."""
    numeric_id = F.when(
        F.col("external_id").rlike(r"\A[0-9]+\z"), F.col("external_id").try_cast("long")
    )
    price = nan_as_null("price")
    return cars.agg(
        F.count("*").alias("total_cars"),
        F.count("external_id").alias("with_external_id"),
        F.count("image_path").alias("with_image_path"),
        F.max(numeric_id).alias("highest_external_id"),
        F.count_distinct("brand").alias("brands"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )
