"""Training data filters and train/test splitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.identity import hash_bucket
from forecourt.settings import CURRENT_YEAR

TEST_FRACTION = 0.2
NUM_FOLDS = 5

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"
VALID_PRICE_FILTER = "price > 10000 AND price < 5000000"


def filter_eligible_cars(
    cars: DataFrame, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Keep cars with a brand and a plausible price, mileage and year (preferring ``model_year``)."""
    cars_with_year = cars.withColumn("year", F.coalesce("model_year", "year"))
    return cars_with_year.where(
        f"{VALID_PRICE_FILTER} AND brand IS NOT NULL AND mileage >= 0 AND mileage < 800000"
    ).where(F.col("year").between(1990, current_year + 1))


def filter_complete_cars(cars: DataFrame) -> DataFrame:
    """Keep cars that have all five fields the basic models require, without range checks."""
    required_cols = ("price", "brand", "model", "year", "mileage")
    return cars.where(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))


def with_split(df: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``bucket``, ``split``, ``fold`` and ``held_back``, derived from a hash of the row's id.

    ``held_back`` marks the 10% of training rows used as the validation set for early stopping.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    test_buckets = round(100 * test_fraction)
    bucket = F.col("bucket")
    is_train = bucket >= test_buckets
    return df.withColumn("bucket", hash_bucket("id")).withColumns(
        {
            "split": F.when(is_train, "train").otherwise("test"),
            "fold": F.when(is_train, bucket % NUM_FOLDS),
            "held_back": is_train & (bucket < test_buckets + (100 - test_buckets) / 10),
        }
    )
