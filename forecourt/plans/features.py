"""Feature engineering jobs: individual steps, full feature matrices and feature statistics."""

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.features import derived
from forecourt.features.encoding import (
    LabelEncoder,
    TargetEncoder,
    with_one_hot_columns,
)
from forecourt.features.pipelines import (
    BasicPipeline,
    CorePipeline,
    FeatureMatrix,
    FullPipeline,
)
from forecourt.features.scaling import fit_medians
from forecourt.features.selection import (
    IS_TRAIN,
    TEST_FRACTION,
    filter_complete_cars,
    filter_eligible_cars,
    with_split,
)
from forecourt.functions.text import named
from forecourt.models import package
from forecourt.operators import profiling
from forecourt.settings import CURRENT_YEAR
from forecourt.sources.scratch import checkpoint, create_local_df
from forecourt.sources.warehouse import Warehouse

STATISTICS_JSON = "feature_statistics_json"
STATISTICS_COLUMNS = """
    price year mileage horsepower torque_nm acceleration top_speed weight doors trunk_size
    range_km battery_capacity
""".split()


def read_training_cars(
    warehouse: Warehouse, current_year: int, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Read the eligible cars and assign each to the train or test split."""
    return with_split(
        filter_eligible_cars(warehouse.read("cars"), current_year), test_fraction
    )


def build_core_matrix(warehouse: Warehouse, current_year: int) -> FeatureMatrix:
    return CorePipeline.fit(read_training_cars(warehouse, current_year))


def full_matrix(
    warehouse: Warehouse, current_year: int, test_fraction: float = TEST_FRACTION
) -> FeatureMatrix:
    return FullPipeline.fit(
        read_training_cars(warehouse, current_year, test_fraction), current_year
    )


def basic_matrix(
    warehouse: Warehouse, current_year: int, test_fraction: float = TEST_FRACTION
) -> FeatureMatrix:
    return BasicPipeline.fit(
        with_split(filter_complete_cars(warehouse.read("cars")), test_fraction),
        current_year,
    )


def _load_training_cars(
    spark: SparkSession, data_dir: str, current_year: int
) -> DataFrame:
    return read_training_cars(Warehouse(spark, data_dir), current_year)


def _select_car_features(cars: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return cars.select("id", *named(columns))


def training_set_split(
    spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Return the cars eligible for training, each with a deterministic split and validation fold."""
    cars = _load_training_cars(spark, data_dir, current_year)
    return cars.select(
        "id", "brand", "price", "year", "mileage", "bucket", "split", "fold"
    )


def age_mileage_brand_features(
    spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Derive age, mileage, brand tier and interaction features for each eligible car."""
    return _select_car_features(
        _load_training_cars(spark, data_dir, current_year),
        derived.age_mileage_brand(current_year),
    )


def category_flag_features(
    spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Derive binary features from each eligible car's fuel, transmission, body, drive and colour."""
    return _select_car_features(
        _load_training_cars(spark, data_dir, current_year), derived.category_flags()
    )


def power_features(
    spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Return median-imputed, clipped horsepower and the features derived from it."""
    cars = _load_training_cars(spark, data_dir, current_year)
    return _select_car_features(
        cars,
        derived.power(
            fit_medians(cars, {"horsepower": F.col("horsepower")}), current_year
        ),
    )


def depreciation_battery_features(
    spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Derive each eligible car's retained fraction of its new price and its EV features."""
    columns = {
        **derived.new_price_and_battery(),
        "depreciation_ratio": derived.depreciation_ratio(),
    }
    return _select_car_features(
        _load_training_cars(spark, data_dir, current_year), columns
    ).select(
        "id",
        "has_new_price",
        "new_price",
        "depreciation_ratio",
        "battery_capacity",
        "range_km",
        "has_ev_data",
    )


def impute_numeric_medians(
    spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Return ten numeric features per eligible car, imputing nulls with medians or defaults."""
    cars = _load_training_cars(spark, data_dir, current_year)
    return _select_car_features(
        cars, derived.imputed_features(fit_medians(cars, derived.gappy_inputs()))
    )


def target_encode_brand_model(
    spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Target-encode brand and model using smoothed mean prices from the training set."""
    cars = _load_training_cars(spark, data_dir, current_year)
    encoder = TargetEncoder.fit(cars.where(IS_TRAIN))
    return encoder.transform(cars).select("id", "split", *encoder.names)


def one_hot_categories(
    spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Return each car's active one-hot columns, with categories fitted on the training set."""
    cars = _load_training_cars(spark, data_dir, current_year)
    return with_one_hot_columns(cars, cars.where(IS_TRAIN)).select(
        "id", "split", "hot_columns", "column_count"
    )


def robust_scale_features(
    spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Scale the eight core numeric features by the training median and interquartile range."""
    matrix = build_core_matrix(Warehouse(spark, data_dir), current_year)
    return matrix.rows.select("id", "split", *named(matrix.columns()))


def label_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer code and car count of every category that the basic models use."""
    cars = filter_complete_cars(Warehouse(spark, data_dir).read("cars"))
    return LabelEncoder.fit(cars, BasicPipeline.DEFAULTS).codes.rows


def basic_feature_matrix(
    spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Build the basic models' 18 features per complete car. Fails if any is null or infinite."""
    matrix = basic_matrix(Warehouse(spark, data_dir), current_year)
    columns = matrix.columns()
    columns |= {name: columns[name].cast("int") for name in BasicPipeline.INTEGERS}
    return matrix.rows.select("id", "price", *named(columns))


def prepare_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Fit the full preprocessing pipeline and save it with the model-ready feature matrix.

    Returns each feature's center and spread, and the range of its scaled values in each split.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    matrix = full_matrix(warehouse, current_year)
    with warehouse.transaction("prepare_feature_matrix") as txn:
        written_df = txn.replace(
            "feature_matrix",
            matrix.rows.select("id", "split", "price", "features", "hot"),
        )
        package.save(spark, matrix.pipeline, txn.new_folder("feature_pipeline"))

    layout = matrix.layout
    scaler = matrix.pipeline.scaler
    dense_values = written_df.select(
        "split", F.posexplode("features").alias("position", "value")
    )
    sparse_indices = written_df.select("split", F.explode("hot").alias("rare"))
    feature_values = dense_values.union(
        sparse_indices.select("split", F.col("rare") + layout.dense, F.lit(1.0))
    )
    split_sizes = dict(written_df.groupBy("split").count().collect())
    min_max_aggregates = {}
    for split in ("train", "test"):
        value = F.when(F.col("split") == split, F.col("value"))
        implicit_zero = F.when(F.count(value) < split_sizes.get(split, 0), 0.0)
        min_max_aggregates[f"{split}_min"] = F.least(F.min(value), implicit_zero)
        min_max_aggregates[f"{split}_max"] = F.greatest(F.max(value), implicit_zero)
    scaler_params = create_local_df(
        spark,
        zip(itertools.count(), scaler.centers, scaler.spreads),
        "position int, center double, spread double",
    )
    return (
        matrix.feature_names()
        .join(F.broadcast(scaler_params), "position", "left")
        .fillna({"center": 0.0, "spread": 1.0})
        .join(
            feature_values.groupBy("position").agg(*named(min_max_aggregates)),
            "position",
            "left",
        )
        .drop("position")
    )


def feature_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Compute exact statistics for each numeric input and save them as a JSON drift baseline."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    statistics = checkpoint(
        profiling.describe(
            read_training_cars(warehouse, current_year), STATISTICS_COLUMNS
        )
    )
    with warehouse.transaction("feature_statistics") as txn:
        statistics.write.json(txn.new_folder(STATISTICS_JSON), ignoreNullFields=False)
    return statistics


def approx_feature_quartiles(
    spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Compute approximate quartiles of each numeric input in one pass."""
    return profiling.approx_describe(
        _load_training_cars(spark, data_dir, current_year), STATISTICS_COLUMNS
    )
