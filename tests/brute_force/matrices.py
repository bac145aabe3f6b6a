"""In-memory reference implementations of the feature matrices and linear models."""

import hashlib
from functools import reduce

import numpy as np
import pandas as pd

from forecourt.plans import features_sql

PREMIUM_BRANDS = (
    "BMW,Mercedes-Benz,Audi,Tesla,Porsche,Volvo,Polestar,Lexus,Land Rover,Jaguar".split(
        ","
    )
)


class FeatureMatrix:
    """Features ``x`` and prices ``y``, indexed by id, with a train/test split based on the id hash."""

    def __init__(self, features, prices):
        self.x = features.astype(float)
        self.y = prices.loc[features.index].astype(float)
        self.bucket = np.array(
            [
                int(hashlib.md5(str(i).encode()).hexdigest()[:8], 16) % 100
                for i in self.x.index
            ]
        )
        self.test = self.bucket < 20
        self.train = ~self.test & np.isfinite(self.y.to_numpy())
        self.folds = [self.train & (self.bucket % 5 == fold) for fold in range(5)]

    def scale_robustly(self):
        medians = self.x[self.train].median().fillna(0)
        imputed = pd.DataFrame(np.where(self.x.isna(), medians, self.x), *self.x.axes)
        self.center = imputed[self.train].median()
        self.spread = (
            imputed[self.train].quantile(0.75) - imputed[self.train].quantile(0.25)
        ).replace(0, 1)
        self.x = (imputed - self.center) / self.spread
        return self

    def description(self):
        range_stats = {
            f"{split}_{stat}": self.x[mask].agg(stat)
            for split, mask in (("train", self.train), ("test", self.test))
            for stat in ("min", "max")
        }
        return pd.DataFrame(
            {"center": self.center, "spread": self.spread, **range_stats}
        )

    def standardise(self):
        self.x = (self.x - self.x[self.train].mean()) / self.x[self.train].std(
            ddof=0
        ).replace(0, 1)
        return self

    def ridge(self, alpha, mask=None):
        """Fit ridge regression on the selected rows by augmented least squares and predict all rows."""
        mask = self.train if mask is None else mask
        centered = self.x - self.x[mask].mean()
        n_features = self.x.shape[1]
        design = np.vstack([centered[mask], np.sqrt(alpha) * np.eye(n_features)])
        target = np.concatenate(
            [self.y[mask] - self.y[mask].mean(), np.zeros(n_features)]
        )
        return (
            centered @ np.linalg.lstsq(design, target, rcond=None)[0]
            + self.y[mask].mean()
        )

    def r2(self, predictions, mask):
        return 1 - ((self.y - predictions)[mask] ** 2).mean() / self.y[mask].var(ddof=0)


def _query_to_pandas(tables, sql):
    return pd.DataFrame(tables.query(sql)).set_index("id")


def _label_encode(words):
    return words.map({label: code for code, label in enumerate(sorted(set(words)))})


def core(tables):
    scaled = _query_to_pandas(tables, features_sql.ROBUST_SCALE_FEATURES).drop(
        columns="split"
    )
    return FeatureMatrix(
        scaled, _query_to_pandas(tables, features_sql.TRAINING_SET_SPLIT).price
    )


def full(tables):
    feature_queries = (
        features_sql.AGE_MILEAGE_BRAND_FEATURES,
        features_sql.CATEGORY_FLAG_FEATURES,
        features_sql.POWER_FEATURES,
        features_sql.IMPUTE_NUMERIC_MEDIANS,
        features_sql.DEPRECIATION_BATTERY_FEATURES,
        features_sql.TARGET_ENCODE_BRAND_MODEL,
    )
    numeric = reduce(
        pd.DataFrame.join, [_query_to_pandas(tables, sql) for sql in feature_queries]
    )
    hot_columns = _query_to_pandas(tables, features_sql.ONE_HOT_CATEGORIES).hot_columns
    one_hot = pd.get_dummies(hot_columns.explode()).groupby(level=0).max()
    features = numeric.drop(columns=["split", "depreciation_ratio"]).join(one_hot)
    return FeatureMatrix(
        features, _query_to_pandas(tables, features_sql.TRAINING_SET_SPLIT).price
    ).scale_robustly()


def build_basic_matrix(tables):
    required_columns = ("price", "brand", "model", "year", "mileage")
    cars = pd.DataFrame(
        [car for car in tables.cars if None not in map(car.get, required_columns)]
    ).set_index("id")
    defaults = {
        "fuel_type": "Petrol",
        "transmission": "Manual",
        "body_type": "Sedan",
        "drive_type": "FWD",
        "color": "Unknown",
    }
    encoded = (
        cars[["brand", "model", *defaults]]
        .fillna(defaults)
        .apply(_label_encode)
        .add_suffix("_code")
    )
    age = 2025 - cars.year
    numeric = cars[["year", "mileage", "horsepower"]].assign(
        age=age,
        age_squared=age**2,
        mileage_per_year=cars.mileage / (age + 1),
        mileage_log=np.log1p(cars.mileage.where(cars.mileage > -1)),
        horsepower_mileage_ratio=cars.horsepower / (cars.mileage + 1),
    )
    numeric = numeric.where(np.isfinite(numeric))
    numeric = numeric.fillna(numeric.median())
    scaled = ((numeric - numeric.mean()) / numeric.std(ddof=0)).fillna(0)
    return FeatureMatrix(
        encoded.assign(
            doors=cars.doors.fillna(4), is_premium=cars.brand.isin(PREMIUM_BRANDS)
        ).join(scaled),
        cars.price,
    )


def assert_close(result, key, expected, tolerance=1e-7):
    """Compare the numeric columns of a Spark result with a pandas DataFrame indexed by ``key``."""
    actual = (
        pd.DataFrame(result.collect(), columns=result.columns)
        .set_index(key)
        .astype(float)
    )
    assert sorted(actual.index) == sorted(expected.index)
    expected_aligned = expected.loc[actual.index, actual.columns].astype(float)
    pd.testing.assert_frame_equal(
        actual, expected_aligned, rtol=tolerance, atol=tolerance, check_names=False
    )


def assert_elastic_net_optimal(x, y, coefficients, l1, l2):
    """Assert that the coefficients satisfy the elastic net's KKT optimality conditions."""
    x = np.asarray(x - x.mean(axis=0))
    y = np.asarray(y - y.mean())
    neg_gradient = x.T @ (y - x @ coefficients) / len(y) - l2 * coefficients
    tolerance = 1e-7 * y.std() * x.std(axis=0) + 1e-9
    violation = np.where(
        coefficients == 0,
        np.abs(neg_gradient) - l1,
        np.abs(neg_gradient - l1 * np.sign(coefficients)),
    )
    assert np.all(violation <= tolerance)
