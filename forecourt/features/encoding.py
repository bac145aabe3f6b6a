"""Encoders for categorical features.

Cardinality is unbounded, so encodings are stored as lookup tables and applied with joins.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.vectors import Layout
from forecourt.operators.joins import LookupTable
from forecourt.operators.ranking import with_row_number, top_n_per_key
from forecourt.sources.scratch import checkpoint

# Number of cars at which a category's mean price has the same weight as the overall mean.
SMOOTHING = 20

# One-hot fields, mapped to the default category for missing values.
ONE_HOT_DEFAULTS = {
    "fuel_type": "Petrol",
    "transmission": "Manual",
    "body_type": "Sedan",
    "drive_type": "Front-Wheel Drive",
}

# Maximum number of dense one-hot columns per field. With a limit of at least 4, each remaining
# column is 1 in under a quarter of the rows, so its quartiles are 0 and robust scaling is a no-op.
MAX_FREQUENT_CATEGORIES = 32


def _unpivot_categories(
    df: DataFrame, fields: Mapping[str, Column], *passthrough_cols: str
) -> DataFrame:
    """Unpivot to ``field`` and ``category`` rows so that one aggregation covers all fields."""
    structs = [
        F.struct(F.lit(name).alias("field"), value.alias("category"))
        for name, value in fields.items()
    ]
    return df.select(*passthrough_cols, F.inline(F.array(*structs)))


def _join_encoding(
    df: DataFrame,
    lookup: LookupTable,
    field: str,
    join_key: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    def select_field(lookup_df: DataFrame) -> DataFrame:
        return (
            lookup_df.where(F.col("field") == field)
            .select("category", value_col)
            .toDF("_key", output_col)
        )

    return (
        lookup.subset(select_field)
        .join_to(df.withColumn("_key", join_key), ["_key"])
        .drop("_key")
    )


def _null_safe_key(field: str) -> Column:
    """Build a non-null join key in which null cannot collide with a real value."""
    return F.coalesce(F.concat(F.lit("="), field), F.lit("missing"))


def _category_or_default(field: str) -> Column:
    """Return the field as a string, replacing null with its one-hot default if it has one."""
    return F.coalesce(F.col(field).cast("string"), F.lit(ONE_HOT_DEFAULTS.get(field)))


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes a category as its mean price, smoothed toward the overall mean when it is rare."""

    fields: Sequence[str]
    overall_mean: float | None
    encodings: LookupTable

    @classmethod
    def fit(
        cls, train_df: DataFrame, fields: Sequence[str] = ("brand", "model")
    ) -> "TargetEncoder":
        unpivoted_df = _unpivot_categories(
            train_df, {field: _null_safe_key(field) for field in fields}, "price"
        )
        category_stats = LookupTable.of(
            unpivoted_df.groupBy("field", "category").agg(
                F.sum("price").alias("total"), F.count("*").alias("cars")
            )
        )
        mean = category_stats.rows.agg(F.sum("total") / F.sum("cars")).first()[0]
        encoding = (F.col("total") + SMOOTHING * F.lit(mean)) / (
            F.col("cars") + SMOOTHING
        )
        return cls(
            fields,
            mean,
            category_stats.subset(
                lambda df: df.select("field", "category", encoding.alias("encoding"))
            ),
        )

    @property
    def names(self) -> list[str]:
        return [f"{field}_encoded" for field in self.fields]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<field>_encoded``; an unseen category gets the overall mean."""
        for field, name in zip(self.fields, self.names):
            df = _join_encoding(
                df, self.encodings, field, _null_safe_key(field), "encoding", name
            )
        return df.withColumns(
            {name: F.coalesce(name, F.lit(self.overall_mean)) for name in self.names}
        )


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encodes the categories seen in training, dropping the first of each field.

    Cardinality is unbounded, so only the ``frequent`` columns are stored densely. Rare columns are
    stored sparsely, as the positions that are 1. ``rare_words`` is a lookup table of ``field``,
    ``category``, ``cars`` and ``position``, with positions ordered by field and category.
    """

    frequent: Mapping[str, Sequence[str]]
    rare_counts: Mapping[str, int]
    rare_words: LookupTable | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, sparse_fields: Sequence[str] = ()
    ) -> "OneHotEncoder":
        """Fit the encoder. ``sparse_fields`` add one sparse column per non-null category."""
        category_cols = {
            field: _category_or_default(field)
            for field in (*ONE_HOT_DEFAULTS, *sparse_fields)
        }
        counts = (
            _unpivot_categories(train_df, category_cols)
            .dropna()
            .groupBy("field", "category")
        )
        counts = checkpoint(counts.agg(F.count("*").alias("cars")))
        by_frequency = [F.desc("cars"), "category"]
        top_categories = top_n_per_key(
            counts, ["field"], by_frequency, MAX_FREQUENT_CATEGORIES + 1, "rank"
        ).collect()
        field_stats = (
            counts.groupBy("field").agg(F.min("category"), F.count("*")).collect()
        )

        frequent = {field: [] for field in ONE_HOT_DEFAULTS}
        rare_counts = {}
        rare_df = counts
        for field, baseline, num_categories in sorted(field_stats):
            if field not in sparse_fields:
                ranked = sorted(
                    (row.rank, row.category)
                    for row in top_categories
                    if row.field == field
                )
                candidates = [
                    category for _, category in ranked if category != baseline
                ]
                frequent[field] = sorted(candidates[:MAX_FREQUENT_CATEGORIES])
                is_baseline_or_frequent = F.col("category").isin(
                    baseline, *frequent[field]
                )
                rare_df = rare_df.where(
                    (F.col("field") != field) | ~is_baseline_or_frequent
                )
                num_categories -= 1 + len(frequent[field])
            if num_categories:
                rare_counts[field] = num_categories
        if not rare_counts:
            return cls(frequent, rare_counts, None)
        numbered_df = with_row_number(rare_df, [], ["field", "category"], "number")
        positions_df = numbered_df.selectExpr(
            "field", "category", "cars", "int(number - 1) AS position"
        )
        return cls(frequent, rare_counts, LookupTable.of(positions_df))

    @property
    def frequent_names(self) -> list[str]:
        return [
            f"{field}_{category}"
            for field, categories in self.frequent.items()
            for category in categories
        ]

    def layout(self, num_dense: int) -> Layout:
        *offsets, num_rare = accumulate(self.rare_counts.values(), initial=0)
        return Layout(num_dense, num_rare, offsets)

    def rare_columns(self) -> DataFrame:
        """Return the rare categories with their column name as ``feature``; requires at least one."""
        return self.rare_words.rows.withColumn(
            "feature", F.concat_ws("_", "field", "category")
        )

    def frequent_vector(self) -> Column:
        """Return the frequent columns as an array of doubles, in ``frequent_names`` order."""
        indicators = [
            _category_or_default(field) == category
            for field, categories in self.frequent.items()
            for category in categories
        ]
        return F.array(*indicators).cast("array<double>")

    def with_rare_positions(self, df: DataFrame) -> DataFrame:
        """Add ``hot``, the positions of the row's rare columns that are 1."""
        position_cols = {field: f"_{field}_position" for field in self.rare_counts}
        for field, name in position_cols.items():
            df = _join_encoding(
                df,
                self.rare_words,
                field,
                _category_or_default(field),
                "position",
                name,
            )
        active_positions = F.array_compact(
            F.array(*position_cols.values()).cast("array<int>")
        )
        return df.withColumn("hot", active_positions).drop(*position_cols.values())


@dataclass(frozen=True)
class LabelEncoder:
    """Assigns each field's categories a zero-based index in code point order.

    ``defaults`` maps each field to encode to its default category for missing values.
    """

    defaults: Mapping[str, str]
    codes: LookupTable

    @classmethod
    def fit(cls, df: DataFrame, defaults: Mapping[str, str]) -> "LabelEncoder":
        unpivoted_df = _unpivot_categories(
            df.fillna(dict(defaults)), {field: F.col(field) for field in defaults}
        )
        counts_df = unpivoted_df.groupBy("field", "category").agg(
            F.count("*").alias("car_count")
        )
        codes_df = with_row_number(
            counts_df, ["field"], ["category"], "number"
        ).selectExpr("field", "category", "int(number - 1) AS code", "car_count")
        return cls(defaults, LookupTable.of(codes_df))

    @property
    def names(self) -> list[str]:
        return [f"{field}_code" for field in self.defaults]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<field>_code``; an unseen category gets 0."""
        for (field, default), name in zip(self.defaults.items(), self.names):
            df = _join_encoding(
                df, self.codes, field, F.coalesce(field, F.lit(default)), "code", name
            )
        return df.fillna(0, self.names)


def with_one_hot_columns(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``hot_columns``, the names of a row's active one-hot columns, and ``column_count``."""
    encoder = LabelEncoder.fit(train_df, ONE_HOT_DEFAULTS)
    df = encoder.transform(df)
    column_count = encoder.codes.rows.where("code > 0").count()
    active_names = [
        F.when(
            F.col(code_col) > 0,
            F.concat(F.lit(f"{field}_"), _category_or_default(field)),
        )
        for field, code_col in zip(ONE_HOT_DEFAULTS, encoder.names)
    ]
    return df.withColumns(
        {
            "hot_columns": F.array_compact(F.array(*active_names)),
            "column_count": F.lit(column_count),
        }
    )
