"""Data profiling for any table: missing values, duplicate keys, category counts and distributions.

Each profile reads all of its columns in one scan rather than running a job per column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from forecourt.functions.text import named, null_if, quoted
from forecourt.operators.joins import LookupTable
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.ranking import with_row_number
from forecourt.sources.scratch import create_local_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# A standard error of 1% for distinct counts, and a rank error of 1 in 10,000 for percentiles.
DISTINCT_COUNT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000


def profile_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the string columns with null, empty or 'nan' values, ranked by missing count."""
    count_exprs = [
        f"count_if({column} IS NULL OR (octet_length({column}) <= 3 AND lower({column}) IN ('', 'nan')))"
        f" AS {column}"
        for column in map(quoted, columns)
    ]
    totals = df.selectExpr("count(*) AS _rows", *count_exprs)
    missing_counts = totals.unpivot("_rows", None, "column_name", "missing_count")
    rank_window = Window.orderBy(F.desc("missing_count"), "column_name")
    return missing_counts.where("missing_count > 0").select(
        "column_name",
        "missing_count",
        F.expr("bround(100 * missing_count / _rows, 2) AS missing_percent"),
        F.row_number().over(rank_window).alias("missing_rank"),
    )


def profile_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Summarize missing and duplicate keys in one row; all missing keys count as a single key."""
    key_counts = df.groupBy(null_if(key, "").alias("key")).agg(
        F.count("*").alias("size")
    )
    return key_counts.selectExpr(
        "coalesce(sum(size), 0) AS total_rows",
        "coalesce(sum(size) FILTER (WHERE key IS NULL), 0) AS missing_keys",
        "count(key) AS distinct_keys",
        "coalesce(sum(size - 1), 0) AS duplicate_rows",
        "coalesce(max(size) FILTER (WHERE key IS NOT NULL), 0) AS largest_group",
    )


def rank_categories(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count and rank the ``category`` values within each key, at any cardinality."""
    counts = df.groupBy(*keys, "category").agg(F.count("*").alias("row_count"))
    ranked_df = with_row_number(
        counts, keys, [F.desc("row_count"), "category"], "frequency_rank"
    )
    distinct_counts = LookupTable.of(
        ranked_df.groupBy(*keys).agg(F.count("*").alias("distinct_count"))
    )
    joined_df = distinct_counts.join_to(ranked_df, keys)
    return joined_df.withColumn("frequency_rank", F.col("frequency_rank").cast("int"))


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and approximate distinct count of non-empty values per string column."""
    unpivoted_df = df.select(F.posexplode(F.array(*columns)).alias("position", "value"))
    estimates = (
        unpivoted_df.where(F.col("value") != "")
        .groupBy("position")
        .agg(
            F.count("*").alias("present_rows"),
            F.approx_count_distinct("value", DISTINCT_COUNT_RSD).alias(
                "distinct_estimate"
            ),
        )
    )
    return _resolve_column_names(estimates, columns, "column_name").fillna(0)


def unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into rows of column ``position`` and double ``value``.

    NaN is converted to null.
    """
    value_exprs = ", ".join(f"nanvl(double({quoted(name)}), NULL)" for name in columns)
    return df.selectExpr(f"posexplode(array({value_exprs})) AS (position, value)")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per numeric column."""
    unpivoted_df = unpivot_numeric_columns(df, columns).dropna()
    moments = _aggregate_column_stats(
        unpivoted_df, {"mean": F.avg("value"), "std": F.stddev_samp("value")}
    )
    summary = moments.join(
        exact_quantiles(unpivoted_df, ["position"], "value", QUARTILES), "position"
    )
    output_columns = [
        "feature",
        "value_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    ]
    return (
        _resolve_column_names(summary, columns, "feature")
        .fillna({"value_count": 0})
        .select(*output_columns)
    )


def approx_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like ``describe``, in a single pass: quartiles are observed values of approximate rank."""
    approx_quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), PERCENTILE_ACCURACY
    )
    quartiles = {name: approx_quartiles[i] for i, name in enumerate(QUARTILES)}
    summary = _aggregate_column_stats(
        unpivot_numeric_columns(df, columns).dropna(), quartiles
    )
    output_columns = ["feature", "value_count", "min_value", *QUARTILES, "max_value"]
    return (
        _resolve_column_names(summary, columns, "feature")
        .fillna({"value_count": 0})
        .select(*output_columns)
    )


def compute_feature_drift(df: DataFrame, baseline: Sequence[Row]) -> DataFrame:
    """Measure each feature's drift from the baseline statistics produced by ``describe``.

    Counts values outside the baseline range and reports the mean shift in baseline standard
    deviations.
    """

    def baseline_stat(statistic: str) -> Column:
        return F.lit([row[statistic] for row in baseline]).cast("array<double>")[
            F.col("position")
        ]

    value = F.col("value")
    features = [row.feature for row in baseline]
    counts = {
        "value_count": F.count(value),
        "null_count": F.count_if(value.isNull()),
        "below_min": F.count_if(value < baseline_stat("min_value")),
        "above_max": F.count_if(value > baseline_stat("max_value")),
    }
    summary = (
        unpivot_numeric_columns(df, features)
        .groupBy("position")
        .agg(*named(counts), F.avg(value).alias("new_mean"))
        .withColumn(
            "mean_shift",
            F.try_divide(
                F.col("new_mean") - baseline_stat("mean"), baseline_stat("std")
            ),
        )
    )
    return _resolve_column_names(summary, features, "feature").fillna(0, list(counts))


def out_of_range_features(baseline: Sequence[Row]) -> Column:
    """Return an array column naming each row's features that fall outside the baseline range."""

    def is_out_of_range(row: Row) -> Column:
        return (F.col(row.feature) < row.min_value) | (
            F.col(row.feature) > row.max_value
        )

    return F.array_compact(
        F.array(*[F.when(is_out_of_range(row), row.feature) for row in baseline])
    )


def _aggregate_column_stats(
    unpivoted_df: DataFrame, extra_aggs: Mapping[str, Column]
) -> DataFrame:
    base_aggs = {
        "value_count": F.count("*"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
    }
    return unpivoted_df.groupBy("position").agg(*named({**base_aggs, **extra_aggs}))


def _resolve_column_names(
    summary: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Replace positions with column names; a column with no values gets a row of nulls."""
    names_df = create_local_df(
        summary.sparkSession, enumerate(columns), f"position int, {output_col} string"
    )
    return names_df.join(summary, "position", "left").drop("position")
