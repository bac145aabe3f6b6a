"""Test the core distributed operators for exact results and data skew handling."""

import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forecourt.features.scaling import Scaler
from forecourt.operators import merge, quantiles, ranking
from forecourt.operators.joins import LookupTable, salted_join
from forecourt.sources.schemas import CARS
from forecourt.sources.scratch import create_local_df
from tests.support.tables import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a six-partition DataFrame where a hot key and null each cover a third of the rows."""
    return spark.range(0, 3000, 1, 6).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def test_percentiles_are_exact_after_any_number_of_splits(spark):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.standard_cauchy(900),
        "one cell": 1e9 + rng.random(900),
        "ties": rng.integers(-2, 3, 900) / 1000,
        "tiny": rng.normal(size=90) * 1e-300,
        "single": np.array([-4.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    probabilities = [0.0, 0.025, 0.5, 0.9, 1.0]
    result_df = quantiles.get_values_at_positions(
        create_local_df(spark, [*rows, ("no values", None)], "name string, x double"),
        ["name"],
        "x",
        lambda non_null_count, _: [(non_null_count - 1) * p for p in probabilities],
        split_cells=16,
    )
    assert {
        row.name: (row.total - row.present, row["values"])
        for row in result_df.collect()
    } == {
        name: (1, pytest.approx(np.quantile(values, probabilities), rel=1e-14, abs=0))
        for name, values in groups.items()
    }


def test_robust_scaler_matches_fit_on_median_imputed_data(spark, no_broadcast):
    rng = np.random.default_rng(2)
    values = np.where(
        rng.random((23, 40)) < np.linspace(0, 0.9, 40),
        np.nan,
        500 + rng.normal(size=(23, 40)),
    )
    values[0] = 500
    rows = [
        ([None if np.isnan(value) else value for value in row] + [None],)
        for row in values.tolist()
    ]
    scaler = Scaler.robust(create_local_df(spark, rows, "features array<double>"), 41)
    q1, median, q3 = np.quantile(
        np.where(np.isnan(values), np.nanmedian(values, 0), values),
        [0.25, 0.5, 0.75],
        0,
    )
    assert scaler.centers == pytest.approx([*median, 0])
    assert scaler.spreads == pytest.approx([*np.where(q3 > q1, q3 - q1, 1), 1])


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salting_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, no_broadcast
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = salted_join(
            skewed, spark.range(3000).toDF("key"), ["key"]
        ).withColumn("task", F.spark_partition_id())
        partitions_per_key = dict(
            joined_df.groupBy("key").agg(F.count_distinct("task")).collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert partitions_per_key[0] > 1
    assert partitions_per_key[None] > 1


def test_unique_keys_are_not_salted(spark):
    keys_df = spark.range(100_000).toDF("key")
    assert "_salt" not in get_physical_plan(salted_join(keys_df, keys_df, ["key"]))


def test_running_totals_carry_over_between_spans(spark):
    df = spark.range(100).selectExpr(
        "id % 2 AS key", "id AS number", "id * id AS amount"
    )
    totals_df = ranking.with_running_totals(
        df, ["key"], "number", {"total": "amount"}, span=7
    )
    expected_total = F.sum("amount").over(Window.partitionBy("key").orderBy("number"))
    assert_same_rows(totals_df, df.withColumn("total", expected_total))


def test_lookup_table_is_broadcast_only_when_small(spark, skewed):
    wide_lookup = LookupTable.of(
        spark.range(40).selectExpr("id AS key", "repeat('x', 1000000) AS text")
    )
    narrow_lookup = LookupTable.of(spark.range(40).toDF("key"))
    assert narrow_lookup.is_small
    assert not wide_lookup.is_small
    assert "_salt" in get_physical_plan(wide_lookup.join_to(skewed, ["key"]))
    assert "Exchange hashpartitioning" not in get_physical_plan(
        narrow_lookup.join_to(skewed, ["key"])
    )


def test_rows_per_key_are_reduced_before_shuffle(skewed):
    first_per_key_plan = get_physical_plan(
        ranking.first_per_key(skewed, ["key"], ["id"])
    )
    top_n_plan = get_physical_plan(
        ranking.top_n_per_key(skewed, ["key"], ["id"], 3, "rank")
    )
    assert re.search(r"(?s)Exchange.*partial_min_by", first_per_key_plan)
    assert re.search(r"(?s)Exchange.*WindowGroupLimit[^\n]*Partial", top_n_plan)


@pytest.mark.parametrize("keys", [[], ["group"]])
def test_range_partitioned_row_number_matches_window_function(spark, keys):
    df = spark.range(2000).selectExpr(
        "id", "if(id % 10 = 0, id % 3, 1) AS group", "hash(id) AS score"
    )
    order_by = [F.desc("score"), "id"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = ranking.with_row_number(df, keys, order_by, "number")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(
        numbered_df,
        df.withColumn(
            "number", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        ),
    )


def test_global_row_number_does_not_reshuffle_sorted_rows(skewed, no_broadcast):
    plan = get_physical_plan(ranking.with_row_number(skewed, [], ["key"], "number"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_wide_batch_with_few_keys_shuffles_only_matched_rows(spark, skewed):
    updates_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    target_df = skewed.withColumn("value", F.lit(7).cast("long"))
    updated_df = merge.update_rows(
        target_df, LookupTable(updates_df, byte_bound=10**12), "key", ["value"]
    )
    assert re.search(r"BroadcastHashJoin .*LeftAnti", get_physical_plan(updated_df))
    assert_same_rows(
        updated_df,
        merge.update_rows(target_df, LookupTable.of(updates_df), "key", ["value"]),
    )


def test_batch_with_schema_mismatch_is_rejected(spark):
    with pytest.raises(
        ValueError, match="price is string in the batch and double.*doors is absent"
    ):
        merge.check_columns(
            spark.sql("SELECT '1' AS price, 'a' AS url"),
            CARS,
            ["url", "price", "doors"],
        )
