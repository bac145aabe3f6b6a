"""Test the bucketed cars catalog table and the Bloom filter used to merge large batches."""

import re
import uuid

import pytest

from forecourt.operators import bloom, merge
from forecourt.operators.bloom import BloomFilter
from forecourt.operators.joins import LookupTable
from forecourt.plans import named_cars
from forecourt.sources.named_tables import NamedTable
from forecourt.sources.schemas import CARS
from forecourt.sources.warehouse import ConcurrentChangeError, Warehouse
from tests.brute_force.loads import sync_cars
from tests.support.tables import (
    assert_same_rows,
    to_dicts,
    get_physical_plan,
    session_settings,
    shuffled_rows,
)


@pytest.fixture
def name():
    return f"cars_{uuid.uuid4().hex}"


def get_scan_ancestors(plan, table_name):
    """Return the plan lines of the operators above a table's scan node, root first."""
    lines = plan[: plan.index(table_name)].splitlines()
    depths = [re.match(r"[ :+-]*", line).end() for line in lines]
    return [
        line
        for n, line in enumerate(lines)
        if depths[n] < min(depths[n + 1 :], default=0)
    ]


def test_sync_applies_four_jobs_in_order_and_is_idempotent(
    spark, tables, name, reports
):
    named_cars.publish_cars_table(spark, tables.dir, name, buckets=2)
    expected = list(sync_cars(tables))
    result_df = named_cars.sync_named_cars_table(spark, tables.dir, name)
    stored_id_expr = "if(action = 'inserted', NULL, id) AS stored_id"
    assert_same_rows(result_df.selectExpr("*", stored_id_expr).drop("id"), expected)
    sync_counters, verification_counters = (report.counters for report in reports)
    assert (sync_counters["rows_before"], sync_counters["rows_after"]) == (
        len(tables.cars),
        len(expected),
    )
    assert (
        verification_counters["total_cars"]
        == len(tables.cars) + sync_counters["net_change"]
    )

    first_run_rows = to_dicts(spark.sql(f"SELECT * FROM {name}"))
    named_cars.sync_named_cars_table(spark, tables.dir, name)
    assert spark.table(name).schema == CARS
    assert_same_rows(spark.sql(f"SELECT * FROM {name}"), first_run_rows)


def test_large_sync_does_not_shuffle_bucketed_table(
    spark, tables, name, no_broadcast, monkeypatch
):
    original_replace, plans = NamedTable.replace, []
    monkeypatch.setattr(
        NamedTable,
        "replace",
        lambda table, df: plans.append(get_physical_plan(df))
        or original_replace(table, df),
    )
    named_cars.publish_cars_table(spark, tables.dir, name, buckets=2)
    result_df = named_cars.sync_named_cars_table(spark, tables.dir, name)
    assert_same_rows(result_df.drop("id"), sync_cars(tables))
    scan_ancestors = "\n".join(get_scan_ancestors(plans[0], name))
    assert (
        scan_ancestors.count("SortMergeJoin") == 4 and "Exchange" not in scan_ancestors
    )
    assert [
        column.name for column in spark.catalog.listColumns(name) if column.isBucket
    ] == ["id"]


def test_sync_fails_on_missing_table_or_schema_drift(spark, tables, name):
    with pytest.raises(LookupError):
        named_cars.sync_named_cars_table(spark, tables.dir, name)
    Warehouse(spark, tables.dir).read("cars").drop("euro_norm").write.saveAsTable(name)
    original_files = spark.table(name).inputFiles()
    with pytest.raises(ValueError, match="euro_norm"):
        named_cars.sync_named_cars_table(spark, tables.dir, name)
    assert spark.table(name).inputFiles() == original_files


def test_failed_or_conflicting_write_leaves_table_unchanged(spark, name):
    spark.range(3).write.saveAsTable(name)
    table = NamedTable(spark, name)
    stale_table = NamedTable(spark, name)
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().selectExpr("if(id = 2, raise_error('stopped'), id) AS id")
        )
    table.replace(table.read().where("id > 0"))
    with pytest.raises(ConcurrentChangeError):
        stale_table.replace(spark.range(9))
    assert sorted(spark.table(name).collect()) == [(1,), (2,)]
    assert not spark.catalog.listTables(pattern="draft_*")


def test_bloom_filter_has_no_false_negatives_and_respects_size_limit(spark):
    keys_df = spark.range(0, 100_000, 10)
    probe_df = spark.range(100_000).selectExpr("int(id) AS id")
    bloom_filter = BloomFilter.of(keys_df, ["id"], 10_000)
    candidate_ids = {row.id for row in bloom_filter.candidates(probe_df).collect()}
    assert (
        set(range(0, 100_000, 10)) <= candidate_ids
        and len(candidate_ids) < 10_000 + 900
    )
    assert bloom_filter.strangers(probe_df).count() == 100_000 - len(candidate_ids)
    with session_settings(spark, {bloom.SIZE_LIMIT_SETTING: 5120}):
        assert (
            BloomFilter.of(keys_df, ["id"], 10_000).pages.count() * 8 * bloom.PAGE_WORDS
            == 5120
        )
        assert BloomFilter.of(keys_df, ["id"], 1_000_000) is None


def test_upsert_without_broadcast_shuffles_only_candidate_rows(spark, no_broadcast):
    target_df = spark.range(50_000).selectExpr("nullif(id, 7) AS key", "0 AS value")
    batch = LookupTable.of(
        spark.range(49_500, 50_500).selectExpr("id AS key", "1 AS value")
    )
    with shuffled_rows(spark) as shuffled_rows_per_stage:
        merged_df = merge.upsert_rows(target_df, batch, "key", ["value"])
        counts = merged_df.groupBy("action", "value").count().collect()
    assert sorted(counts) == [
        ("inserted", 1, 500),
        ("kept", 0, 49_500),
        ("updated", 1, 500),
    ]
    assert max(shuffled_rows_per_stage) < 1500
