"""Tests for the full crawl: results, output files and resuming from checkpoints."""

import csv
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from forecourt.plans import crawl
from forecourt.settings import JOB_TIME
from forecourt.sources import crawl_state
from forecourt.sources.warehouse import Warehouse
from tests.brute_force import crawl as brute_force
from tests.support.builders import ad_url, detail_html, detail_page
from tests.support.tables import Tables, assert_same_rows, local_path


def read_csv_rows(directory):
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_json_lines(directory):
    return [
        json.loads(line)
        for path in directory.glob("*.json")
        for line in path.read_text().splitlines()
    ]


def test_plan_status(spark, tables):
    expected = brute_force.plan_status(tables)
    assert len(expected) == 1500
    assert_same_rows(crawl.crawl_plan_status(spark, tables.dir), expected)


def test_fetch_worklist(spark, tables):
    assert_same_rows(
        crawl.crawl_fetch_worklist(spark, tables.dir),
        brute_force.fetch_worklist(tables),
    )


def test_progress(spark, tables):
    assert_same_rows(
        crawl.crawl_progress(spark, tables.dir), brute_force.crawl_progress(tables)
    )


def test_link_phase_appends_new_links_idempotently(spark, tables, output_dir):
    expected = brute_force.collected_links(tables)
    assert_same_rows(crawl.crawl_collect_links(spark, tables.dir, output_dir), expected)
    assert crawl.crawl_collect_links(spark, tables.dir, output_dir).isEmpty()

    warehouse = Warehouse(spark, output_dir)
    links_by_run = defaultdict(list)
    for link in (
        sorted(tables.listing_links, key=lambda link: link["row_no"]) + expected
    ):
        links_by_run[link["run_id"]].append(
            {name: link[name] or "" for name in ("uri", "image_url", "external_id")}
        )
    for run_id, links in links_by_run.items():
        written_rows = read_csv_rows(
            local_path(warehouse.location(crawl_state.LINK_LIST)) / f"run_id={run_id}"
        )
        assert written_rows == links
        assert list(written_rows[0]) == ["uri", "image_url", "external_id"]
    records = read_json_lines(
        local_path(warehouse.location(crawl_state.CHECKPOINTS["links"]))
    )
    seen_links = {
        (record["run_id"], uri) for record in records for uri in record["seen_uris"]
    }
    assert seen_links >= {(link["run_id"], link["uri"]) for link in expected}
    assert all(
        "completed_combos" in record and record["timestamp"] == JOB_TIME.isoformat()
        for record in records
    )


def test_detail_phase_resumes_from_standalone_crawler_files(spark, tmp_path):
    pages = [detail_page(number, number, detail_html(number)) for number in (1, 2)]
    input_tables = Tables.write(tmp_path / "site", detail_pages=pages)
    links_path = tmp_path / "links.csv"
    checkpoint_path = tmp_path / "saved.json"
    links_path.write_text(
        f"uri,image_url,external_id\r\n{ad_url(1)},,1\r\n{ad_url(2)},,2\r\n"
    )
    checkpoint_path.write_text(
        '{"processed_ids": ["1"], "timestamp": "2025-01-01T00:00:00"}'
    )
    result_df = crawl.crawl_extract_details(
        spark, input_tables.dir, None, str(links_path), str(checkpoint_path)
    )
    assert [(row.row_no, row.image_filename) for row in result_df.collect()] == [
        (2, "2.jpg")
    ]


def test_large_checkpoint_is_sharded(spark, tmp_path):
    ids_df = spark.range(300).select(F.lit(7).cast("long"), F.col("id").cast("string"))
    crawl_state.write_checkpoint(
        {"processed_ids": ids_df}, str(tmp_path / "saved"), JOB_TIME, items_per_shard=50
    )
    shards = [record["processed_ids"] for record in read_json_lines(tmp_path / "saved")]
    assert len(shards) == 6
    assert max(map(len, shards)) < 100
    assert sorted(int(item) for shard in shards for item in shard) == list(range(300))


def test_details_export_pivots_attributes_into_columns(spark, tmp_path):
    df = spark.range(600).selectExpr("string(id) AS url", "map('label.' || id, 'x')")
    crawl_state.write_details(
        df.toDF("url", "other_attributes"), str(tmp_path / "wide")
    )
    exported_rows = read_csv_rows(tmp_path / "wide")
    assert list(exported_rows[0]) == [
        "url",
        *sorted(f"label.{number}" for number in range(600)),
    ]
    for row in exported_rows:
        assert [name for name in row if row[name] == "x"] == [f"label.{row['url']}"]
