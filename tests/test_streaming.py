"""Streaming jobs match the batch results across a restart and a replayed micro-batch."""

import os
from functools import partial
from operator import itemgetter
from pathlib import Path

import numpy as np
import pytest

from forecourt.functions.urls import base_name
from forecourt.models import package
from forecourt.sources.csv_files import write_csv
from forecourt.sources.warehouse import CAR_UPDATES, Warehouse
from forecourt.streaming import listings
from tests.brute_force import loads
from tests.brute_force.cleaning import clean_for_import, rejection
from tests.support.builders import listing
from tests.support.tables import (
    assert_same_rows,
    to_dicts,
    write_crawler_csv,
    write_table,
)


@pytest.fixture
def run_with_restart(spark, tables, tmp_path, output_dir):
    """Run a job on half the rows, delete its last commit to force a replay, then add the rest and rerun."""

    def run(job, table, rows):
        landing_dir = tmp_path / "landing"
        midpoint = len(rows) // 2
        write_table(landing_dir / "first.parquet", table, rows[:midpoint])
        job(spark, tables.dir, str(landing_dir), output_dir)
        commits_dir = Path(output_dir, "_streams", job.__name__, "commits")
        last_commit = max(commit_file.name for commit_file in commits_dir.glob("[0-9]"))
        for commit_file in commits_dir.glob(f"*{last_commit}*"):
            os.remove(commit_file)
        write_table(landing_dir / "second.parquet", table, rows[midpoint:])
        return to_dicts(job(spark, tables.dir, str(landing_dir), output_dir))

    return run


def read_cars_without_ids(spark, output_dir):
    return Warehouse(spark, output_dir).read("cars").drop("id")


def test_import(spark, tables, output_dir, run_with_restart):
    expected = loads.insert_cars(tables.raw_listings, tables.cars)
    rows = loads.sort_rows(tables.raw_listings)
    assert_same_rows(
        run_with_restart(listings.stream_import_listings, "raw_listings", rows),
        expected,
    )
    assert_same_rows(read_cars_without_ids(spark, output_dir), tables.cars + expected)

    batches = Warehouse(spark, tables.dir, output_dir).history()
    assert [batch["batch_id"] for batch in batches] == [0, 1]
    assert sum(
        batch[name]
        for batch in batches
        for name in ("inserted", "duplicates", "skipped")
    ) == len(rows)


def test_import_from_landed_csv(spark, tables, tmp_path):
    write_csv(
        Warehouse(spark, tables.dir).read("raw_listings"), str(tmp_path / "landing")
    )
    result = listings.stream_import_listings(
        spark, tables.dir, str(tmp_path / "landing"), file_format="csv"
    )
    assert_same_rows(result, loads.insert_cars(tables.raw_listings, tables.cars))


def test_crawler_csv_stream_matches_batch_import(spark, tables, tmp_path, output_dir):
    rows = loads.sort_rows(tables.raw_listings)
    landing_dir = tmp_path / "spaced landing"
    files = {
        "a.csv": rows[:2],
        "b.csv": rows[2:150],
        "c.csv": rows[150:-3],
        "d.csv": rows[-3:],
    }
    for name in ("b.csv", "a.csv"):
        write_crawler_csv(landing_dir / name, files[name])
    listings.stream_crawler_csv(
        spark, tables.dir, str(landing_dir), output_dir, files_per_batch=1
    )
    for commit_file in Path(
        output_dir, "_streams", "stream_crawler_csv", "commits"
    ).iterdir():
        os.remove(commit_file)
    for name in ("d.csv", "c.csv"):
        write_crawler_csv(landing_dir / name, files[name])
    (landing_dir / "empty.csv").touch()
    result = listings.stream_crawler_csv(
        spark, tables.dir, str(landing_dir), output_dir
    )

    file_by_row_no = {
        row["row_no"]: name for name, file_rows in files.items() for row in file_rows
    }
    expected = [
        car | {"source_file": file_by_row_no[car["row_no"]]}
        for car in loads.insert_cars(rows, tables.cars)
    ]
    result = result.withColumn("source_file", base_name("source_file"))
    assert_same_rows(result.drop("id"), expected)
    assert_same_rows(read_cars_without_ids(spark, output_dir), tables.cars + expected)
    get_counters = itemgetter("inserted", "duplicates", "skipped")
    batches = Warehouse(spark, tables.dir, output_dir).history()
    assert [sum(get_counters(batch)) for batch in batches] == [2, 148, len(rows) - 150]


def test_upsert_writes_only_deltas_until_compaction(
    spark, tables, tmp_path, output_dir
):
    existing_id = next(car["external_id"] for car in tables.cars if car["external_id"])
    captures, landing_dir = [], tmp_path / "landing"
    for batch_id in range(3):
        price = f"{batch_id + 1}0.000 kr."
        batch = [
            listing(2 * batch_id + i, key, price=price)
            for i, key in enumerate((existing_id, "new"))
        ]
        captures += batch
        write_crawler_csv(landing_dir / f"{batch_id}.csv", batch)
        listings.stream_upsert_listings(
            spark, tables.dir, str(landing_dir), output_dir, "csv", compact_every=2
        )
        expected = loads.upsert_cars(captures, tables.cars)
        assert_same_rows(read_cars_without_ids(spark, output_dir), expected)
        warehouse = Warehouse(spark, output_dir)
        delta_dirs = warehouse.folders("cars")[1:] + warehouse.folders(CAR_UPDATES)
        if batch_id < 2:
            assert spark.read.parquet(*delta_dirs).count() == len(captures)
        else:
            assert not delta_dirs


def test_upsert_ignores_late_arriving_older_captures(
    spark, tables, output_dir, run_with_restart
):
    existing_ids = {car["external_id"] for car in tables.cars}
    expected = [
        car | {"was_stored": key in existing_ids}
        for key, car in loads.get_latest_captures(tables.raw_listings).items()
    ]
    newest_first = loads.sort_rows(tables.raw_listings)[::-1]
    result = run_with_restart(
        listings.stream_upsert_listings,
        "raw_listings",
        newest_first[::2] + newest_first[1::2],
    )
    assert_same_rows(result, expected)
    assert_same_rows(
        read_cars_without_ids(spark, output_dir),
        loads.upsert_cars(tables.raw_listings, tables.cars),
    )


def test_scoring_uses_saved_model(spark, tables, output_dir, run_with_restart):
    result = run_with_restart(
        listings.stream_score_listings, "raw_listings", tables.raw_listings
    )
    model = package.load(
        spark, Warehouse(spark, output_dir).location("models/LeastSquares")
    )
    scaler, expected = model.pipeline.scaler, []
    for row in tables.raw_listings:
        if not rejection(row):
            car = clean_for_import(row)
            imputed = [
                fill_value if car[name] is None else car[name]
                for name, fill_value in zip(model.pipeline.names, scaler.fills)
            ]
            price = (
                (np.array(imputed) - scaler.centers)
                / scaler.spreads
                @ model.regressor.coefficients
            )
            expected.append(
                car
                | {
                    "row_no": row["row_no"],
                    "predicted_price": price + model.regressor.intercept,
                }
            )
    assert_same_rows(result, expected)
