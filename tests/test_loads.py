"""Test each merge policy's returned rows, written table and rerun behavior."""

from collections import Counter
from pathlib import Path

import pytest

from forecourt.plans import images, legacy, loads, quality
from forecourt.sources.csv_files import write_csv
from forecourt.sources.schemas import CARS, LISTING_COLUMNS
from forecourt.sources.warehouse import Warehouse
from tests.brute_force import loads as brute_force
from tests.brute_force.cleaning import clean_for_import, rejection, clean_for_upsert
from tests.support.builders import listing
from tests.support.tables import (
    Tables,
    assert_same_rows,
    to_dicts,
    write_crawler_csv,
    local_path,
)


@pytest.fixture(scope="module")
def csv_of(spark, tables, tmp_path_factory):
    paths = {
        name: str(tmp_path_factory.mktemp("csv") / name)
        for name in ("raw_listings", "legacy_listings")
    }
    for name, path in paths.items():
        write_csv(Warehouse(spark, tables.dir).read(name).repartition(2), path)
    return paths


def read_stored_cars(spark, output_dir):
    cars = to_dicts(Warehouse(spark, output_dir).read("cars"))
    assert len({car["id"] for car in cars} - {None}) == len(cars)
    return cars


def drop_ids(cars):
    return [
        {name: value for name, value in car.items() if name != "id"} for car in cars
    ]


def test_import_inserts_first_valid_row_per_new_listing(
    spark, tables, csv_of, output_dir, reports
):
    expected = brute_force.insert_cars(tables.raw_listings, tables.cars)
    assert_same_rows(
        loads.import_listings_csv(
            spark, tables.dir, csv_of["raw_listings"], output_dir
        ),
        expected,
    )
    counters = reports[-1].counters
    assert counters["skipped"] == sum(
        1 for row in tables.raw_listings if rejection(row)
    )
    assert counters["inserted"] == len(expected)
    assert sum(counters.values()) == len(tables.raw_listings)

    assert loads.import_listings_csv(
        spark, tables.dir, csv_of["raw_listings"], output_dir
    ).isEmpty()
    assert_same_rows(
        drop_ids(read_stored_cars(spark, output_dir)), tables.cars + expected
    )


def test_import_raises_on_missing_file(spark, tables, tmp_path):
    with pytest.raises(FileNotFoundError):
        loads.import_listings_csv(spark, tables.dir, str(tmp_path / "absent.csv"))


def test_import_without_valid_rows_writes_nothing(
    spark, tables, tmp_path, output_dir, reports
):
    (tmp_path / "export.csv").write_text("url,brand\nhttps://cars.example/ad/1,Kia\n")
    assert loads.import_listings_csv(
        spark, tables.dir, str(tmp_path / "export.csv"), output_dir
    ).isEmpty()
    assert reports[-1].counters["skipped"] == 1
    assert not Path(output_dir).exists()


def test_folder_import_loads_files_with_different_headers_as_one_batch(
    spark, tables, tmp_path, output_dir, reports
):
    rows = brute_force.sort_rows(tables.raw_listings)
    folder = tmp_path / "crawls"
    for name, file_rows in {
        "c.csv": rows[150:],
        "a.csv": rows[:2],
        "b.csv": rows[2:150],
    }.items():
        write_crawler_csv(folder / name, file_rows)
    outcomes = list(brute_force.get_import_outcomes(rows, tables.cars))
    result_df = loads.import_crawler_folder(spark, tables.dir, str(folder), output_dir)
    expected = [
        row | {"source_row": row_number}
        for row_number, row in enumerate(outcomes, start=1)
    ]
    assert_same_rows(result_df.select(*expected[0]), expected)
    assert reports[-1].counters == Counter(row["outcome"] for row in outcomes)

    loads.import_crawler_folder(spark, tables.dir, str(folder), output_dir)
    assert (reports[-1].counters["inserted"], reports[-1].counters["repeated"]) == (
        0,
        0,
    )
    inserted = brute_force.insert_cars(rows, tables.cars)
    assert_same_rows(
        drop_ids(read_stored_cars(spark, output_dir)), tables.cars + inserted
    )


def test_folder_import_without_valid_records_writes_nothing(
    spark, tables, tmp_path, output_dir
):
    with pytest.raises(FileNotFoundError):
        loads.import_crawler_folder(
            spark, tables.dir, str(tmp_path / "crawls"), output_dir
        )
    write_crawler_csv(tmp_path / "crawls" / "a.csv", [{"brand": "Kia"}])
    result_df = loads.import_crawler_folder(
        spark, tables.dir, str(tmp_path / "crawls"), output_dir
    )
    assert result_df.select("record_no", "outcome").collect() == [(1, "skipped")]
    assert not Path(output_dir).exists()


def test_price_history(spark, tables, tmp_path, output_dir):
    # Cover a reverted price, the same instant in two time zones, and an unparseable timestamp.
    observations = [
        ("03", 9),
        ("01", 9),
        ("02", 8),
        ("04T12:00Z", 7),
        ("04T14:00+02:00", 9),
        ("?", 1),
    ]
    rows = tables.raw_listings + [
        listing(
            10**6 + n,
            "returning",
            last_updated=f" 2025-05-{time}",
            price=f"{price}0.000 kr.",
        )
        for n, (time, price) in enumerate(observations)
    ]
    expected = brute_force.build_price_periods(
        Tables.write(tmp_path, raw_listings=rows).raw_listings
    )
    assert_same_rows(
        loads.listing_price_history(spark, str(tmp_path), None, output_dir), expected
    )
    assert Warehouse(spark, output_dir).read("price_history").count() == len(expected)
    listing_periods = [
        period for period in expected if period["external_id"] == "returning"
    ]
    assert [(p["captures"], p["price_change"]) for p in listing_periods] == [
        (1, None),
        (1, -1e4),
        (2, 1e4),
    ]


def test_dry_run_counts(spark, tables):
    existing_keys = {car["external_id"] for car in tables.cars}
    valid_keys = [
        clean_for_import(row)["external_id"]
        for row in tables.raw_listings
        if not rejection(row)
    ]
    new_keys = [key for key in valid_keys if key not in existing_keys]
    num_rows = len(tables.raw_listings)
    num_cars = len(tables.cars)
    num_inserted = len(set(new_keys))
    expected = (
        num_rows,
        num_rows - len(valid_keys),
        len(valid_keys) - len(new_keys),
        len(new_keys) - num_inserted,
        num_inserted,
        num_cars,
        num_cars + num_inserted,
    )
    assert tuple(loads.import_dry_run_counts(spark, tables.dir).first()) == expected


def test_quarantine_preserves_all_columns_of_rejected_rows(spark, tables, output_dir):
    expected = [
        row | {"reason": rejection(row)}
        for row in tables.raw_listings
        if rejection(row)
    ]
    assert_same_rows(
        loads.quarantine_invalid_listings(spark, tables.dir, output_dir=output_dir),
        expected,
    )
    written_df = spark.read.parquet(
        Warehouse(spark, output_dir).location("quarantined_listings")
    )
    assert written_df.columns == ["row_no", *LISTING_COLUMNS, "reason"]
    assert_same_rows(written_df, expected)


def test_upsert_is_idempotent(spark, tables, csv_of, output_dir, reports):
    expected = brute_force.upsert_cars(tables.raw_listings, tables.cars)
    assert_same_rows(
        loads.upsert_listings(spark, tables.dir, csv_of["raw_listings"], output_dir),
        expected,
    )
    load_counters, verification_counters = (report.counters for report in reports)
    assert load_counters["missing_price"] == sum(
        clean_for_upsert(row)["price"] is None for row in tables.raw_listings
    )
    assert load_counters["net_change"] == len(expected) - len(tables.cars)
    assert verification_counters["total_cars"] == len(expected)

    first_run_rows = read_stored_cars(spark, output_dir)
    assert_same_rows(drop_ids(first_run_rows), expected)
    loads.upsert_listings(spark, tables.dir, output_dir=output_dir)
    assert_same_rows(read_stored_cars(spark, output_dir), first_run_rows)


def test_backfill_overwrites_22_columns(spark, tables, csv_of, output_dir, reports):
    expected = brute_force.backfill_cars(tables.raw_listings, tables.cars)
    assert_same_rows(
        loads.backfill_car_fields(
            spark, tables.dir, csv_of["raw_listings"], output_dir
        ),
        expected,
    )
    assert_same_rows(read_stored_cars(spark, output_dir), expected)
    existing_keys = {car["external_id"] for car in tables.cars} - {None, ""}
    assert reports[-1].counters["not_found"] == sum(
        row["external_id"] not in existing_keys for row in tables.raw_listings
    )


def test_fill_missing_fields_preserves_existing_values(spark, tables):
    expected = brute_force.backfill_cars(
        tables.raw_listings, tables.cars, only_gaps=True
    )
    assert_same_rows(loads.fill_missing_car_fields(spark, tables.dir), expected)


def test_bulk_load_appends_entire_batch(spark, tables, csv_of, output_dir, reports):
    batch = [
        car | {"row_no": row_no}
        for row_no, car in brute_force.build_legacy_batch(
            tables.legacy_listings
        ).values()
    ]
    assert_same_rows(
        legacy.legacy_bulk_load(
            spark, tables.dir, csv_of["legacy_listings"], output_dir
        ),
        batch,
    )
    appended = [
        dict.fromkeys(CARS.names) | car | brute_force.AUDIT_TIMESTAMPS for car in batch
    ]
    assert_same_rows(
        drop_ids(read_stored_cars(spark, output_dir)), tables.cars + appended
    )
    counters = reports[-1].counters
    assert counters["issues"]["doors_range"] == counters["repairs"]["doors"] > 0


def test_schema_drift_is_reported_and_fails_bulk_load(
    spark, tables, csv_of, tmp_path, output_dir
):
    baseline_report = to_dicts(legacy.check_cars_schema(spark, tables.dir))
    assert [column["status"] for column in baseline_report].count("ok") == 54
    assert all(column["loadable"] for column in baseline_report)

    cars_df = Warehouse(spark, tables.dir).read("cars")
    drifted_dir = str(tmp_path / "site")
    drifted_df = cars_df.withColumn("mileage", cars_df.mileage.cast("string")).drop(
        "euro_norm"
    )
    drifted_df.withColumnRenamed("dealer_name", "dealer").write.parquet(
        f"{drifted_dir}/cars.parquet"
    )
    drift_report = {
        row.column_name: row[2:]
        for row in legacy.check_cars_schema(spark, drifted_dir).collect()
    }
    assert drift_report["mileage"] == (15, "string", "int", "wrong_type", False)
    assert drift_report["euro_norm"] == (None, None, "string", "missing", False)
    assert drift_report["dealer"] == (57, "string", None, "extra", False)
    with pytest.raises(ValueError, match="mileage.*euro_norm.*dealer_name"):
        legacy.legacy_bulk_load(
            spark, drifted_dir, csv_of["legacy_listings"], output_dir
        )
    assert not Path(output_dir).exists()


def test_update_by_url(spark, tables, output_dir):
    expected = brute_force.update_cars_by_url(tables.legacy_listings, tables.cars)
    assert_same_rows(
        legacy.legacy_update_by_url(spark, tables.dir, output_dir=output_dir), expected
    )
    assert_same_rows(read_stored_cars(spark, output_dir), expected)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_update_changed_only_skips_write_on_rerun(
    spark, tables, output_dir, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcast")
    expected = brute_force.update_cars_by_url(tables.legacy_listings, tables.cars)
    result_df = legacy.legacy_update_changed_only(
        spark, tables.dir, output_dir=output_dir
    )
    assert_same_rows(result_df, [car for car in expected if car["matched"]])
    assert_same_rows(read_stored_cars(spark, output_dir), expected)

    assert (
        legacy.legacy_update_changed_only(spark, tables.dir, output_dir=output_dir)
        .where("changed")
        .isEmpty()
    )
    assert len(Warehouse(spark, tables.dir, output_dir).history()) == 1


def test_csv_export_round_trip_is_lossless(spark, tables, output_dir):
    expected = [
        {
            "source": source,
            "row_no": row["row_no"],
            "filled_fields": sum(map(bool, fields.values())),
            **fields,
        }
        for source in ("raw", "legacy")
        for row in getattr(tables, f"{source}_listings")
        for fields in [{name: row.get(name) or None for name in LISTING_COLUMNS}]
    ]
    assert_same_rows(loads.export_listings_csv(spark, tables.dir, output_dir), expected)
    first_file = min(
        local_path(Warehouse(spark, output_dir).location("listings_csv")).glob("*.csv")
    )
    assert first_file.read_text(encoding="utf-8").split("\n")[0].split(",") == [
        "source",
        "row_no",
        *LISTING_COLUMNS,
    ]


@pytest.mark.parametrize(
    "repair", [images.repair_image_flags, quality.repair_out_of_range]
)
def test_repairs_preserve_other_columns_and_are_idempotent(
    spark, tables, output_dir, repair
):
    repaired_by_id = {
        row["id"]: row for row in to_dicts(repair(spark, tables.dir, output_dir))
    }
    expected = [car | repaired_by_id[car["id"]] for car in tables.cars]
    repair(spark, output_dir, output_dir)
    assert_same_rows(read_stored_cars(spark, output_dir), expected)
