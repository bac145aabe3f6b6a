"""Check report and feature jobs against hand-computed results on a small synthetic dataset."""

from datetime import datetime
from math import exp, log, nan, sqrt

import pytest

from forecourt.plans import evaluation, features, quality, refresh
from forecourt.sources.schemas import INPUT_TABLES
from tests.support.tables import Tables, assert_same_rows

# The id-based split puts a, b and c in the training set and g in the test set. The rest are ineligible.
CARS = [
    dict(
        id="a",
        external_id="12",
        url="u",
        brand="BMW",
        price=100_000,
        model_year=2020,
        year=1980,
        mileage=150_000,
        horsepower=0,
        fuel_type="Plug-in Hybrid - Diesel",
        transmission="Automatic",
        body_type="Van",
        drive_type="quattro 4wd",
        color="Grå",
        new_price=400_000,
        battery_capacity=12.5,
        doors=9,
        seats=1,
        torque_nm=100,
        fuel_consumption=" 5.5 ",
        weight=1000,
    ),
    dict(
        id="b",
        external_id="9" * 20,
        url="u",
        brand="BMW",
        model="X",
        price=200_000,
        year=2026,
        mileage=150_001,
        horsepower=300,
        fuel_type="Electricity",
        body_type="suv",
        new_price=0,
        range_km=400,
        torque_nm=301,
        fuel_consumption="7,5 l",
        acceleration=nan,
    ),
    dict(
        id="c",
        external_id="https://cars.example/77",
        brand="Fiat",
        model="X",
        price=300_000,
        year=1990,
        mileage=49_999,
        fuel_type="Benzin",
        body_type="SUV",
        new_price=100_000,
        battery_capacity=nan,
    ),
    dict(
        id="g",
        external_id="",
        brand="bmw",
        model="Y",
        price=900_000,
        year=2025,
        mileage=50_000,
        horsepower=2000,
        fuel_type="Diesel",
        body_type="Hatchback",
        new_price=nan,
        image_path="",
    ),
    dict(
        id="d",
        url="",
        brand="",
        model="",
        price=10_000,
        model_year=2020,
        year=1899,
        mileage=1,
        battery_capacity=201,
        acceleration=51,
    ),
    dict(id="e", external_id="12", url="v", price=-1, year=2027),
    dict(id="f", url="w", brand="Ørn", price=nan),
]

LISTINGS = [
    dict.fromkeys(INPUT_TABLES["raw_listings"].names, "x")
    | dict(row_no=row_no, price=price, brand=brand, model=model)
    for row_no, price, brand, model in [
        (1, None, "", "nan"),
        (2, "NaN", " ", " nan"),
        (3, "-", "x", "x"),
    ]
]

LOGS = [
    dict(
        id=log_id,
        source_name=source,
        success=success,
        started_at=datetime(2025, 1, day),
        completed_at=datetime(2025, 2, 1) if is_completed else None,
    )
    for log_id, source, day, success, is_completed in [
        (1, "s", 1, True, False),
        (2, "s", 2, None, False),
        (3, "s", 2, True, False),
        (4, "s", 3, True, True),
        (5, "S", 1, False, False),
    ]
]

PREDICTIONS = [
    dict(
        run_id=1,
        model_name="m",
        split=split,
        external_id=external_id,
        actual_price=actual,
        predicted_price=predicted,
        sample_prices=samples,
        scored_at=datetime(2025, 1, 1),
    )
    for split, external_id, actual, predicted, samples in [
        *[("test", "p", 100, 110, [100_000, None, 0, nan])] * 2,
        ("test", "q", 200, 170, [7]),
        ("test", "r", 0, 20, []),
        ("test", "s", 5, nan, None),
        ("train", "t", 50, 50, [nan]),
    ]
]

# Maps each job to the columns to compare, followed by all expected rows.
CASES = {
    features.training_set_split: (
        "id year bucket split fold",
        ("a", 2020, 77, "train", 2),
        ("b", 2026, 70, "train", 0),
        ("c", 1990, 40, "train", 0),
        ("g", 2025, 19, "test", None),
    ),
    features.age_mileage_brand_features: (
        "id age age_cubed mileage_per_year high_mileage low_mileage is_premium is_economy"
        " age_mileage_interaction premium_age premium_mileage",
        ("a", 5, 125, 25_000, 0, 0, 1, 0, 5 * log(150_001), 5, log(150_001)),
        ("b", 0, 0, 100_000, 1, 0, 1, 0, 0, 0, log(150_002)),
        ("c", 35, 42_875, 49_999 / 36, 0, 1, 0, 1, 35 * log(50_000), 0, 0),
        ("g", 0, 0, 50_000, 0, 0, 0, 0, 0, 0, 0),
    ),
    features.category_flag_features: (
        "id is_electric is_diesel is_hybrid is_plugin is_automatic is_suv is_wagon is_hatchback"
        " is_awd is_popular_color",
        ("a", 0, 0, 1, 1, 1, 0, 1, 0, 1, 1),
        ("b", 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("c", 0, 0, 0, 0, 0, 1, 0, 0, 0, 0),
        ("g", 0, 1, 0, 0, 0, 0, 0, 1, 0, 0),
    ),
    features.power_features: (
        "id horsepower horsepower_log hp_age_ratio low_power high_power very_high_power",
        ("a", 30, log(31), 5, 1, 0, 0),
        ("b", 300, log(301), 300, 0, 1, 0),
        ("c", 300, log(301), 300 / 36, 0, 1, 0),
        ("g", 1500, log(1501), 1500, 0, 1, 1),
    ),
    features.depreciation_battery_features: (
        "id has_new_price new_price depreciation_ratio battery_capacity range_km has_ev_data",
        ("a", 1, 400_000, 0.25, 12.5, 0, 1),
        ("b", 1, 0, 0.5, 0, 400, 1),
        ("c", 1, 100_000, 1.5, 0, 0, 0),
        ("g", 0, 0, 0.5, 0, 0, 0),
    ),
    features.impute_numeric_medians: (
        "id doors seats torque_nm fuel_consumption acceleration",
        ("a", 5, 2, 100, 5.5, 0),
        ("b", 4, 5, 301, 5.5, 0),
        ("c", 4, 5, 200.5, 5.5, 0),
        ("g", 4, 5, 200.5, 5.5, 0),
    ),
    features.target_encode_brand_model: (
        "id brand_encoded model_encoded",
        ("a", 4_300_000 / 22, 4_100_000 / 21),
        ("b", 4_300_000 / 22, 4_500_000 / 22),
        ("c", 4_300_000 / 21, 4_500_000 / 22),
        ("g", 200_000, 200_000),
    ),
    features.robust_scale_features: (
        "id year horsepower weight top_speed",
        ("a", 0, -1, 0, 0),
        ("b", 6 / 18, 1, 0, 0),
        ("c", -30 / 18, 0, 0, 0),
        ("g", 5 / 18, 1850 / 150, 0, 0),
    ),
    features.label_encode_categories: (
        "field category code car_count",
        *(
            ("brand", label, code, 1)
            for code, label in enumerate(["", "BMW", "Fiat", "bmw"])
        ),
        *(
            ("model", label, code, count)
            for label, code, count in [("", 0, 1), ("X", 1, 2), ("Y", 2, 1)]
        ),
        *(
            ("fuel_type", label, code, 1)
            for code, label in enumerate(["Benzin", "Diesel", "Electricity", "Petrol"])
        ),
        *(
            ("body_type", label, code, 1)
            for code, label in enumerate(["Hatchback", "SUV", "Sedan", "suv"])
        ),
        ("transmission", "Manual", 0, 4),
        ("drive_type", "FWD", 0, 4),
        ("color", "Unknown", 0, 4),
    ),
    quality.integrity_report: (
        "check_name bad_rows",
        ("missing_brand", 2),
        ("missing_model", 4),
        ("missing_price", 1),
        ("negative_price", 1),
        ("year_range", 2),
        ("doors_range", 1),
        ("seats_range", 1),
        ("battery_range", 1),
        ("acceleration_range", 1),
        ("duplicate_url", 2),
    ),
    quality.verify_cars_table: (
        "total_cars with_external_id with_image_path highest_external_id brands min_price max_price"
        " min_year max_year",
        (7, 5, 1, 12, 5, -1, 900_000, 1899, 2027),
    ),
    quality.fuel_vocabulary_guard: (
        "distinct_fuels passed fuel_types unmapped unmapped_cars",
        (
            4,
            True,
            ["Benzin", "Diesel", "Electricity", "Plug-in Hybrid - Diesel"],
            ["Benzin"],
            1,
        ),
    ),
    quality.duplicate_key_report: (
        "table_name key_column total_rows missing_keys distinct_keys duplicate_rows largest_group",
        ("raw_listings", "external_id", 3, 0, 1, 2, 3),
        ("raw_listings", "url", 3, 0, 1, 2, 3),
        ("legacy_listings", "url", 0, 0, 0, 0, 0),
        ("cars", "external_id", 7, 3, 3, 3, 2),
        ("cars", "url", 7, 3, 3, 3, 2),
    ),
    quality.missing_value_report: (
        "column_name missing_count missing_percent missing_rank",
        ("price", 2, 66.67, 1),
        ("brand", 1, 33.33, 2),
        ("model", 1, 33.33, 3),
    ),
    refresh.recent_crawl_logs: (
        "source_name recency id is_open",
        ("s", 1, 4, False),
        ("s", 2, 3, True),
        ("s", 3, 2, False),
        ("S", 1, 5, False),
    ),
    evaluation.regression_metrics: (
        "split row_count mae rmse r2 mape median_ae percentile_90_error",
        ("test", 3, 20, sqrt(1400 / 3), 0.93, 12.5, 20, 28),
        ("train", 1, 0, 0, 1, 0, 0, 0),
    ),
    evaluation.spread_confidence: (
        "external_id confidence confidence_basic",
        *(
            (
                external_id,
                100 * exp(-distance / sqrt(3800) / 3),
                100 / (1 + distance / sqrt(3800)),
            )
            for external_id, distance in [("p", 10), ("q", 70), ("r", 80)]
        ),
    ),
    evaluation.sampled_prediction_intervals: (
        "external_id sample_count mean_price std_price confidence lower_bound upper_bound",
        ("p", 2, 50_000, 50_000, 0, 2500, 97_500),
        ("q", 1, 7, 0, 100, 7, 7),
    ),
}


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    return Tables.write(
        tmp_path_factory.mktemp("worked"),
        cars=CARS,
        raw_listings=LISTINGS,
        scraping_logs=LOGS,
        model_predictions=PREDICTIONS,
    )


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(spark, site, job):
    header, *rows = CASES[job]
    columns = header.split()
    expected = [dict(zip(columns, row, strict=True)) for row in rows]
    assert_same_rows(job(spark, site.dir).select(*columns), expected)
