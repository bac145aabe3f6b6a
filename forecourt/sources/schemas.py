"""Explicit schemas for every table and export. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN, TIME = BooleanType(), TimestampNTZType()


def schema(*groups: tuple[str, DataType]) -> StructType:
    """Build a schema from groups of space-separated column names that share a data type."""
    return StructType(
        [
            StructField(name, data_type)
            for names, data_type in groups
            for name in names.split()
        ]
    )


# The first columns of a listing export, in file order. All others follow alphabetically.
LEADING_COLUMNS = """
    external_id url brand model variant title price description equipment
    details_model_year details_first_registration details_mileage_km details_fuel_type
    details_range_km details_battery_capacity_kwh details_energy_consumption
    details_home_charging_ac details_fast_charging_dc details_charging_time_dc_10_80_pct
    details_periodic_tax details_power_hp_nm details_acceleration_0_100 details_top_speed
    details_towing_capacity details_color details_fuel_consumption details_co2_emission
    details_euro_norm details_transmission_type details_number_of_gears
    model_new_price model_category model_body_type model_trunk_size model_weight_kg
    model_width_cm model_length_cm model_height_cm model_load_capacity_kg
    model_max_towing_with_brake model_drive_type model_abs_brakes model_esp model_airbags
    model_doors seller_name seller_type seller_city seller_zipcode
    listing_date last_updated registration_date image_url image_filename
""".split()

# The remaining export columns that the loaders recognise.
TRAILING_COLUMNS = """
    attr_acceleration_0_100 attr_color attr_fuel_type attr_gear_type attr_model_year
    attr_power_hp attr_top_speed_kmh attr_weight_kg
    details_co2_udledning details_geartype details_production_year mileage_km_numeric
    model_cylinders model_tank_capacity_l model_tankkapacitet
""".split()

LISTING_COLUMNS = LEADING_COLUMNS + TRAILING_COLUMNS

# Maps attributes that the site shows under an alternate label to their legacy export columns.
ALTERNATE_COLUMNS = {
    "details_co2_udledning": "details_co2_emission",
    "details_geartype": "details_transmission_type",
    "model_tankkapacitet": "model_tank_capacity_l",
}

LEGACY_COLUMNS = "url brand model variant title price description equipment".split() + [
    name
    for name in LISTING_COLUMNS
    if name.startswith(("details_", "model_")) and name not in ALTERNATE_COLUMNS
]

CARS = schema(
    ("id external_id url brand model variant title description", TEXT),
    ("price new_price", DOUBLE),
    ("model_year year", INT),
    ("first_registration production_date", TEXT),
    ("mileage", INT),
    ("fuel_type transmission", TEXT),
    ("gear_count cylinders", INT),
    ("body_type", TEXT),
    ("horsepower torque_nm", INT),
    ("engine_size acceleration", DOUBLE),
    ("top_speed", INT),
    ("drive_type", TEXT),
    ("doors seats", INT),
    ("color category equipment", TEXT),
    ("abs_brakes esp", BOOLEAN),
    ("airbags weight width length height trunk_size load_capacity", INT),
    ("towing_capacity max_towing_weight range_km", INT),
    ("battery_capacity", DOUBLE),
    ("energy_consumption", INT),
    ("home_charging_ac fast_charging_dc charging_time_dc", TEXT),
    ("fuel_consumption co2_emission euro_norm", TEXT),
    ("tank_capacity", INT),
    ("periodic_tax image_path", TEXT),
    ("image_downloaded", BOOLEAN),
    ("source_url location dealer_name", TEXT),
    ("listing_date", TIME),
    ("tax", DOUBLE),
    ("created_at updated_at", TIME),
)

# Externally supplied tables, each stored as <name>.parquet in the data directory.
INPUT_TABLES = {
    "cars": CARS,
    "raw_listings": schema(("row_no", LONG), (" ".join(LISTING_COLUMNS), TEXT)),
    "legacy_listings": schema(("row_no", LONG), (" ".join(LEGACY_COLUMNS), TEXT)),
    "search_pages": schema(
        ("page_id run_id", LONG),
        ("kind", TEXT),
        ("combo_no page_no", INT),
        ("url", TEXT),
        ("fetched_at", TIME),
        ("http_status", INT),
        ("html", TEXT),
    ),
    "detail_pages": schema(
        ("page_id run_id", LONG),
        ("url", TEXT),
        ("fetched_at", TIME),
        ("http_status", INT),
        ("html", TEXT),
    ),
    "listing_links": schema(
        ("row_no run_id", LONG), ("uri image_url external_id", TEXT)
    ),
    "crawl_checkpoints": schema(
        ("checkpoint_id run_id", LONG),
        ("phase", TEXT),
        ("saved_at", TIME),
        ("completed_combos", ArrayType(INT)),
        ("seen_uris processed_ids", ArrayType(TEXT)),
    ),
    "scraping_logs": schema(
        ("id", LONG),
        ("source_name", TEXT),
        ("success", BOOLEAN),
        ("started_at completed_at", TIME),
        ("cars_scraped cars_new cars_updated images_downloaded", INT),
    ),
    "image_files": schema(
        ("file_name", TEXT), ("size_bytes", LONG), ("modified_at", TIME)
    ),
    "model_predictions": schema(
        ("run_id", LONG),
        ("model_name split external_id", TEXT),
        ("actual_price predicted_price", DOUBLE),
        ("sample_prices", ArrayType(DOUBLE)),
        ("scored_at", TIME),
    ),
    "model_training_runs": schema(
        ("id", LONG),
        ("run_date", TIME),
        ("dataset_size train_size test_size", LONG),
        ("training_duration_seconds", DOUBLE),
        ("status models_trained best_model_id notes", TEXT),
        ("created_at", TIME),
    ),
    "ml_models": schema(
        ("name id model_type algorithm version", TEXT),
        ("is_active", BOOLEAN),
        ("model_file_path", TEXT),
        (
            "mae rmse r2_score mape median_ae percentile_90_error training_time_seconds",
            DOUBLE,
        ),
        ("hyperparameters feature_importances", TEXT),
        ("created_at updated_at", TIME),
    ),
}

_CAR_SUMMARY_FIELDS = (
    ("brand model", TEXT),
    ("price", DOUBLE),
    ("mileage", INT),
    ("fuel_type", TEXT),
)

# Tables produced by the jobs. They are empty until first written.
DERIVED_TABLES = {
    "model_comparison_metrics": schema(
        ("id model_id", TEXT),
        ("training_run_id", LONG),
        ("mae rmse r2_score mape median_ae percentile_90_error", DOUBLE),
        ("mae_under_100k mae_100k_to_300k mae_300k_to_500k mae_over_500k", DOUBLE),
    ),
    "imported_listings": schema(
        ("external_id", TEXT), ("row_no", LONG), *_CAR_SUMMARY_FIELDS
    ),
    "imported_pages": schema(
        ("external_id", TEXT),
        ("page_id", LONG),
        *_CAR_SUMMARY_FIELDS,
        ("listing_date", TIME)
    ),
    "imported_files": schema(("external_id source_file", TEXT)),
    "import_outcomes": schema(
        ("source_file", TEXT),
        ("record_no source_row", LONG),
        ("outcome external_id", TEXT),
    ),
    "price_history": schema(
        ("external_id", TEXT),
        ("period_no", INT),
        ("price", DOUBLE),
        ("valid_from valid_to", TIME),
        ("captures", LONG),
        ("price_change", DOUBLE),
    ),
    "listing_predictions": schema(
        ("row_no", LONG), ("external_id", TEXT), ("price predicted_price", DOUBLE)
    ),
    "car_corrections": CARS,
    "car_updates": StructType([*CARS, StructField("row_no", LONG)]),
    "crawl_checkpoint_log": schema(
        ("run_id", LONG),
        ("phase", TEXT),
        ("checkpoint_no", INT),
        ("saved_at", TIME),
        ("handled remaining rows_added state_added", LONG),
    ),
    "listing_captures": schema(
        ("external_id", TEXT), ("row_no", LONG), ("was_stored", BOOLEAN)
    ),
    "first_seen_links": schema(
        ("run_id", LONG), ("uri external_id", TEXT), ("page_id", LONG)
    ),
    "counted_pages": schema(
        ("page_id run_id", LONG), ("outcome", TEXT), ("fetched_at", TIME)
    ),
    "crawl_run_counters": schema(
        ("run_id pages_fetched valid skipped errors", LONG),
        ("first_fetch last_fetch", TIME),
    ),
}

TABLES = {**INPUT_TABLES, **DERIVED_TABLES}
