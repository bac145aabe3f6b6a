"""Cleaning rules that parse raw listing strings into the typed columns of ``cars`` on import.

Each function returns one group of output columns. The expressions are cached per process, because
streaming jobs apply them to every micro-batch.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions import vocabulary
from forecourt.functions.caching import built_once
from forecourt.functions.numbers import (
    parse_comma_decimal,
    parse_danish_decimal,
    extract_int_before_unit,
    first_match,
    whole_number,
)
from forecourt.functions.text import SPACE, clean_text, null_if
from forecourt.functions.times import iso_utc_time
from forecourt.settings import IMAGE_FOLDER

Columns = Mapping[str, Column]

# Maps each cars column to its source column in the export, where the names differ.
SOURCE_COLUMNS = {
    "new_price": "model_new_price",
    "model_year": "details_model_year",
    "year": "details_model_year",
    "first_registration": "details_first_registration",
    "production_date": "details_production_year",
    "mileage": "details_mileage_km",
    "fuel_type": "details_fuel_type",
    "transmission": "details_transmission_type",
    "gear_count": "details_number_of_gears",
    "cylinders": "model_cylinders",
    "body_type": "model_body_type",
    "acceleration": "details_acceleration_0_100",
    "top_speed": "details_top_speed",
    "drive_type": "model_drive_type",
    "doors": "model_doors",
    "color": "details_color",
    "category": "model_category",
    "abs_brakes": "model_abs_brakes",
    "esp": "model_esp",
    "airbags": "model_airbags",
    "weight": "model_weight_kg",
    "width": "model_width_cm",
    "length": "model_length_cm",
    "height": "model_height_cm",
    "trunk_size": "model_trunk_size",
    "load_capacity": "model_load_capacity_kg",
    "towing_capacity": "details_towing_capacity",
    "max_towing_weight": "model_max_towing_with_brake",
    "range_km": "details_range_km",
    "battery_capacity": "details_battery_capacity_kwh",
    "energy_consumption": "details_energy_consumption",
    "home_charging_ac": "details_home_charging_ac",
    "fast_charging_dc": "details_fast_charging_dc",
    "charging_time_dc": "details_charging_time_dc_10_80_pct",
    "fuel_consumption": "details_fuel_consumption",
    "co2_emission": "details_co2_emission",
    "euro_norm": "details_euro_norm",
    "tank_capacity": "model_tank_capacity_l",
    "periodic_tax": "details_periodic_tax",
    "tax": "details_periodic_tax",
    "source_url": "url",
    "dealer_name": "seller_name",
}

POWER_TEXT = "details_power_hp_nm"
DEFAULT_SEATS = 5

# Rejection reason for a listing whose page could not be parsed at all.
UNREADABLE_PAGE_REASON = "unreadable_page"


def get_source_column(name: str) -> str:
    return SOURCE_COLUMNS.get(name, name)


def apply_to_columns(
    rule: Callable[[str], Column], column_names: str
) -> dict[str, Column]:
    """Apply ``rule`` to the source column of each space-separated ``cars`` column name."""
    return {name: rule(get_source_column(name)) for name in column_names.split()}


def _text_or_fallback(primary_col: str, fallback_col: str) -> Column:
    """Return ``primary_col``, or ``fallback_col`` if it is null, empty or a placeholder."""
    return F.coalesce(null_if(primary_col, "", "nan", "-"), fallback_col)


def _coalesce_labels(primary_col: str, fallback_col: str) -> Column:
    return F.coalesce(null_if(primary_col, ""), fallback_col)


def _parse_price(text: str) -> Column:
    return parse_danish_decimal(text, " kr.")


@built_once
def listing_key() -> Column:
    """Return the listing's natural key: its external ID, falling back to its URL."""
    return F.coalesce(null_if("external_id", ""), clean_text("url"))


@built_once
def rejection_reason() -> Column:
    """Return the reason a raw listing fails validation, or null if it is valid."""
    price = _parse_price("price")
    return (
        F.when(clean_text("url").isNull(), "missing_url")
        .when(clean_text("brand").isNull(), "missing_brand")
        .when(clean_text("model").isNull(), "missing_model")
        .when(price > 0, None)
        .when(price.isNull(), "unreadable_price")
        .otherwise("price_not_positive")
    )


@built_once
def price_and_mileage() -> Columns:
    return {
        **apply_to_columns(_parse_price, "price new_price"),
        **apply_to_columns(whole_number, "model_year year"),
        "mileage": whole_number("details_mileage_km", " km"),
    }


@built_once
def engine_fields() -> Columns:
    parsed_horsepower = F.nullif(extract_int_before_unit(POWER_TEXT, "hk"), F.lit(0))
    raw_engine_size = first_match(
        POWER_TEXT, rf"(?<![0-9])[0-9]++[.,][0-9]++(?={SPACE}*+[lL])"
    )
    raw_acceleration = _text_or_fallback(
        "details_acceleration_0_100", "attr_acceleration_0_100"
    )
    return {
        "horsepower": F.coalesce(parsed_horsepower, whole_number("attr_power_hp")),
        "torque_nm": extract_int_before_unit(POWER_TEXT, "(?i:nm)"),
        "engine_size": parse_comma_decimal(raw_engine_size),
        "acceleration": parse_comma_decimal(raw_acceleration, "sek.", "sek", "sec"),
        "top_speed": whole_number(
            _text_or_fallback("details_top_speed", "attr_top_speed_kmh")
        ),
        **apply_to_columns(whole_number, "gear_count cylinders"),
    }


@built_once
def body_measures() -> Columns:
    doors = whole_number("model_doors")
    raw_towing_capacity = _text_or_fallback(
        "details_towing_capacity", "model_max_towing_with_brake"
    )
    return {
        "doors": F.when(~doors.isin(0, 2, 3, 4, 5), 4).otherwise(doors),
        "seats": F.lit(DEFAULT_SEATS),
        "airbags": whole_number("model_airbags"),
        "weight": whole_number(_text_or_fallback("model_weight_kg", "attr_weight_kg")),
        **apply_to_columns(
            whole_number, "width length height trunk_size load_capacity"
        ),
        "towing_capacity": whole_number(raw_towing_capacity),
        "max_towing_weight": whole_number("model_max_towing_with_brake"),
    }


@built_once
def energy_fields() -> Columns:
    raw_tank_capacity = _coalesce_labels("model_tank_capacity_l", "model_tankkapacitet")
    return {
        "range_km": whole_number("details_range_km", "(NEDC)", "(WLTP)", "km"),
        "battery_capacity": parse_comma_decimal(
            "details_battery_capacity_kwh", "kWh", "kwh"
        ),
        "energy_consumption": whole_number("details_energy_consumption"),
        "tank_capacity": whole_number(raw_tank_capacity, "l", "L"),
        **apply_to_columns(
            clean_text,
            "home_charging_ac fast_charging_dc charging_time_dc fuel_consumption",
        ),
        "co2_emission": clean_text(
            _coalesce_labels("details_co2_emission", "details_co2_udledning")
        ),
        "euro_norm": clean_text("details_euro_norm"),
    }


@built_once
def descriptive_fields() -> Columns:
    city = clean_text("seller_city")
    image_path = F.concat(F.lit(IMAGE_FOLDER), clean_text("image_filename"))
    return {
        **apply_to_columns(
            clean_text, "variant title equipment source_url dealer_name category"
        ),
        **apply_to_columns(
            clean_text, "periodic_tax first_registration production_date"
        ),
        "color": clean_text(_text_or_fallback("details_color", "attr_color")),
        "location": F.when(
            city.isNotNull(), F.concat_ws(", ", city, clean_text("seller_zipcode"))
        ),
        "image_path": image_path,
        "image_downloaded": image_path.isNotNull(),
        **apply_to_columns(vocabulary.boolean, "abs_brakes esp"),
        "listing_date": iso_utc_time("listing_date"),
    }


@built_once
def fuel_and_transmission() -> Columns:
    fuel_type = vocabulary.fuel_type("details_fuel_type")
    raw_transmission = _coalesce_labels("details_geartype", "details_transmission_type")
    return {
        "fuel_type": fuel_type,
        "transmission": vocabulary.transmission(raw_transmission, fuel_type),
    }


@built_once
def body_and_drive() -> Columns:
    return {
        "body_type": vocabulary.category_word("model_body_type", vocabulary.BODY_TYPES),
        "drive_type": vocabulary.category_word(
            "model_drive_type", vocabulary.DRIVE_TYPES
        ),
    }


@built_once
def car_columns() -> Columns:
    """Return the expressions for all 58 cleaned columns."""
    return {
        "external_id": listing_key(),
        **apply_to_columns(clean_text, "url brand model description"),
        **price_and_mileage(),
        **engine_fields(),
        **body_measures(),
        **energy_fields(),
        **descriptive_fields(),
        **fuel_and_transmission(),
        **body_and_drive(),
    }


@built_once
def backfill_columns() -> Columns:
    """Return the expressions for the 22 secondary columns that a backfill overwrites.

    Unlike the import, this reads CO2 emission and tank capacity only from their Danish fallback
    columns, and does not strip the unit from the tank capacity.
    """
    cleaned_columns = {
        **engine_fields(),
        **body_measures(),
        **energy_fields(),
        **descriptive_fields(),
    }
    shared_column_names = """
        torque_nm engine_size gear_count cylinders airbags width length height load_capacity
        energy_consumption home_charging_ac fast_charging_dc charging_time_dc fuel_consumption
        euro_norm first_registration production_date category periodic_tax location
    """
    return {
        **{name: cleaned_columns[name] for name in shared_column_names.split()},
        "co2_emission": clean_text("details_co2_udledning"),
        "tank_capacity": whole_number("model_tankkapacitet"),
    }
