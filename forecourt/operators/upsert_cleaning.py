"""Cleaning rules for the upsert loader. They prefer unitless numbers and preserve source labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.caching import built_once
from forecourt.functions.numbers import (
    parse_danish_decimal,
    extract_int_before_unit,
    first_match,
    plain_integer,
)
from forecourt.functions.text import (
    or_empty,
    present,
    strip,
    remove_substrings,
    parse_boolean,
)
from forecourt.functions.times import parse_iso_local_time
from forecourt.functions.vocabulary import NO_WORDS, YES_WORDS
from forecourt.operators.cleaning import POWER_TEXT, Columns, apply_to_columns

# Directory prefix for the image paths written by this loader.
IMAGE_FOLDER = "crawl/images/"

REQUIRED_COLUMNS = ("external_id", "brand", "model", "price")


def _parse_price(text: str) -> Column:
    return parse_danish_decimal(text, "kr.")


def _parse_boolean(text: str) -> Column:
    return parse_boolean(F.lower(text), (*YES_WORDS, "t", "y"), (*NO_WORDS, "f", "n"))


def _coalesce_integers(*column_names: str) -> Column:
    return F.coalesce(*map(plain_integer, column_names))


def _coalesce_texts(*column_names: str) -> Column:
    return F.coalesce(*map(present, column_names))


@built_once
def numbers() -> Columns:
    details_mileage = remove_substrings("details_mileage_km", "km", ".", ",")
    towing = parse_danish_decimal("details_towing_capacity")
    return {
        **apply_to_columns(_parse_price, "price new_price tax"),
        "model_year": plain_integer("details_model_year"),
        "mileage": plain_integer(
            F.coalesce(present("mileage_km_numeric"), details_mileage)
        ),
        "horsepower": F.coalesce(
            extract_int_before_unit(POWER_TEXT, "HK"), plain_integer("attr_power_hp")
        ),
        "torque_nm": extract_int_before_unit(POWER_TEXT, "Nm"),
        "acceleration": F.coalesce(
            parse_danish_decimal("details_acceleration_0_100"),
            parse_danish_decimal("attr_acceleration_0_100"),
        ),
        "battery_capacity": parse_danish_decimal("details_battery_capacity_kwh"),
        "top_speed": _coalesce_integers("details_top_speed", "attr_top_speed_kmh"),
        "weight": _coalesce_integers("model_weight_kg", "attr_weight_kg"),
        "towing_capacity": F.when(towing == F.rint(towing), towing.try_cast("int")),
        "doors": plain_integer("model_doors"),
        "tank_capacity": plain_integer("model_tankkapacitet"),
    }


@built_once
def texts() -> Columns:
    emission = present("details_co2_udledning")
    address_parts = [
        or_empty(present(part)) for part in ("seller_city", "seller_zipcode")
    ]
    truncated_timestamp = F.regexp_replace("listing_date", r"(?<=:\d\d:\d\d)\.\d+", "")
    return {
        "fuel_type": present("details_fuel_type"),
        "transmission": _coalesce_texts("details_geartype", "attr_gear_type"),
        "color": _coalesce_texts("details_color", "attr_color"),
        "co2_emission": F.coalesce(
            F.concat(first_match(emission, "[0-9]+"), F.lit(" g/km")), emission
        ),
        "location": strip(F.concat_ws(" ", *address_parts)),
        "image_path": F.concat(F.lit(IMAGE_FOLDER), present("image_filename")),
        **apply_to_columns(_parse_boolean, "abs_brakes esp"),
        "listing_date": parse_iso_local_time(truncated_timestamp),
    }


@built_once
def car_columns() -> Columns:
    """Return expressions for every ``cars`` column except the id and the two audit timestamps."""
    return {
        **apply_to_columns(
            present, "external_id url brand model variant title description equipment"
        ),
        **apply_to_columns(
            present, "first_registration production_date body_type drive_type category"
        ),
        **apply_to_columns(
            present,
            "home_charging_ac fast_charging_dc charging_time_dc fuel_consumption",
        ),
        **apply_to_columns(present, "euro_norm periodic_tax source_url dealer_name"),
        **apply_to_columns(
            plain_integer,
            "year gear_count cylinders range_km energy_consumption airbags",
        ),
        **apply_to_columns(
            plain_integer,
            "width length height trunk_size load_capacity max_towing_weight",
        ),
        **numbers(),
        **texts(),
        "seats": F.lit(None).cast("int"),
        "engine_size": F.lit(None).cast("double"),
        "image_downloaded": F.lit(False),
    }
