"""Cleaning rules for bulk loading the legacy export, which is keyed by URL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.caching import built_once
from forecourt.functions.numbers import (
    parse_comma_decimal,
    parse_danish_decimal,
    first_match,
    parse_plain_decimal,
    rounded_integer,
)
from forecourt.functions.text import (
    SPACE,
    clean_text,
    named,
    null_if,
    canonicalize_or_keep,
    remove_substrings,
    parse_boolean,
)
from forecourt.functions.vocabulary import parse_fuel_type
from forecourt.operators.cleaning import (
    DEFAULT_SEATS,
    POWER_TEXT,
    Columns,
    apply_to_columns,
)
from forecourt.operators.ranking import first_per_key
from forecourt.sources.schemas import CARS

# Canonical values and their synonyms in the legacy export. Only fuel matching is case-insensitive.
SINGLE_FUELS = {
    "Electricity": ("el", "electric", "electricity", "elektricitet"),
    "Petrol": ("benzin", "petrol", "gasoline"),
    "Diesel": ("diesel",),
}
TRANSMISSIONS = {
    "Automatic": ("Automatgear", "Automatisk", "Auto", "Automat"),
    "Manual": ("Manuel", "Manuell", "Manuelt"),
}
BODY_TYPES = {
    "SUV": ("Suv", "Cuv", "CUV"),
    "Station Wagon": ("Stationcar", "Station wagon", "Stasjonsvogn", "St.car"),
    "Hatchback": ("Halvkombi", "Mikro"),
    "Coupe": ("Coupé",),
    "Cabriolet": ("Kabrio",),
    "Van": ("Minibus", "MPV", "Varevogn", "Kassevogn", "Wagon"),
    "Pickup": ("Pick-up", "4x4"),
}
DRIVE_TYPES = {
    "Front-Wheel Drive": ("Forhjulstræk", "Forhjulsdrift", "FWD", "Front-wheel drive"),
    "Rear-Wheel Drive": ("Baghjulstræk", "Bakhjulsdrift", "RWD", "Rear-wheel drive"),
    "All-Wheel Drive": (
        "Firehjulstræk",
        "Firehjulsdrift",
        "AWD",
        "4WD",
        "4x4",
        "All-wheel drive",
    ),
}

_NON_EXPORT_COLUMNS = (
    "id external_id tax image_path image_downloaded listing_date created_at updated_at"
)
BATCH_COLUMNS = [name for name in CARS.names if name not in _NON_EXPORT_COLUMNS.split()]

# Captures horsepower and optional torque, e.g. '178 hk/230 nm'.
_POWER_PATTERN = rf"(?<![0-9])([0-9]++){SPACE}*+hk[/{SPACE}]*+([0-9]*+){SPACE}*+n"


def _text(text: str) -> Column:
    return clean_text(text, "None")


def _parse_price(text: str) -> Column:
    return parse_danish_decimal(text, " kr.")


def _parse_rounded_decimal(text: str) -> Column:
    return F.bround(parse_plain_decimal(text), 1)


def _extract_power_group(group: int) -> Column:
    return null_if(F.regexp_extract(POWER_TEXT, _POWER_PATTERN, group), "").try_cast(
        "int"
    )


def _parse_boolean(text: str) -> Column:
    return parse_boolean(text, ("True", "Ja", "ja"), ("False", "Nej", "nej"))


@built_once
def values() -> Columns:
    return {
        **apply_to_columns(_parse_price, "price new_price"),
        "model_year": rounded_integer("details_model_year"),
        "mileage": rounded_integer(remove_substrings("details_mileage_km", " km", ".")),
        "horsepower": _extract_power_group(1),
        "torque_nm": _extract_power_group(2),
        "engine_size": parse_comma_decimal(first_match("variant", "[0-9][.,][0-9]")),
        **apply_to_columns(_parse_rounded_decimal, "acceleration battery_capacity"),
        **apply_to_columns(
            rounded_integer,
            "range_km top_speed weight width height tank_capacity doors",
        ),
        **apply_to_columns(_parse_boolean, "abs_brakes esp"),
    }


@built_once
def categories() -> Columns:
    fuel_text = _text("details_fuel_type")
    fuel_type = F.coalesce(parse_fuel_type(fuel_text, SINGLE_FUELS), fuel_text)
    transmission_text = _text("details_transmission_type")
    inferred_transmission = F.when(
        null_if(transmission_text, "-").isNull() & (fuel_type == "Electricity"),
        "Automatic",
    )
    return {
        "fuel_type": fuel_type,
        "transmission": inferred_transmission.otherwise(
            canonicalize_or_keep(transmission_text, TRANSMISSIONS)
        ),
        "body_type": canonicalize_or_keep(_text("model_body_type"), BODY_TYPES),
        "drive_type": canonicalize_or_keep(_text("model_drive_type"), DRIVE_TYPES),
    }


@built_once
def car_columns() -> Columns:
    """Return the expressions for the 54 columns in ``BATCH_COLUMNS``."""
    return {
        **dict.fromkeys(("url", "source_url"), null_if("url", "")),
        **apply_to_columns(
            _text, "brand model variant title description equipment color category"
        ),
        **apply_to_columns(
            _text,
            "first_registration production_date periodic_tax euro_norm co2_emission",
        ),
        **apply_to_columns(
            _text, "home_charging_ac fast_charging_dc charging_time_dc fuel_consumption"
        ),
        **apply_to_columns(
            rounded_integer,
            "year gear_count cylinders airbags length energy_consumption",
        ),
        **apply_to_columns(
            rounded_integer,
            "trunk_size load_capacity towing_capacity max_towing_weight",
        ),
        **values(),
        **categories(),
        "seats": F.lit(DEFAULT_SEATS),
        **dict.fromkeys(("location", "dealer_name"), F.lit(None).cast("string")),
    }


def prepare_loadable_rows(export_df: DataFrame) -> DataFrame:
    """Clean the export and keep rows that have a brand, a model and a positive price.

    Rows are then deduplicated by URL, keeping the first occurrence.
    """
    cleaned_df = export_df.select("row_no", *named(car_columns()))
    valid_df = cleaned_df.where("brand IS NOT NULL AND model IS NOT NULL AND price > 0")
    return first_per_key(valid_df, ["url"], ["row_no"])
