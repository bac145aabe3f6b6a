"""Canonical category values for the cars table and mappings from the site's raw values."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import (
    ColumnOrName,
    is_one_of,
    null_if,
    canonicalize_or_null,
    strip,
    remove_substrings,
    parse_boolean,
)

# Valid fuel types for the cars table.
FUEL_TYPES = (
    "Electricity",
    "Petrol",
    "Diesel",
    "Hybrid - Petrol",
    "Hybrid - Diesel",
    "Plug-in Hybrid - Petrol",
    "Plug-in Hybrid - Diesel",
)

# Canonical values and their lowercase Danish and English synonyms.
SINGLE_FUELS = {"Electricity": ("el", "electric", "electricity"), "Diesel": ("diesel",)}
AUTOMATIC_GEARBOXES = ("automatgear", "automatic", "automatisk", "auto", "automat", "a")
BODY_TYPES = {
    "SUV": ("suv", "cuv"),
    "Sedan": ("sedan",),
    "Station Wagon": ("stationcar", "station wagon", "st.car"),
    "Hatchback": ("hatchback", "halvkombi", "mikro"),
    "Coupe": ("coupé", "coupe"),
    "Cabriolet": ("cabriolet", "kabrio"),
    "Van": ("minibus", "van", "mpv", "kassevogn", "wagon"),
    "Pickup": ("pickup", "pick-up", "4x4"),
}
DRIVE_TYPES = {
    "Front-Wheel Drive": ("front-wheel drive", "forhjulstræk", "fwd"),
    "Rear-Wheel Drive": ("rear-wheel drive", "baghjulstræk", "rwd"),
    "All-Wheel Drive": ("all-wheel drive", "firehjulstræk", "awd", "4wd", "4x4"),
}
YES_WORDS = ("ja", "yes", "true", "1")
NO_WORDS = ("nej", "no", "false", "0")


def parse_fuel_type(
    text: ColumnOrName, single_fuels: Mapping[str, Iterable[str]]
) -> Column:
    """Parse a fuel type, ignoring case, spaces and hyphens. Unrecognized values return null."""
    normalized = remove_substrings(F.lower(strip(text)), " ", "-")
    hybrid_type = F.when(normalized.contains("plugin"), "Plug-in Hybrid").when(
        normalized.contains("hybrid"), "Hybrid"
    )
    fuel_suffix = F.when(normalized.contains("diesel"), " - Diesel").otherwise(
        " - Petrol"
    )
    return F.coalesce(
        canonicalize_or_null(normalized, single_fuels),
        F.concat(hybrid_type, fuel_suffix),
    )


def fuel_type(text: ColumnOrName) -> Column:
    """Normalize to one of ``FUEL_TYPES``. Unknown values become petrol, missing values null."""
    fuel_or_default = F.coalesce(parse_fuel_type(text, SINGLE_FUELS), F.lit("Petrol"))
    return F.when(~is_one_of(text, "", "nan"), fuel_or_default)


def transmission(gearbox: Column, fuel: Column) -> Column:
    """Return 'Automatic' or 'Manual'. A missing gearbox is 'Automatic' if electric, else null."""
    parsed_gearbox = F.when(
        is_one_of(F.lower(strip(gearbox)), *AUTOMATIC_GEARBOXES), "Automatic"
    )
    return F.when(
        ~is_one_of(gearbox, "", "nan", "-"), parsed_gearbox.otherwise("Manual")
    ).when(fuel == "Electricity", "Automatic")


def category_word(text: ColumnOrName, synonyms: Mapping[str, Iterable[str]]) -> Column:
    """Trim and canonicalize a category, ignoring case. Unmapped values are only trimmed."""
    trimmed = strip(null_if(text, "", "nan"))
    return F.coalesce(canonicalize_or_null(F.lower(trimmed), synonyms), trimmed)


def boolean(text: ColumnOrName) -> Column:
    """Parse a Danish or English yes/no value, ignoring case and surrounding whitespace."""
    return parse_boolean(F.lower(strip(text)), YES_WORDS, NO_WORDS)
