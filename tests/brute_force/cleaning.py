"""Row-by-row reference implementations of the four cleaning rule sets."""

import math
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

from forecourt.functions import vocabulary
from forecourt.operators import legacy_cleaning
from forecourt.operators.cleaning import get_source_column

BLANK = (None, "", "nan", "-")
INTEGER_UNITS_PATTERN = "km/t|km/h|kmh|kg|cm"
CHARGING_COLUMNS = (
    "home_charging_ac fast_charging_dc charging_time_dc fuel_consumption euro_norm"
)
PASSTHROUGH_COLUMNS = f"brand model variant title description equipment category periodic_tax {CHARGING_COLUMNS}".split()
PASSTHROUGH_COLUMNS += ["first_registration", "production_date"]
INTEGER_COLUMNS = (
    "model_year year gear_count cylinders airbags width length height doors".split()
)
INTEGER_COLUMNS += [
    "trunk_size",
    "load_capacity",
    "max_towing_weight",
    "energy_consumption",
]


def number(text, strip_pattern=None, comma=False):
    """Parse a plain decimal exactly, optionally stripping a pattern and accepting a decimal comma."""
    text = re.sub(strip_pattern, "", text or "") if strip_pattern else text or ""
    text = (text.replace(",", ".") if comma else text).strip()
    is_plain_decimal = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text)
    return Decimal(text) if is_plain_decimal and math.isfinite(float(text)) else None


def parse_danish_number(text, units=None):
    return number(re.sub(units, "", text or "") if units else text, r"\.", comma=True)


def as_float(value):
    return None if value is None else float(value)


def as_int(value, convert=int, bits=32):
    integer = None if value is None else convert(value)
    return (
        integer
        if integer is not None and -(2 ** (bits - 1)) <= integer < 2 ** (bits - 1)
        else None
    )


def as_exact_int(value):
    return as_int(value, lambda v: int(v) if v == int(v) else None)


def find(pattern, text, group=1):
    match = re.search(pattern, text or "")
    return match and match.group(group)


def extract_int_with_unit(unit, text):
    return as_int(find(rf"([0-9]+)\s*{unit}", text))


def first(*values, skip=(None,)):
    return next((value for value in values[:-1] if value not in skip), values[-1])


def cell(text):
    return None if text is None or text.lower() in ("", "nan") else text


def clean_text(text):
    return cell(text and text.strip())


def map_synonym(key, synonyms, default):
    return next(
        (canonical for canonical, aliases in synonyms.items() if key in aliases),
        default,
    )


def parse_bool(text, true_values, false_values):
    return map_synonym(
        text, {True: true_values.split(), False: false_values.split()}, None
    )


def parse_timestamp(text):
    try:
        return (
            datetime.fromisoformat(text.strip())
            if re.match(r"\s*\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def fuel(text, synonyms, default):
    normalized = re.sub("[ -]", "", (text or "").strip().lower())
    for keyword, hybrid_type in (("plugin", "Plug-in Hybrid"), ("hybrid", "Hybrid")):
        if keyword in normalized:
            return f"{hybrid_type} - {'Diesel' if 'diesel' in normalized else 'Petrol'}"
    return map_synonym(normalized, synonyms, default)


def rejection(row):
    for name in ("url", "brand", "model"):
        if clean_text(row.get(name)) is None:
            return f"missing_{name}"
    price = parse_danish_number(row.get("price"), r" kr\.")
    return (
        "unreadable_price"
        if price is None
        else "price_not_positive" if price <= 0 else None
    )


def clean_for_import(row):
    get = row.get

    def get_field(name):
        return get(get_source_column(name))

    def parse_int(text, units=INTEGER_UNITS_PATTERN):
        return as_int(
            parse_danish_number(re.sub(units, "", text or ""), INTEGER_UNITS_PATTERN)
        )

    def normalize_category(name, synonyms):
        text = get_field(name)
        return (
            None
            if text in BLANK[:3]
            else map_synonym(text.strip().lower(), synonyms, text.strip())
        )

    power = get("details_power_hp_nm")
    listing_date = parse_timestamp(get("listing_date"))
    car = {
        name: clean_text(get_field(name))
        for name in (*PASSTHROUGH_COLUMNS, "url", "source_url", "dealer_name")
    }
    car |= {name: parse_int(get_field(name)) for name in INTEGER_COLUMNS}
    car |= {
        name: as_float(parse_danish_number(get_field(name), r" kr\."))
        for name in ("price", "new_price")
    }
    for name in ("abs_brakes", "esp"):
        car[name] = parse_bool(
            (get_field(name) or "").strip().lower(), "ja yes true 1", "nej no false 0"
        )
    car["fuel_type"] = (
        None
        if get_field("fuel_type") in BLANK[:3]
        else fuel(get_field("fuel_type"), vocabulary.SINGLE_FUELS, "Petrol")
    )
    gearbox = get("details_geartype") or get_field("transmission")
    if gearbox in BLANK:
        car["transmission"] = {"Electricity": "Automatic"}.get(car["fuel_type"])
    else:
        car["transmission"] = map_synonym(
            gearbox.strip().lower(),
            {"Automatic": vocabulary.AUTOMATIC_GEARBOXES},
            "Manual",
        )
    city, zipcode, image = (
        clean_text(get(name))
        for name in ("seller_city", "seller_zipcode", "image_filename")
    )
    acceleration = first(
        get_field("acceleration"), get("attr_acceleration_0_100"), skip=BLANK
    )
    if listing_date and listing_date.tzinfo:
        listing_date = listing_date.astimezone(UTC).replace(tzinfo=None)
    return car | {
        "external_id": get("external_id") or car["url"],
        "mileage": parse_int(get_field("mileage"), " km"),
        "horsepower": extract_int_with_unit("hk", power)
        or parse_int(get("attr_power_hp")),
        "torque_nm": extract_int_with_unit("[nN][mM]", power),
        "engine_size": as_float(
            number(find(r"([0-9]+[.,][0-9]+)\s*[lL]", power), comma=True)
        ),
        "acceleration": as_float(number(acceleration, r"sek\.?|sec", comma=True)),
        "top_speed": parse_int(
            first(get_field("top_speed"), get("attr_top_speed_kmh"), skip=BLANK)
        ),
        "doors": car["doors"] if car["doors"] in (None, 0, 2, 3, 4, 5) else 4,
        "seats": 5,
        "weight": parse_int(
            first(get_field("weight"), get("attr_weight_kg"), skip=BLANK)
        ),
        "towing_capacity": parse_int(
            first(
                get_field("towing_capacity"), get_field("max_towing_weight"), skip=BLANK
            )
        ),
        "range_km": parse_int(get_field("range_km"), r"\(NEDC\)|\(WLTP\)|km"),
        "battery_capacity": as_float(
            number(get_field("battery_capacity"), "k[Ww]h", comma=True)
        ),
        "tank_capacity": parse_int(
            get_field("tank_capacity") or get("model_tankkapacitet"), "[lL]"
        ),
        "co2_emission": clean_text(
            get_field("co2_emission") or get("details_co2_udledning")
        ),
        "color": clean_text(first(get_field("color"), get("attr_color"), skip=BLANK)),
        "location": city and ", ".join(filter(None, (city, zipcode))),
        "image_path": image and f"images/{image}",
        "image_downloaded": image is not None,
        "listing_date": listing_date,
        "body_type": normalize_category("body_type", vocabulary.BODY_TYPES),
        "drive_type": normalize_category("drive_type", vocabulary.DRIVE_TYPES),
    }


def clean_for_upsert(row):
    def get_field(name):
        return cell(row.get(get_source_column(name)))

    def coalesce_int(*names):
        return first(*(as_exact_int(number(get_field(name))) for name in names))

    power = get_field("details_power_hp_nm")
    emission = get_field("details_co2_udledning")
    listing_date = parse_timestamp(get_field("listing_date"))
    car = {
        name: get_field(name)
        for name in (
            *PASSTHROUGH_COLUMNS,
            "external_id",
            "url",
            "source_url",
            "dealer_name",
        )
    }
    car |= {name: get_field(name) for name in ("fuel_type", "body_type", "drive_type")}
    car |= {name: coalesce_int(name) for name in (*INTEGER_COLUMNS, "range_km")}
    car |= {
        name: as_float(parse_danish_number(get_field(name), r"kr\."))
        for name in ("price", "new_price", "tax")
    }
    for name in ("abs_brakes", "esp"):
        car[name] = parse_bool(
            (get_field(name) or "").lower(), "true yes ja 1 t y", "false no nej 0 f n"
        )
    grams = find("([0-9]+)", emission)
    mileage = get_field("mileage_km_numeric") or re.sub(
        "km|[.,]", "", get_field("mileage") or ""
    )
    return car | {
        "mileage": as_exact_int(number(mileage)),
        "horsepower": first(
            extract_int_with_unit("HK", power), coalesce_int("attr_power_hp")
        ),
        "torque_nm": extract_int_with_unit("Nm", power),
        "acceleration": as_float(
            first(
                parse_danish_number(get_field("acceleration")),
                parse_danish_number(get_field("attr_acceleration_0_100")),
            )
        ),
        "battery_capacity": as_float(
            parse_danish_number(get_field("battery_capacity"))
        ),
        "top_speed": coalesce_int("top_speed", "attr_top_speed_kmh"),
        "weight": coalesce_int("weight", "attr_weight_kg"),
        "tank_capacity": coalesce_int("model_tankkapacitet"),
        "towing_capacity": as_exact_int(
            parse_danish_number(get_field("towing_capacity"))
        ),
        "transmission": get_field("details_geartype") or get_field("attr_gear_type"),
        "color": get_field("color") or get_field("attr_color"),
        "co2_emission": f"{grams} g/km" if grams else emission,
        "location": f"{get_field('seller_city') or ''} {get_field('seller_zipcode') or ''}".strip(),
        "image_path": get_field("image_filename")
        and "crawl/images/" + get_field("image_filename"),
        "image_downloaded": False,
        "listing_date": listing_date
        and listing_date.replace(tzinfo=None, microsecond=0),
        "seats": None,
        "engine_size": None,
    }


def legacy(row):
    def get_field(name):
        return row.get(get_source_column(name))

    def get_text(name):
        return first(clean_text(get_field(name)), None, skip=("None",))

    def round_to_one_decimal(value):
        with localcontext(prec=400):
            return (
                None
                if value is None
                else float(value.quantize(Decimal("0.1"), ROUND_HALF_EVEN))
            )

    int_columns = (
        *INTEGER_COLUMNS,
        "range_km",
        "top_speed",
        "weight",
        "tank_capacity",
        "towing_capacity",
    )
    car = {
        name: get_text(name) for name in (*PASSTHROUGH_COLUMNS, "color", "co2_emission")
    }
    car |= {name: as_int(number(get_field(name)), round) for name in int_columns}
    car |= {
        name: as_float(parse_danish_number(get_field(name), r" kr\."))
        for name in ("price", "new_price")
    }
    car |= {
        name: round_to_one_decimal(number(get_field(name)))
        for name in ("acceleration", "battery_capacity")
    }
    car |= {
        name: parse_bool(get_field(name), "True Ja ja", "False Nej nej")
        for name in ("abs_brakes", "esp")
    }
    for name, synonyms in (
        ("transmission", legacy_cleaning.TRANSMISSIONS),
        ("body_type", legacy_cleaning.BODY_TYPES),
        ("drive_type", legacy_cleaning.DRIVE_TYPES),
    ):
        car[name] = map_synonym(get_text(name), synonyms, get_text(name))
    car["fuel_type"] = fuel(
        get_text("fuel_type"), legacy_cleaning.SINGLE_FUELS, get_text("fuel_type")
    )
    if car["fuel_type"] == "Electricity" and car["transmission"] in (None, "-"):
        car["transmission"] = "Automatic"
    for group, name in enumerate(("horsepower", "torque_nm"), start=1):
        car[name] = as_int(
            find(
                r"([0-9]+)\s*hk[\s/]*([0-9]+)?\s*n",
                get_field("details_power_hp_nm"),
                group,
            )
        )
    return car | {
        "url": row["url"] or None,
        "source_url": row["url"] or None,
        "mileage": as_int(number(get_field("mileage"), r" km|\."), round),
        "engine_size": as_float(
            number(find("([0-9][.,][0-9])", row["variant"]), comma=True)
        ),
        "seats": 5,
        "location": None,
        "dealer_name": None,
    }
