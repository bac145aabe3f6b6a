"""Row-level features for the main price models. Each function returns one feature group."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.caching import built_once
from forecourt.functions.numbers import clip, flag, nan_as_null, parse_plain_decimal
from forecourt.functions.text import is_one_of

Columns = Mapping[str, Column]
Medians = Mapping[str, float | None]

# Brand tiers and best-selling colours, spelled as in the stored data.
PREMIUM_BRANDS = (
    "BMW",
    "Mercedes-Benz",
    "Audi",
    "Tesla",
    "Porsche",
    "Volvo",
    "Polestar",
    "Lexus",
    "Land Rover",
    "Jaguar",
    "Maserati",
    "Bentley",
    "Rolls-Royce",
    "Ferrari",
    "Lamborghini",
    "Aston Martin",
    "McLaren",
    "Alfa Romeo",
    "MINI",
    "DS",
)
ECONOMY_BRANDS = (
    "Dacia",
    "Suzuki",
    "Fiat",
    "Seat",
    "Skoda",
    "Kia",
    "Hyundai",
    "Toyota",
    "Honda",
    "Mazda",
    "Nissan",
    "Mitsubishi",
)
POPULAR_COLORS = (
    "Sort",
    "Hvid",
    "Grå",
    "Sølv",
    "Blå",
    "Rød",
    "Black",
    "White",
    "Grey",
    "Silver",
    "Blue",
    "Red",
)


def _vehicle_age(current_year: int) -> Column:
    return clip(current_year - F.col("year").cast("long"), 0, 50).cast("int")


@built_once
def age_mileage_brand(current_year: int) -> Columns:
    age = _vehicle_age(current_year)
    mileage = F.col("mileage")
    mileage_log = F.log1p(mileage)
    is_premium = flag(is_one_of("brand", *PREMIUM_BRANDS))
    return {
        "year": F.col("year"),
        "mileage": mileage,
        "age": age,
        "age_squared": age * age,
        "age_cubed": age * age * age,
        "mileage_log": mileage_log,
        "mileage_per_year": clip(mileage / (age + 1), high=100_000.0),
        "high_mileage": flag(mileage > 150_000),
        "low_mileage": flag(mileage < 50_000),
        "is_premium": is_premium,
        "is_economy": flag(is_one_of("brand", *ECONOMY_BRANDS)),
        "age_mileage_interaction": age * mileage_log,
        "premium_age": is_premium * age,
        "premium_mileage": is_premium * mileage_log,
    }


@built_once
def category_flags() -> Columns:
    fuel = F.col("fuel_type")
    body = F.col("body_type")
    conditions = {
        "is_electric": fuel == "Electricity",
        "is_diesel": fuel == "Diesel",
        "is_hybrid": fuel.contains("Hybrid"),
        "is_plugin": fuel.contains("Plug-in"),
        "is_automatic": F.col("transmission") == "Automatic",
        "is_suv": body == "SUV",
        "is_wagon": body.isin("Station Wagon", "Van"),
        "is_hatchback": body == "Hatchback",
        "is_awd": F.col("drive_type").rlike("(?i)All-Wheel|AWD|4WD"),
        "is_popular_color": is_one_of("color", *POPULAR_COLORS),
    }
    return {name: flag(condition) for name, condition in conditions.items()}


def power(medians: Medians, current_year: int) -> Columns:
    imputed_horsepower = F.coalesce(
        F.col("horsepower").cast("double"), F.lit(medians["horsepower"])
    )
    horsepower = clip(imputed_horsepower, 30.0, 1500.0)
    horsepower_per_year = horsepower / (_vehicle_age(current_year) + 1)
    return {
        "horsepower": horsepower,
        "horsepower_log": F.log1p(horsepower),
        "horsepower_per_year": horsepower_per_year,
        "hp_age_ratio": horsepower_per_year,
        "low_power": flag(horsepower < 100),
        "high_power": flag(horsepower > 200),
        "very_high_power": flag(horsepower > 300),
    }


@built_once
def new_price_and_battery() -> Columns:
    new_price = nan_as_null("new_price")
    battery = F.zeroifnull(nan_as_null("battery_capacity"))
    range_km = F.zeroifnull("range_km")
    return {
        "has_new_price": flag(new_price.isNotNull()),
        "new_price": F.zeroifnull(new_price),
        "battery_capacity": battery,
        "range_km": range_km,
        "has_ev_data": flag((battery > 0) | (range_km > 0)),
    }


def depreciation_ratio() -> Column:
    """Return the ratio of price to new price. For reporting only, as it leaks the target."""
    new_price = nan_as_null("new_price")
    return clip(
        F.when(new_price > 0, F.col("price") / new_price).otherwise(0.5), 0.01, 1.5
    )


@built_once
def gappy_inputs() -> Columns:
    """Return the inputs that need median imputation, as numeric columns."""
    numeric_cols = ("torque_nm", "engine_size", "acceleration", "top_speed", "weight")
    string_cols = ("fuel_consumption", "co2_emission", "periodic_tax")
    return {name: nan_as_null(name) for name in numeric_cols} | {
        name: parse_plain_decimal(name) for name in string_cols
    }


def imputed_features(medians: Medians) -> Columns:
    return {
        "doors": clip(F.coalesce("doors", F.lit(4)), 2, 5),
        "seats": clip(F.coalesce("seats", F.lit(5)), 2, 9),
        **{
            name: F.coalesce(value, F.lit(medians[name] or 0.0))
            for name, value in gappy_inputs().items()
        },
    }
