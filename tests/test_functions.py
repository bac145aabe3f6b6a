"""Example-based tests for the Column expressions."""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from forecourt.functions import identity, numbers, text, times, urls, vocabulary


def evaluate(spark, column_fn, inputs):
    """Apply a Column function to each input and return a dict mapping inputs to results."""
    df = spark.range(1).select(F.explode(F.lit(list(inputs))).alias("input"))
    return dict(df.select("input", column_fn(F.col("input"))).collect())


def test_parses_danish_prices(spark):
    examples = {
        "38.900 kr.": 38900,
        "1.234,50 kr.": 1234.5,
        "38.900kr.": None,
        "nan": None,
    }
    assert (
        evaluate(
            spark, lambda price: numbers.parse_danish_decimal(price, " kr."), examples
        )
        == examples
    )


def test_parses_integers(spark):
    examples = {
        "180 km/t": 180,
        "1.345 kg": 1345,
        "-10,7": -10,
        "2021.0": 20210,
        "43 l": None,
    }
    assert evaluate(spark, numbers.whole_number, examples) == examples


def test_rounds_half_to_even(spark):
    examples = {"2.5": 2, "3.5": 4, "x": None, "3000000000": None}
    assert evaluate(spark, numbers.rounded_integer, examples) == examples


def test_clip_preserves_nulls(spark):
    examples = {1: 2, 3: 3, 9: 5, None: None}
    assert evaluate(spark, partial(numbers.clip, low=2, high=5), examples) == examples


def test_normalizes_fuel_types(spark):
    examples = {
        "El": "Electricity",
        "Benzin": "Petrol",
        "Plug-in hybrid Diesel": "Plug-in Hybrid - Diesel",
        "Hybrid Benzin": "Hybrid - Petrol",
        "-": "Petrol",
        "": None,
    }
    assert evaluate(spark, vocabulary.fuel_type, examples) == examples


def test_normalizes_body_types(spark):
    examples = {
        " ST.CAR\xa0": "Station Wagon",
        "COUPÉ": "Coupe",
        "Wagon": "Van",
        " Buggy": "Buggy",
    }
    normalize = partial(vocabulary.category_word, synonyms=vocabulary.BODY_TYPES)
    assert evaluate(spark, normalize, examples) == examples


def test_is_one_of_handles_quotes_and_backslashes(spark):
    examples = {"it's": True, "a\\": True, "its": False}
    assert (
        evaluate(spark, lambda value: text.is_one_of(value, "it's", "a\\"), examples)
        == examples
    )


def test_converts_timestamps_to_utc(spark):
    examples = {
        "2025-01-01T00:30:00+01:00": datetime(2024, 12, 31, 23, 30),
        "2025-01-01T00:30+02": datetime(2024, 12, 31, 22, 30),
        "2025-01-01T00:30:00-0045": datetime(2025, 1, 1, 1, 15),
        "2025-01-05": datetime(2025, 1, 5),
        "2025-01-05Z": None,
        "i går": None,
    }
    assert evaluate(spark, times.iso_utc_time, examples) == examples


def test_formats_durations(spark):
    examples = {42.2: "42s", 210.0: "3.5m", 4400.0: "1.2h", None: None}
    assert evaluate(spark, times.duration_text, examples) == examples


def test_extracts_listing_number_from_url(spark):
    examples = {"https://cars.example/ad/667//": "667", "667": "667", "/": ""}
    assert evaluate(spark, urls.listing_number, examples) == examples


def test_stable_ids_are_distinct_uuids(spark):
    ids = evaluate(spark, partial(identity.stable_id, "car"), ["1", "2", ""]).values()
    assert len(set(ids)) == 3
    assert {uuid.UUID(value).version for value in ids} == {3}
