"""Test the site's value, label and column mappings.

Expected mappings are hard-coded here so they are independent of the library's lookup tables.
"""

import json

import pytest

from forecourt.functions.text import named
from forecourt.operators import cleaning, detail_pages
from forecourt.sources.warehouse import Warehouse
from tests.support.builders import detail_page
from tests.support.tables import Tables

IMPORT_MAPPINGS = {
    (
        "details_fuel_type",
        "fuel_type",
    ): """
        Electricity: El, electric, Electricity | Diesel: DIESEL | Petrol: Benzin, -
        | Hybrid - Petrol: Hybrid Benzin | Plug-in Hybrid - Diesel: Plug-in hybrid Diesel""",
    (
        "details_geartype",
        "transmission",
    ): """
        Automatic: Automatgear, automatic, Automatisk, auto, automat, A | Manual: Manuel, Ukendt""",
    ("model_body_type", "body_type"): """
        SUV: suv, CUV | Sedan: sedan | Station Wagon: Stationcar, station wagon, St.car
        | Hatchback: hatchback, Halvkombi, Mikro | Coupe: COUPÉ, coupe
        | Cabriolet: cabriolet, Kabrio | Van: Minibus, van, MPV, Kassevogn, Wagon
        | Pickup: pickup, Pick-up, 4x4 | Ladvogn: Ladvogn""",
    ("model_drive_type", "drive_type"): """
        Front-Wheel Drive: front-wheel drive, Forhjulstræk, FWD
        | Rear-Wheel Drive: rear-wheel drive, Baghjulstræk, RWD
        | All-Wheel Drive: all-wheel drive, Firehjulstræk, AWD, 4WD, 4x4""",
}
BULK_LOAD_MAPPINGS = {
    ("details_fuel_type", "fuel_type"): """
        Electricity: El, electric, electricity, Elektricitet | Petrol: Benzin, petrol, Gasoline
        | Diesel: diesel | Brint: Brint""",
    ("details_transmission_type", "transmission"): """
        Automatic: Automatgear, Automatisk, Auto, Automat | Manual: Manuel, Manuell, Manuelt
        | auto: auto""",
    ("model_body_type", "body_type"): """
        SUV: Suv, Cuv, CUV | Station Wagon: Stationcar, Station wagon, Stasjonsvogn, St.car
        | Hatchback: Halvkombi, Mikro | Coupe: Coupé | Cabriolet: Kabrio
        | Van: Minibus, MPV, Varevogn, Kassevogn, Wagon | Pickup: Pick-up, 4x4""",
    (
        "model_drive_type",
        "drive_type",
    ): """
        Front-Wheel Drive: Forhjulstræk, Forhjulsdrift, FWD, Front-wheel drive
        | Rear-Wheel Drive: Baghjulstræk, Bakhjulsdrift, RWD, Rear-wheel drive
        | All-Wheel Drive: Firehjulstræk, Firehjulsdrift, AWD, 4WD, 4x4, All-wheel drive""",
}
STUDY_MAPPINGS = {
    ("details_fuel_type", "fuel_type"): """
        Electric: El | Petrol: Benzin | Hybrid: Hybrid Benzin, Hybrid Diesel
        | Plugin-Hybrid: Plug-in hybrid Benzin, Plug-in hybrid Diesel | el: el""",
    ("details_transmission_type", "transmission"): """
        Automatic: Automatisk, Automatgear | Manual: Manuel""",
    ("model_body_type", "body_type"): """
        SUV: CUV | Hatchback: Mikro, Halvkombi | Wagon: St.car | Van: MPV
        | Convertible: Cabriolet | Sedan: Personbil""",
    ("model_drive_type", "drive_type"): """
        FWD: Forhjulstræk | RWD: Baghjulstræk | AWD: Firehjulstræk, 4WD""",
}

# Fields of a synthetic listing page: (label, display value, target column, expected value).
DETAIL_CASES = [
    ("Modelår", "2019", "model_year", 2019),
    ("1. registrering", "3/2019", "first_registration", "3/2019"),
    ("Produceret", "2018", "production_date", "2018"),
    ("Kilometertal", "115.000 km", "mileage", 115_000),
    ("Drivmiddel", "Diesel", "fuel_type", "Diesel"),
    ("Rækkevidde", "441 km (WLTP)", "range_km", 441),
    ("Batterikapacitet", "14,5 kWh", "battery_capacity", 14.5),
    ("Energiforbrug", "171", "energy_consumption", 171),
    ("Hjemmeopladning AC", "11 kW", "home_charging_ac", "11 kW"),
    ("Hurtig opladning DC", "100 kW", "fast_charging_dc", "100 kW"),
    ("Opladningstid DC 10-80%", "31 min", "charging_time_dc", "31 min"),
    ("Periodisk afgift", "840 kr.", "periodic_tax", "840 kr."),
    ("Ydelse", "116 hk/190 nm", "torque_nm", 190),
    ("Acceleration", "10,7 sek.", "acceleration", 10.7),
    ("Tophastighed", "188 km/t", "top_speed", 188),
    ("Trækvægt", "1.300 kg", "towing_capacity", 1300),
    ("Farve", "Blå", "color", "Blå"),
    ("Brændstofforbrug", "21 km/l", "fuel_consumption", "21 km/l"),
    ("CO2-udledning", "120 g/km", "co2_emission", "120 g/km"),
    ("Euronorm", "6d", "euro_norm", "6d"),
    ("Gearkasse", "Automatisk", "transmission", "Automatic"),
    ("Antal gear", "7", "gear_count", 7),
]
MODEL_INFORMATION_CASES = [
    ("Nypris", "250.000 kr.", "new_price", 250_000),
    ("Kategori", "Personbil", "category", "Personbil"),
    ("Type", "St.car", "body_type", "Station Wagon"),
    ("Bagagerumsstørrelse", "380", "trunk_size", 380),
    ("Vægt", "1.345 kg", "weight", 1345),
    ("Bredde", "179 cm", "width", 179),
    ("Længde", "426 cm", "length", 426),
    ("Højde", "145 cm", "height", 145),
    ("Lasteevne", "505 kg", "load_capacity", 505),
    ("Max. trækvægt m/bremse", "1.500 kg", "max_towing_weight", 1500),
    ("Trækhjul", "Baghjulstræk", "drive_type", "Rear-Wheel Drive"),
    ("ABS-bremser", "Ja", "abs_brakes", True),
    ("ESP", "Nej", "esp", False),
    ("Airbags", "8", "airbags", 8),
    ("Døre", "3", "doors", 3),
    ("Cylindre", "4", "cylinders", 4),
    ("Tankstørrelse", "43 l", "tank_capacity", 43),
]
TRACKING_COLUMN_MAPPINGS = """
    vehicle_history_registration_date registration_date
    vehicle_history_kilometers_driven mileage_km_numeric
    vehicle_model_year attr_model_year
    vehicle_model_fuel_type attr_fuel_type
    vehicle_model_gear_type attr_gear_type
    vehicle_model_weight attr_weight_kg
    vehicle_model_effect attr_power_hp
    vehicle_model_acc_0_to_100_kmh attr_acceleration_0_100
    vehicle_model_top_speed attr_top_speed_kmh
    vehicle_color_name attr_color
"""


def test_every_page_label_maps_to_expected_column(spark, tmp_path):
    sections = {"details": DETAIL_CASES, "modelInformation": MODEL_INFORMATION_CASES}
    vehicle = {
        section: [
            {"name": label, "displayValue": display_value}
            for label, display_value, _, _ in cases
        ]
        for section, cases in sections.items()
    }
    # Set each tracking attribute's value to the name of its target column.
    tracking_attrs = dict(
        line.split() for line in TRACKING_COLUMN_MAPPINGS.strip().splitlines()
    )
    tracking = {"gtm": {"dataLayer": {"a": {"attr": tracking_attrs}}}}
    html = f"var _props = {json.dumps({'listing': {'vehicle': vehicle}, 'tracking': tracking})};"
    input_tables = Tables.write(tmp_path, detail_pages=[detail_page(1, 1, html)])

    flattened_df = detail_pages.flatten_pages(
        Warehouse(spark, input_tables.dir).read("detail_pages")
    )
    assert list(flattened_df.select(*tracking_attrs.values()).first()) == list(
        tracking_attrs.values()
    )
    expected = {
        column: value for _, _, column, value in DETAIL_CASES + MODEL_INFORMATION_CASES
    }
    cleaned_df = flattened_df.select(named(cleaning.car_columns())).select(*expected)
    assert cleaned_df.first().asDict() == expected
