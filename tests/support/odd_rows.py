"""Synthetic edge-case and malformed rows to append to the sample tables."""

from itertools import count
from math import inf, nan

from forecourt.sources.schemas import INPUT_TABLES, LEGACY_COLUMNS, LISTING_COLUMNS
from tests.support.builders import (
    ad_url,
    at,
    car,
    detail_html,
    detail_page,
    feed_html,
    filter_html,
    listing,
    prediction,
    search_page,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "-",
    "-\xa0",
    "nan",
    " NAN\t",
    "None",
    "　x ",
    "🚗",
    "Ø",
    'a "quoted", word\\',
    "line\r\nbreak\r",
    "semi;colon|bar|",
    "0",
    "-5",
    "+7",
    "1",
    "6",
    ".5",
    "5.",
    ".",
    "2.5",
    "3.5",
    "7.25",
    "7.35",
    "2021.0",
    "1.2.3",
    "1e3",
    "5f",
    "1.0d",
    "1_000",
    "inf",
    "Infinity",
    "0x1F",
    "٣",
    "12\n",
    "\xa012",
    "2147483647",
    "2147483648",
    "-2147483649",
    "9" * 30,
    "9" * 400,
    "1.234,50 kr.",
    "38.900kr.",
    "38.900\xa0kr.",
    "-1 kr.",
    "115.000 km",
    "1.345 kg",
    "10,7",
    "180 km/t",
    "441 km (WLTP)",
    "43 l",
    "14,0 kWh",
    "10.7 sec",
    "14,7 sek.",
    "380 liter",
    "A+",
    "178 hk/230 nm",
    "50 hk/-",
    "0 hk/0 nm",
    "60 HK / 44 kW / 120 Nm",
    "1,6\xa0L 90\xa0hk n",
    "2.0l",
    "99999999999 hk/99999999999 nm",
    "9/2024",
    "El",
    " e-l ",
    "Elektricitet",
    "DIESEL",
    "Plug-in hybrid Diesel",
    "Hybrid Benzin",
    "Brint",
    " AUTO ",
    "Automatgear",
    "Manuelt",
    "COUPÉ",
    "Coupé",
    "St.car",
    "4x4",
    "FIREHJULSTRÆK",
    "4WD",
    "Ja",
    " ja ",
    "NEJ",
    "t",
    "False",
    "måske",
    "2025-03-30",
    "2025-03-30T02:30:00",
    "2025-03-30 02:30",
    " 2025-06-01T12:00:00.250Z ",
    "2025-01-01T00:30:00.9+01:00",
    "2025-12-31T23:30:00-0530",
    "2025-02-30T08:00:00Z",
    "2025",
    "now",
]

MALFORMED_PAGES = [
    None,
    "<html>Checking your browser</html>",
    "var _props = {};",
    'var _props = {"listing": {"externalId": 1}',
    'var _props = {"listing": {"description": "a };"}};',
    'var _props = {"listing": {"externalId": 1}} {};',
    'var _props = {"listing": {}}, {};',
    'var _props = {"unread": {"a" 1}, "listing": {"externalId": 1}};',
    "var _props = {'listing': {}};",
    'var _props = {"listing": {"description": "bad \\x escape"}};',
    'var _props = {"unread": [' + "{}," * 20_000 + "{}]};",
    'var _props = {"listing": {"externalId": 1, "externalId": 2, "canonicalUrl": ""}};',
    'var _props = {"listing": {"price": "on request", "seller": {"name": 7}, "vehicle": null}};',
]

KNOWN_LISTING_NUMBERS = range(500, 570)


def _make_export_rows(rows, columns):
    row_nos = count(10_000)
    base_rows = [
        listing(row_no, row_no, **dict.fromkeys(columns, text) | overrides)
        for text in EDGE_CASE_TEXTS
        for row_no in [next(row_nos)]
        for overrides in [
            {
                "url": ad_url(row_no),
                "brand": "Kia",
                "model": "Rio",
                "price": "84.900 kr.",
            }
        ]
    ]
    edge_case_rows = [row | {"external_id": str(row["row_no"])} for row in base_rows]
    for name in ("external_id", "url", "brand", "model", "price"):
        edge_case_rows += [
            listing(n, n) | {name: text}
            for text, n in zip(EDGE_CASE_TEXTS[:20], row_nos)
        ]
    hot_key_rows = [
        listing(next(row_nos), 500, price=f"{n}.000 kr.")
        for n in range((len(rows) + len(edge_case_rows)) // 2)
    ]
    return rows + edge_case_rows + hot_key_rows


def _make_cars():
    edge_case_values = [
        *({"price": price} for price in (None, nan, 10_000.0, 5_000_000.0, -1.0)),
        *({"new_price": price} for price in (nan, 0.0, -5.0, 1.0)),
        *({"mileage": mileage} for mileage in (-1, 0, 799_999, 800_000)),
        {"year": 2026, "horsepower": 0, "doors": 0, "seats": 1},
        {"year": 1980, "model_year": 1990, "doors": 9, "seats": 12, "horsepower": 2000},
        {"acceleration": nan, "battery_capacity": nan, "engine_size": nan},
        {
            "acceleration": 50.5,
            "battery_capacity": -0.5,
            "fuel_consumption": " 17.5\xa0",
        },
        {
            "brand": "",
            "model": None,
            "fuel_type": "",
            "body_type": "Suv",
            "drive_type": "a`wd.4wd",
        },
        {"brand": "Ørn", "model": "missing", "color": "🚗", "periodic_tax": "1e3"},
        {"external_id": None, "url": None, "image_downloaded": True, "image_path": ""},
        {
            "external_id": "",
            "url": "",
            "image_downloaded": True,
            "image_path": "images/",
        },
        {"external_id": "9" * 20, "url": None},
        {"external_id": "501", "image_downloaded": True, "image_path": "old/gone.jpg"},
        {"external_id": "501", "image_downloaded": True},
    ]
    edge_case_rows = [
        car(number, **values)
        for number, values in enumerate(edge_case_values, start=100)
    ]
    matched_rows = [
        car(number)
        for number in (
            *KNOWN_LISTING_NUMBERS,
            *range(10_000, 10_000 + len(EDGE_CASE_TEXTS), 2),
        )
    ]
    hot_key_rows = [
        car(500, id=f"copy-{n}", price=20_000.0 + 977 * n, mileage=1000 * n)
        for n in range(150)
    ]
    return edge_case_rows + matched_rows + hot_key_rows


def _make_search_pages():
    def full_page(start):
        return range(start, start + 30)

    known_numbers = list(KNOWN_LISTING_NUMBERS)
    edge_case_items = [
        {
            "url": ad_url(900) + "//",
            "image": ["https://other.example/a", "https://img.cars.example/b"],
        },
        {"url": ad_url(901), "image": "https://img.cars.example/alone"},
        {"url": ad_url(902), "image": [None, "https://img.cars.example/c"]},
        {"url": ""},
        {},
        903,
        903,
        904,
        905,
    ]
    feeds_by_run = {
        901: [
            feed_html([900, *known_numbers[:29]]),
            feed_html(known_numbers[:30]),
            feed_html(known_numbers[:30]),
            feed_html([906]),
        ],
        902: [feed_html(full_page(2000)), None, feed_html([907])],
        903: [
            '<script type="application/ld+json">{"@type": "Car"}</script>'
            + feed_html(edge_case_items)
        ],
        904: [feed_html(full_page(3000))] * 201,
        905: [feed_html([908]).replace("]}", "]}}")],
        906: [
            feed_html(known_numbers[:30]),
            feed_html([*known_numbers[:29], 909]),
            feed_html([]),
        ],
    }
    media = [
        {"mediaType": "picture", "url": "no"},
        {"mediaType": "Picture", "url": "yes"},
    ]
    edge_case_listings = [
        {"uri": ad_url(902) + "/", "media": media},
        {"uri": ""},
        {"uri": ad_url(903), "media": "x"},
    ]
    searches_by_combo = {
        0: [filter_html(full_page(4000))] * 99
        + [filter_html(full_page(4030)), filter_html([4100])],
        1: [filter_html(full_page(880)), filter_html([904, 4000]), filter_html([4101])],
        2: [
            filter_html(
                {"facets": []},
                {"listings": edge_case_listings, "pagination": {"totalCount": 3}},
            )
        ],
        3: [filter_html([], [4102])],
        4: [filter_html([4103])],
        5: [filter_html(full_page(4200))],
    }
    page_ids = count(100_000)
    pages = [search_page(next(page_ids), 901, 1, feed_html([910]))]
    pages += [
        search_page(next(page_ids), run_id, page_no, html)
        for run_id in feeds_by_run
        for page_no, html in enumerate(feeds_by_run[run_id], 1)
    ]
    pages += [
        search_page(next(page_ids), 910, page_no, html, combo_no)
        for combo_no in searches_by_combo
        for page_no, html in enumerate(searches_by_combo[combo_no], 1)
    ]
    pages += [
        search_page(next(page_ids), 907, 2, feed_html([911])),
        search_page(next(page_ids), 908, 0, feed_html([912])),
        search_page(next(page_ids), 910, 3, filter_html([4104]), combo_no=5),
        search_page(next(page_ids), 910, 1, filter_html([4105]), kind="filter"),
    ]
    return pages + pages[1:12]


def _make_detail_pages():
    attributes = [
        *(
            {"name": name, "displayValue": name}
            for name in (" Modelår: ", "CO2-udledning", "CO2 udledning")
        ),
        *({"name": "FARVE", "displayValue": colour} for colour in ("Rød", "Blå")),
        {"displayValue": 5},
        {"name": "Dæk: mønster, mm"},
        {"name": "Gear", "displayValue": None},
    ]
    equipment = ["ABS", {"value": "ESP"}, {"value": 5}, {"id": 1}, 7, None, ""]
    pages = [
        detail_page(200_001, 900, detail_html(900, price="1 kr.")),
        detail_page(
            200_002,
            900,
            detail_html(
                "900",
                details=attributes,
                modelInformation=attributes,
                equipment=equipment,
            ),
        ),
        detail_page(200_003, 901, detail_html(900)),
        detail_page(200_004, 902, detail_html(None, make=" Kia\xa0", variant=None)),
        detail_page(200_005, 903, detail_html(500)),
        detail_page(200_006, 904, detail_html(904, price="Ring for pris")),
        detail_page(200_007, 905, detail_html(905)),
    ]
    pages += [
        detail_page(200_010 + n, 905, html, run_id=901)
        for n, html in enumerate(reversed(MALFORMED_PAGES))
    ]
    return pages + [pages[1]] * 40


def _make_checkpoints():
    checkpoints = [
        (910, "links", at(0), {"completed_combos": [1], "seen_uris": None}),
        (
            910,
            "links",
            at(45),
            {"completed_combos": [4, 4, None], "seen_uris": [ad_url(4001), None]},
        ),
        (910, "links", at(0), {"completed_combos": None}),
        (910, "details", at(0), {"processed_ids": []}),
        (910, "details", at(0.4), {"processed_ids": ["905"]}),
        (911, "details", at(0), {"processed_ids": ["1"]}),
        (911, "details", at(70), {"processed_ids": ["1", "1"]}),
        (911, "other", at(0), {}),
    ]
    return [
        {
            "checkpoint_id": 9000 + n,
            "run_id": run_id,
            "phase": phase,
            "saved_at": saved_at,
            **state,
        }
        for n, (run_id, phase, saved_at, state) in enumerate(checkpoints)
    ]


def _make_predictions(latest_run_id):
    rows = [
        *(
            prediction(latest_run_id, "Flat", n, 0.1, 0.1, sample_prices=[0.1] * 3)
            for n in range(3)
        ),
        *(
            prediction(
                latest_run_id, "Free", n, 0.0, 5.0 * n, sample_prices=[None, nan, inf]
            )
            for n in range(3)
        ),
        *(
            prediction(
                latest_run_id,
                "Ridge",
                f"odd-{price}",
                price,
                1e9,
                sample_prices=[1e6, 0.0],
            )
            for price in (-9.0, nan, None)
        ),
        prediction(
            latest_run_id,
            "Untested",
            1,
            5.0,
            6.0,
            split="train",
            sample_prices=[7.0, None],
        ),
        prediction(latest_run_id + 1, "Diverged", 1, 5.0, inf, sample_prices=[]),
    ]
    return rows * 3


def with_edge_case_rows(sample):
    """Return all sample tables, keyed by name, with the edge-case rows appended."""
    links = [
        {
            "row_no": 9000 + n,
            "run_id": 910,
            "uri": ad_url(number),
            "external_id": str(number),
            "image_url": url,
        }
        for n, (number, url) in enumerate(
            [(900, None), (900, ""), (902, "x"), (905, "y"), (999, "z")] * 9
        )
    ]
    logs = [
        {"id": run_id, "source_name": source, "success": success, "started_at": at(0)}
        for run_id, source, success in [
            (900, "odd", True),
            (901, "odd", True),
            (902, "odd", None),
            (903, "Odd", False),
        ]
    ]
    image_files = [
        {"file_name": name, "size_bytes": 0, "modified_at": at(0)}
        for name in ("501.jpg", "502.JPG", "902.jpg", "905.jpg")
    ]
    extra_rows = {
        "cars": _make_cars(),
        "search_pages": _make_search_pages(),
        "detail_pages": _make_detail_pages(),
        "crawl_checkpoints": _make_checkpoints(),
        "listing_links": links,
        "scraping_logs": logs,
        "image_files": image_files,
        "model_predictions": _make_predictions(
            max(row["run_id"] for row in sample.model_predictions)
        ),
    }
    return {
        name: getattr(sample, name) + extra_rows.get(name, []) for name in INPUT_TABLES
    } | {
        "raw_listings": _make_export_rows(sample.raw_listings, LISTING_COLUMNS),
        "legacy_listings": _make_export_rows(sample.legacy_listings, LEGACY_COLUMNS),
    }
