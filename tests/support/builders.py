"""Builders for synthetic test listings, cars and pages. None of the data is real."""

import json
from datetime import datetime, timedelta

START = datetime(2025, 3, 30, 1, 30)


def at(minutes):
    """Return a timestamp near the spring DST transition, to expose time zone bugs."""
    return START + timedelta(minutes=minutes)


def ad_url(number):
    return f"https://cars.example/ad/{number}"


def listing(row_no, number, **texts):
    defaults = {
        "url": ad_url(number),
        "brand": "Kia",
        "model": "Rio",
        "price": "84.900 kr.",
    }
    return {"row_no": row_no, "external_id": str(number), **defaults, **texts}


def car(number, **values):
    defaults = {
        "brand": "Kia",
        "model": "Rio",
        "price": 90_000.0,
        "year": 2020,
        "mileage": 60_000,
    }
    return {
        "id": f"car-{number}",
        "external_id": str(number),
        "url": ad_url(number),
        **defaults,
        **values,
    }


def feed_html(items):
    """Build feed page HTML. Each item is a listing number or a prebuilt entry."""
    entries = [
        {"url": ad_url(item)} if isinstance(item, int) else item for item in items
    ]
    payload = json.dumps({"@type": "ItemList", "itemListElement": entries})
    return f'<script type="application/ld+json">{payload}</script>'


def filter_html(*query_results):
    """Build search page HTML. Each result is a sequence of listing numbers or a prebuilt data dict."""
    data = [
        r if isinstance(r, dict) else {"listings": [{"uri": ad_url(n)} for n in r]}
        for r in query_results
    ]
    state = {
        "dehydratedState": {"queries": [{"state": {"data": entry}} for entry in data]}
    }
    payload = json.dumps({"props": {"pageProps": state}})
    return f'<script id="__NEXT_DATA__" type="application/json">{payload}</script>'


def search_page(page_id, run_id, page_no, html, combo_no=None, kind=None):
    kind = kind or ("feed" if combo_no is None else "filter")
    page_key = {
        "run_id": run_id,
        "kind": kind,
        "combo_no": combo_no,
        "page_no": page_no,
    }
    return {
        "page_id": page_id,
        **page_key,
        "url": "https://cars.example/search",
        "fetched_at": at(0),
        "html": html,
    }


def detail_html(number, price="84.900 kr.", **vehicle):
    listing_fields = {"externalId": number, "price": {"displayValue": price}}
    props = {
        "listing": {
            **listing_fields,
            "vehicle": {"make": "Kia", "model": "Rio", **vehicle},
        }
    }
    return f"<script>var _props = {json.dumps(props)};</script>"


def detail_page(page_id, number, html, run_id=1):
    return {
        "page_id": page_id,
        "run_id": run_id,
        "url": ad_url(number),
        "fetched_at": at(page_id % 100),
        "html": html,
    }


def prediction(
    run_id, model_name, number, actual, predicted, split="test", **overrides
):
    prices = {"actual_price": actual, "predicted_price": predicted}
    key = {"run_id": run_id, "model_name": model_name, "external_id": str(number)}
    return {**key, "split": split, **prices, "scored_at": at(0), **overrides}
