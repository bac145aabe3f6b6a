"""Reference implementations of the merge policies, applied row by row in file order."""

from itertools import groupby
from operator import itemgetter

from forecourt.settings import JOB_TIME
from tests.brute_force import cleaning

AUDIT_TIMESTAMPS = {"created_at": JOB_TIME, "updated_at": JOB_TIME}
BACKFILL_COLUMNS = f"""
    torque_nm engine_size gear_count cylinders airbags width length height load_capacity
    energy_consumption {cleaning.CHARGING_COLUMNS} co2_emission tank_capacity
    first_registration production_date category periodic_tax location
""".split()


def sort_rows(rows, order="row_no"):
    return sorted(rows, key=itemgetter(order))


def insert_cars(listings, cars, order="row_no"):
    existing_ids = {car["external_id"] for car in cars}
    inserted = {}
    for row in sort_rows(listings, order):
        if (
            not cleaning.rejection(row)
            and (car := cleaning.clean_for_import(row))["external_id"]
            not in existing_ids
        ):
            inserted.setdefault(
                car["external_id"],
                car | AUDIT_TIMESTAMPS | {"tax": None, order: row[order]},
            )
    return list(inserted.values())


def get_latest_captures(listings):
    cleaned = (
        cleaning.clean_for_upsert(row) | AUDIT_TIMESTAMPS | {"row_no": row["row_no"]}
        for row in sort_rows(listings)
    )
    get_required_values = itemgetter("external_id", "brand", "model", "price")
    return {
        car["external_id"]: car
        for car in cleaned
        if None not in get_required_values(car)
    }


def upsert_cars(listings, cars):
    batch = get_latest_captures(listings)
    existing_ids = {car["external_id"] for car in cars}
    new_cars = [car for key, car in batch.items() if key not in existing_ids]
    result = [car | {"stored_id": None, "action": "inserted"} for car in new_cars]
    for car in cars:
        updates = batch.get(car["external_id"], {})
        action = "updated" if updates else "kept"
        result.append(car | updates | {"stored_id": car["id"], "action": action})
    return result


def backfill_cars(listings, cars, only_gaps=False):
    latest_by_id = {
        row["external_id"]: row for row in sort_rows(listings) if row["external_id"]
    }
    result = []
    for car in cars:
        updates = {}
        if row := latest_by_id.get(car["external_id"]):
            cleaned = cleaning.clean_for_import(row) | {
                "co2_emission": cleaning.clean_text(row["details_co2_udledning"]),
                "tank_capacity": cleaning.as_int(
                    cleaning.parse_danish_number(
                        row["model_tankkapacitet"], cleaning.INTEGER_UNITS_PATTERN
                    )
                ),
            }
            updates = {
                name: cleaned[name]
                for name in BACKFILL_COLUMNS
                if not only_gaps or car[name] is None
            }
        filled_count = sum(value is not None for value in updates.values())
        result.append(
            car | updates | {"matched": row is not None, "filled_count": filled_count}
        )
    return result


def build_legacy_batch(listings):
    batch = {}
    for row in sort_rows(listings):
        car = cleaning.legacy(row)
        if car["brand"] and car["model"] and (car["price"] or 0) > 0:
            for name, low, high in (
                ("doors", 2, 5),
                ("battery_capacity", 0, 200),
                ("acceleration", 0, 50),
            ):
                if car[name] is not None and not low <= car[name] <= high:
                    car[name] = None
            batch.setdefault(car["url"], (row["row_no"], car))
    return batch


def update_cars_by_url(listings, cars):
    batch = {
        url: car
        for url, (_, car) in build_legacy_batch(listings).items()
        if url is not None
    }
    result = []
    for car in cars:
        updates = batch.get(car["url"], {})
        changed_count = sum(car[name] != value for name, value in updates.items())
        comparison = {
            "matched": bool(updates),
            "changed": changed_count > 0,
            "changed_count": changed_count,
        }
        result.append(
            car
            | updates
            | comparison
            | {"price_before": car["price"], "price_after": updates.get("price")}
        )
    return result


def get_import_outcomes(listings, cars):
    """Yield the import outcome of each record, in input order."""
    existing_ids = {car["external_id"] for car in cars}
    seen_ids = set()
    for row in listings:
        car = cleaning.clean_for_import(row)
        key = None if cleaning.rejection(row) else car["external_id"]
        skip_reasons = {
            "skipped": key is None,
            "already_stored": key in existing_ids,
            "repeated": key in seen_ids,
        }
        outcome = next(filter(skip_reasons.get, skip_reasons), "inserted")
        seen_ids.add(key)
        output_values = car if outcome == "inserted" else dict.fromkeys(car)
        yield output_values | {"outcome": outcome, "external_id": key}


def sync_cars(tables):
    cars = upsert_cars(
        tables.raw_listings, update_cars_by_url(tables.legacy_listings, tables.cars)
    )
    file_names = {file["file_name"] for file in tables.image_files}
    for car in backfill_cars(tables.raw_listings, cars):
        path = car["image_path"] or None
        if car["image_downloaded"] and not (path and path.split("/")[-1] in file_names):
            car |= {"image_downloaded": False, "image_path": path}
        expected_name = (
            None if car["external_id"] is None else f"{car['external_id']}.jpg"
        )
        if not car["image_downloaded"] and expected_name in file_names:
            car |= {"image_downloaded": True, "image_path": f"images/{expected_name}"}
        yield car


def build_price_periods(listings):
    captures, periods = {}, []
    for row in sort_rows(listings):
        car = cleaning.clean_for_import(row | {"listing_date": row["last_updated"]})
        if car["listing_date"] and not cleaning.rejection(row):
            captures[car["external_id"], car["listing_date"]] = car["price"]
    for (key, price), group in groupby(
        sorted(captures), lambda capture: (capture[0], captures[capture])
    ):
        timestamps = [timestamp for _, timestamp in group]
        period = {
            "period_no": 1,
            "valid_from": timestamps[0],
            "valid_to": None,
            "price_change": None,
        }
        if periods and (previous := periods[-1])["external_id"] == key:
            previous["valid_to"] = timestamps[0]
            period |= {
                "period_no": previous["period_no"] + 1,
                "price_change": price - previous["price"],
            }
        periods.append(
            period | {"external_id": key, "price": price, "captures": len(timestamps)}
        )
    return periods
