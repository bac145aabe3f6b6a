"""Reference implementations of the crawl jobs as plain loops over pages."""

from collections import Counter
from itertools import takewhile
from operator import itemgetter

from tests.brute_force.cleaning import clean_for_import, rejection
from tests.brute_force.loads import sort_rows, insert_cars
from tests.brute_force.pages import extract_links, deduplicate_pages

SEARCH_URL_TEMPLATE = (
    "https://cars.example/search?fuel={fuel}&pricefrom={price_from}&priceto={price_to}"
    "&yearfrom={year_from}&yearto={year_to}"
)
CHECKPOINT_SORT_KEY = itemgetter("saved_at", "checkpoint_id")


def get_latest_pages(pages, *key_columns):
    return {
        itemgetter(*key_columns)(page): page
        for page in sorted(pages, key=itemgetter("page_id"))
    }


def saved(tables, run_id, phase, column):
    checkpoints = [
        row
        for row in tables.crawl_checkpoints
        if (row["run_id"], row["phase"]) == (run_id, phase)
    ]
    return set(checkpoints and max(checkpoints, key=CHECKPOINT_SORT_KEY)[column] or [])


def plan():
    price_bounds = [
        -1,
        25000,
        50000,
        75000,
        100000,
        150000,
        200000,
        300000,
        500000,
        1000000,
        5000000,
    ]
    rows = [
        {
            "year_from": year,
            "year_to": year_to,
            "fuel": fuel,
            "price_from": low + 1,
            "price_to": high,
        }
        for year in (1980, 1985, 1990, 1995, *range(2000, 2026))
        for year_to in [year + 4 if year < 2000 else year]
        for fuel in (1, 2, 3, 6, 8, 11, 12)
        if fuel < 3 or year >= 2008
        for low, high in zip(price_bounds, price_bounds[1:])
    ]
    return [
        row | {"combo_no": combo_no, "url": SEARCH_URL_TEMPLATE.format(**row)}
        for combo_no, row in enumerate(rows)
    ]


def plan_status(tables):
    run_ids = {row["run_id"] for row in tables.crawl_checkpoints}
    completed_counts = Counter(
        combo_no
        for run_id in run_ids
        for combo_no in saved(tables, run_id, "links", "completed_combos")
    )
    page_counts = Counter(
        page["combo_no"]
        for page in deduplicate_pages(tables.search_pages)
        if page["kind"] == "filter"
    )
    return [
        row
        | {
            "runs_completed": completed_counts[row["combo_no"]],
            "pages_landed": page_counts[row["combo_no"]],
        }
        for row in plan()
    ]


def _paginate_searches(tables):
    """Yield the links and the next page to fetch, if any, for each run's unfinished searches."""
    pages = get_latest_pages(
        (p for p in tables.search_pages if p["kind"] == "filter"),
        "run_id",
        "combo_no",
        "page_no",
    )
    for run_id in {run_id for run_id, _, _ in pages}:
        for combo_no in sorted(
            set(range(1500)) - saved(tables, run_id, "links", "completed_combos")
        ):
            links, next_page = [], 1
            while (run_id, combo_no, next_page) in pages:
                page_links = extract_links(pages[run_id, combo_no, next_page])
                links += page_links
                next_page = (
                    next_page + 1 if len(page_links) >= 30 and next_page < 100 else None
                )
            yield run_id, combo_no, links, next_page


def fetch_worklist(tables):
    urls = [row["url"] for row in plan()]
    return [
        {
            "run_id": run_id,
            "combo_no": combo_no,
            "page_no": page_no,
            "url": urls[combo_no] + (f"&page={page_no}" if page_no > 1 else ""),
        }
        for run_id, combo_no, _, page_no in _paginate_searches(tables)
        if page_no
    ]


def collected_links(tables):
    unique_links = {}
    for run_id, _, links, _ in _paginate_searches(tables):
        seen_uris = saved(tables, run_id, "links", "seen_uris") if links else ()
        for link in links:
            if link["uri"] not in seen_uris:
                unique_links.setdefault((run_id, link["uri"]), link)
    return list(unique_links.values())


def _filter_unprocessed_links(tables, links):
    processed_ids = {
        run_id: saved(tables, run_id, "details", "processed_ids")
        for run_id in {link["run_id"] for link in links}
    }
    return [
        link
        for link in links
        if link["external_id"] not in processed_ids[link["run_id"]]
    ]


def crawl_progress(tables):
    link_counts = Counter(link["run_id"] for link in tables.listing_links)
    baselines, rows = {}, []
    for row in sorted(tables.crawl_checkpoints, key=CHECKPOINT_SORT_KEY):
        if row["phase"] not in ("links", "details"):
            continue
        column, total = (
            ("completed_combos", 1500)
            if row["phase"] == "links"
            else ("processed_ids", link_counts[row["run_id"]])
        )
        done = len(row[column] or [])
        started_at, done_at_start = baselines.setdefault(
            (row["run_id"], row["phase"]), (row["saved_at"], done)
        )
        eta, eta_text = None, "calculating..."
        if done > done_at_start:
            eta = (
                (row["saved_at"] - started_at).total_seconds()
                / (done - done_at_start)
                * (total - done)
            )
            unit_seconds, suffix, digits = (
                (1, "s", 0)
                if eta < 60
                else (60, "m", 1) if eta < 3600 else (3600, "h", 1)
            )
            eta_text = f"{eta / unit_seconds * (1 + 1e-12):.{digits}f}{suffix}"
        percent = 100 * done // total if total else None
        rows.append(
            row
            | {
                "done": done,
                "total": total,
                "percent_done": percent,
                "eta_seconds": eta,
                "eta_text": eta_text,
            }
        )
    return rows


def scan_feeds(tables):
    existing_ids = {car["external_id"] for car in tables.cars}
    pages = get_latest_pages(
        (page for page in tables.search_pages if page["kind"] == "feed"),
        "run_id",
        "page_no",
    )
    for run_id in sorted({run_id for run_id, _ in pages}):
        scanned_links, page_no, stop_reasons = [], 0, []
        while not stop_reasons:
            page_no += 1
            links = (
                extract_links(pages[run_id, page_no])
                if (run_id, page_no) in pages
                else []
            )
            scanned_links += links
            known_streak = len(
                list(
                    takewhile(
                        lambda link: link["external_id"] in existing_ids,
                        reversed(scanned_links),
                    )
                )
            )
            stop_conditions = {
                "no_links": not links,
                "caught_up": known_streak >= 60,
                "short_page": len(links) < 30,
            }
            stop_reasons = [
                reason
                for reason, is_met in (
                    stop_conditions | {"page_limit": page_no == 200}
                ).items()
                if is_met
            ]
        new_links = [
            link for link in scanned_links if link["external_id"] not in existing_ids
        ]
        totals = {
            "links_read": len(scanned_links),
            "new_links": len(new_links),
            "known_streak": known_streak,
        }
        yield {
            "run_id": run_id,
            "stop_page": page_no,
            "reason": stop_reasons[0],
            **totals,
            "new": new_links,
        }


def new_listings(tables):
    return [
        link | {"new_no": new_no, "within_cap": new_no <= 10}
        for scan in scan_feeds(tables)
        for new_no, link in enumerate(scan["new"], start=1)
    ]
