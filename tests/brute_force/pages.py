"""Reference parsers for search and listing pages, using the standard library's JSON parser."""

import json
import re
from forecourt.operators.detail_pages import TRACKING_COLUMN_KEYS


def deduplicate_pages(pages):
    return list({page["page_id"]: page for page in pages}.values())


def loads(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def get_by_path(node, path):
    for key in path.split("."):
        node = node.get(key) if isinstance(node, dict) else None
    return node


def items(node, path):
    value = get_by_path(node, path)
    return value if isinstance(value, list) else []


def get_text_by_path(node, path, default=None):
    value = get_by_path(node, path)
    return default if value is None else str(value)


def _extract_scripts(html, opening_tag):
    return [
        part.partition("</script>")[0]
        for part in (html or "").split(opening_tag)[1:]
        if "</script>" in part
    ]


def _parse_filter_entries(html):
    scripts = _extract_scripts(
        html, '<script id="__NEXT_DATA__" type="application/json">'
    )
    queries = (
        items(loads(scripts[0]), "props.pageProps.dehydratedState.queries")
        if scripts
        else []
    )
    listings_query = next(
        (
            query
            for query in queries
            if get_by_path(query, "state.data.listings") is not None
        ),
        None,
    )
    for entry in items(listings_query, "state.data.listings"):
        image_urls = [
            media.get("url")
            for media in items(entry, "media")
            if media.get("mediaType") == "Picture"
        ]
        yield entry.get("uri"), image_urls, get_by_path(
            listings_query, "state.data.pagination.totalCount"
        ) or 0


def _parse_feed_entries(html):
    scripts = _extract_scripts(html, '<script type="application/ld+json">')
    item_lists = [
        text
        for text in scripts
        if "<" not in text and re.search(r'"@type"\s*:\s*"ItemList"', text)
    ]
    for entry in items(loads(item_lists[0]), "itemListElement") if item_lists else []:
        yield (
            entry.get("url"),
            [url for url in items(entry, "image") if "img.cars.example" in str(url)],
            None,
        )


def extract_links(page):
    entries = (
        _parse_filter_entries if page["kind"] == "filter" else _parse_feed_entries
    )(page["html"])
    return [
        page
        | {
            "link_no": link_no,
            "uri": uri,
            "external_id": re.search("([^/]*)/*$", uri).group(1),
        }
        | {
            "image_url": (image_urls and image_urls[0]) or "",
            "total_count": total_count,
        }
        for link_no, (uri, image_urls, total_count) in enumerate(
            (entry for entry in entries if entry[0]), start=1
        )
    ]


def extract_all_links(pages, kind):
    return [
        link
        for page in deduplicate_pages(pages)
        if page["kind"] == kind
        for link in extract_links(page)
    ]


def _parse_page_data(page):
    if page["html"] is None:
        return "no_html", None
    _, start_marker, rest = page["html"].partition("var _props = {")
    body, end_marker, _ = rest.partition("};")
    if not (start_marker and end_marker):
        return "no_data", None
    data = loads("{" + body + "}")
    return "bad_json" if data is None else "ok", data


_FIELD_PATHS = {
    "external_id": "listing.externalId",
    "brand": "listing.vehicle.make",
    "model": "listing.vehicle.model",
    "variant": "listing.vehicle.variant",
    "seller_name": "listing.seller.name",
    "seller_type": "listing.seller.type",
    "seller_city": "listing.seller.address.city",
    "seller_zipcode": "listing.seller.address.zipCode",
    "price": "listing.price.displayValue",
    "description": "listing.description",
    "listing_date": "tracking.pulse.pulse.object.publicationDate",
    "last_updated": "tracking.pulse.pulse.object.lastUpdateDate",
    **{
        name: f"tracking.gtm.dataLayer.a.attr.{key}"
        for name, key in TRACKING_COLUMN_KEYS.items()
    },
}
_DEFAULT_EMPTY_FIELDS = (
    "price",
    "description",
    "listing_date",
    "last_updated",
    "registration_date",
)
