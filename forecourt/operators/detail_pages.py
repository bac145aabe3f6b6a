"""Rows of listing text out of the JSON embedded in landed listing pages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.caching import built_once
from forecourt.functions.embedded_json import build_nested_schema, parse_json_strict
from forecourt.functions.labels import attribute_key
from forecourt.functions.text import is_one_of, named, null_if, or_empty, strip
from forecourt.functions.urls import image_file_name
from forecourt.operators.cleaning import (
    UNREADABLE_PAGE_REASON,
    Columns,
    rejection_reason,
)
from forecourt.operators.joins import LookupTable
from forecourt.operators.merge import build_key_filter, prefilter_by_keys
from forecourt.operators.partitioning import (
    repartition_small_scan,
    with_column_evaluated_once,
)
from forecourt.operators.ranking import first_per_key
from forecourt.sources.schemas import LISTING_COLUMNS

ATTRIBUTE_COLUMNS = [
    name for name in LISTING_COLUMNS if name.startswith(("details_", "model_"))
]
from forecourt.sources.scratch import stage

# Export columns with the key of each in a page's tracking data.
TRACKING_COLUMN_KEYS = {
    "registration_date": "vehicle_history_registration_date",
    "mileage_km_numeric": "vehicle_history_kilometers_driven",
    "attr_model_year": "vehicle_model_year",
    "attr_fuel_type": "vehicle_model_fuel_type",
    "attr_gear_type": "vehicle_model_gear_type",
    "attr_weight_kg": "vehicle_model_weight",
    "attr_power_hp": "vehicle_model_effect",
    "attr_acceleration_0_100": "vehicle_model_acc_0_to_100_kmh",
    "attr_top_speed_kmh": "vehicle_model_top_speed",
    "attr_color": "vehicle_color_name",
}

# Where a page keeps its data: from the opening brace to the first '};'.
_PAGE_DATA_PATTERN = r"var _props = (\{[^}]*+(?:\}(?!;)[^}]*+)*+\});"

# The sections of that data, as the path and type of each part that is read.
_LABELLED_VALUES_TYPE = "array<struct<name string, displayValue string>>"
LISTING_FIELD_TYPES = {
    "listing.externalId": "string",
    "listing.canonicalUrl": "string",
    "listing.description": "string",
    "listing.price.displayValue": "string",
    "listing.vehicle.make": "string",
    "listing.vehicle.model": "string",
    "listing.vehicle.variant": "string",
    "listing.vehicle.equipment": "array<variant>",
    "listing.seller.name": "string",
    "listing.seller.type": "string",
    "listing.seller.address.city": "string",
    "listing.seller.address.zipCode": "string",
}
ATTRIBUTE_FIELD_TYPES = {
    "listing.vehicle.details": _LABELLED_VALUES_TYPE,
    "listing.vehicle.modelInformation": _LABELLED_VALUES_TYPE,
}
TRACKING_FIELD_TYPES = {
    "tracking.pulse.pulse.object.publicationDate": "string",
    "tracking.pulse.pulse.object.lastUpdateDate": "string",
    **{
        f"tracking.gtm.dataLayer.a.attr.{key}": "string"
        for key in TRACKING_COLUMN_KEYS.values()
    },
}


def parse_pages(pages: DataFrame, sections: Mapping[str, str]) -> DataFrame:
    """Pages with some sections of their ``data`` and a ``status``; ``url`` becomes ``page_url``.

    The status is 'ok', 'no_html', 'no_data' (such as a bot challenge) or 'bad_json'.
    """
    found = with_column_evaluated_once(
        pages, "json", F.regexp_extract("html", _PAGE_DATA_PATTERN, 1)
    ).drop("html")
    parsed = with_column_evaluated_once(
        found, "data", parse_json_strict("json", build_nested_schema(sections))
    )
    status = (
        F.when(F.col("json").isNull(), "no_html")
        .when(F.col("json") == "", "no_data")
        .when(F.col("data").isNull(), "bad_json")
        .otherwise("ok")
    )
    return (
        parsed.withColumn("status", status)
        .drop("json")
        .withColumnRenamed("url", "page_url")
    )


def is_readable() -> Column:
    return F.col("status") == "ok"


def _equipment_name(entry: Column) -> Column:
    as_text = F.when(F.schema_of_variant(entry) == "STRING", entry.cast("string"))
    return F.coalesce(F.try_variant_get(entry, "$.value", "string"), as_text)


@built_once
def listing_fields() -> Columns:
    """Identity, price, equipment and seller of a parsed page; all null if it is unreadable."""
    listing = F.col("data.listing")
    vehicle, seller = listing.vehicle, listing.seller
    names = {"brand": vehicle.make, "model": vehicle.model, "variant": vehicle.variant}
    fields = {
        "external_id": listing.externalId,
        "url": F.coalesce(listing.canonicalUrl, "page_url"),
        **names,
        "title": strip(F.concat_ws(" ", *map(or_empty, names.values()))),
        "price": or_empty(listing.price.displayValue),
        "description": or_empty(listing.description),
        "equipment": F.concat_ws(";", F.transform(vehicle.equipment, _equipment_name)),
        "seller_name": seller["name"],
        "seller_type": seller["type"],
        "seller_city": seller.address.city,
        "seller_zipcode": seller.address.zipCode,
    }
    readable = is_readable()
    return {name: F.when(readable, value) for name, value in fields.items()}


@built_once
def tracking_fields() -> Columns:
    """Dates and unit-free facts from a parsed page's tracking data."""
    publication = F.col("data.tracking.pulse.pulse.object")
    facts = F.col("data.tracking.gtm.dataLayer.a.attr")
    fields = {
        "listing_date": publication.publicationDate,
        "last_updated": publication.lastUpdateDate,
        **{name: facts[key] for name, key in TRACKING_COLUMN_KEYS.items()},
    }
    dates = ("listing_date", "last_updated", "registration_date")
    return {**fields, **{name: or_empty(fields[name]) for name in dates}}


@built_once
def _attribute_entries() -> Column:
    def entries(field: str, prefix: str) -> Column:
        return F.transform(
            F.coalesce(F.col(f"data.listing.vehicle.{field}"), F.array()),
            lambda entry: F.struct(
                F.concat(F.lit(prefix), attribute_key(entry["name"])).alias("key"),
                or_empty(entry.displayValue).alias("value"),
            ),
        )

    return F.concat(
        entries("details", "details_"), entries("modelInformation", "model_")
    )


def with_attributes(parsed: DataFrame) -> DataFrame:
    """Add ``attributes``, a map from English column name to text; a later label wins."""
    latest_first = parsed.withColumn("attributes", F.reverse(_attribute_entries()))
    winners = F.filter(
        "attributes",
        lambda entry, i: F.array_position("attributes.key", entry.key) == i + 1,
    )
    return latest_first.withColumn("attributes", F.map_from_entries(winners))


@built_once
def _export_columns() -> list[Column]:
    fields = listing_fields()
    return named(
        {
            **fields,
            **tracking_fields(),
            **{name: F.expr(f"attributes['{name}']") for name in ATTRIBUTE_COLUMNS},
            "image_filename": or_empty(
                image_file_name(null_if(fields["external_id"], ""))
            ),
            "other_attributes": F.map_filter(
                "attributes", lambda name, _: ~is_one_of(name, *ATTRIBUTE_COLUMNS)
            ),
        }
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per fetch, with the text columns of an export (all but the link's ``image_url``).

    Labels that have no column of their own stay in the map ``other_attributes``.
    """
    return with_attributes(
        parse_pages(
            pages, LISTING_FIELD_TYPES | ATTRIBUTE_FIELD_TYPES | TRACKING_FIELD_TYPES
        )
    ).select("page_id", "page_url", "status", *_export_columns())


def latest_listings(pages: DataFrame, links: DataFrame) -> DataFrame:
    """The flattened latest fetch of each ``uri`` among the links, if that fetch is readable.

    The fetches are chosen from two narrow columns of the linked pages, and only those are parsed.
    """
    wanted = LookupTable.of(links.select("uri").distinct())
    linked = prefilter_by_keys(
        pages.select(F.col("url").alias("uri"), "page_id"), wanted, ["uri"]
    )
    latest = linked.groupBy("uri").agg(F.max("page_id").alias("page_id"))
    chosen = latest.join(wanted.rows, "uri", "left_semi").select("page_id")
    fetches = repartition_small_scan(
        pages, build_key_filter(LookupTable.of(chosen), ["page_id"])
    )
    listings = flatten_pages(fetches).where(is_readable()).drop("status")
    return first_per_key(
        listings.withColumnRenamed("page_url", "uri"), ["uri"], ["page_id"]
    )


def extract_linked_listings(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Stored links with ``extracted``, and where that is true, the export row of their page."""
    listings = LookupTable.of(latest_listings(pages, links))
    extracted = F.col("page_id").isNotNull()
    return stage(
        listings.join_to(links.drop("external_id"), ["uri"]).withColumns(
            {
                "extracted": extracted,
                "image_url": F.when(extracted, or_empty("image_url")),
            }
        )
    )


def page_rejection_reason() -> Column:
    """Why a flattened page gives no car; null when it does."""
    return F.when(is_readable(), rejection_reason()).otherwise(UNREADABLE_PAGE_REASON)
