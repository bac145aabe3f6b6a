"""Transform raw listing rows into batches that can be merged into ``cars``.

The input is parsed once and staged as Parquet; rows that have a unique ``source_row`` are assumed
to be materialized already. A single aggregation over a few narrow columns deduplicates the listings
and groups the rejected rows under a null key, so the counters come from the same small result. Only
the rows that are ultimately needed are then fetched in full and cleaned.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.identity import stable_id
from forecourt.functions.text import named, null_if
from forecourt.functions.times import timestamp
from forecourt.operators import cleaning, upsert_cleaning
from forecourt.operators.joins import (
    LookupTable,
    build_bitset_filter,
    estimate_total_bytes,
)
from forecourt.operators.merge import get_unmatched_rows, conform_to_schema, upsert_rows
from forecourt.operators.partitioning import repartition_small_scan
from forecourt.operators.ranking import first_per_key, last_per_key
from forecourt.session import short_methods
from forecourt.sources.schemas import CARS
from forecourt.sources.scratch import checkpoint, stage

KEY = "external_id"
OUTCOMES = ("skipped", "already_stored", "repeated", "inserted")


@dataclass(frozen=True)
class ListingBatch:
    """Deduplicated valid listings, with each listing's input row count in ``copies``.

    When ``listings`` holds only keys, ``source_row`` references the staged raw rows in ``texts``.
    """

    listings: LookupTable
    usable_rows: int
    rejected: Counter[str]
    texts: DataFrame | None = None

    def fetch(self, listings: DataFrame) -> DataFrame:
        """Return the full input rows for the given listings."""
        return repartition_small_scan(
            self.texts, build_bitset_filter(listings, "source_row")
        )

    @property
    def rejected_rows(self) -> int:
        return self.rejected.total()

    @property
    def input_rows(self) -> int:
        return self.usable_rows + self.rejected_rows

    def insert_counters(self, inserted: int) -> dict[str, int]:
        """Return input row counts by outcome, given the number of cars inserted."""
        unreadable = self.rejected[cleaning.UNREADABLE_PAGE_REASON]
        return {
            "unreadable": unreadable,
            "skipped": self.rejected_rows - unreadable,
            "duplicates": self.usable_rows - inserted,
            "inserted": inserted,
        }

    @classmethod
    def of(cls, deduplicated_df: DataFrame) -> "ListingBatch":
        """Build a batch from rows grouped by key and the low-cardinality ``rejection`` column."""
        df = checkpoint(deduplicated_df)
        stats = (
            df.groupBy("rejection")
            .agg(F.sum("copies"), estimate_total_bytes(df))
            .collect()
        )
        counts = Counter({rejection: row_count for rejection, row_count, _ in stats})
        valid_bytes = sum(size for rejection, _, size in stats if rejection is None)
        valid_listings = LookupTable(
            df.where("rejection IS NULL").drop("rejection"), valid_bytes
        )
        return cls(valid_listings, counts.pop(None, 0), counts)


def _with_key_and_rejection(df: DataFrame, key: Column, rejection: Column) -> DataFrame:
    tagged_df = df.withColumn("rejection", rejection)
    return tagged_df.withColumn(KEY, F.when(F.col("rejection").isNull(), key))


def _deduplicate_listings(
    listings: DataFrame,
    key: Column,
    rejection: Column,
    order: Sequence[str],
    dedup_fn: Callable,
) -> ListingBatch:
    raw_df = listings
    if "source_row" not in listings.columns:
        raw_df = stage(
            listings.withColumn("source_row", F.monotonically_increasing_id())
        )
    keys_df = _with_key_and_rejection(raw_df, key, rejection).select(
        KEY, "rejection", "source_row", *order
    )
    deduplicated_df = dedup_fn(
        keys_df, [KEY, "rejection"], [*order, "source_row"], count_as="copies"
    )
    return replace(ListingBatch.of(deduplicated_df), texts=raw_df)


def _audit_columns(key: Column, now: datetime) -> dict[str, Column]:
    return {
        "id": stable_id("car", key),
        "created_at": timestamp(now),
        "updated_at": timestamp(now),
    }


def locate_first_valid_listings(
    listings: DataFrame, order: Sequence[str], rejection: Column | None = None
) -> ListingBatch:
    """Locate the first valid row of each listing, using the import validation rules by default."""
    rejection = cleaning.rejection_reason() if rejection is None else rejection
    return _deduplicate_listings(
        listings, cleaning.listing_key(), rejection, order, first_per_key
    )


def build_new_cars(
    batch: ListingBatch, cars: DataFrame, now: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Build ``cars`` rows for listings not yet in the table. Only those listings are cleaned."""
    new_listings = batch.fetch(get_unmatched_rows(cars, batch.listings, [KEY]))
    columns = {**cleaning.car_columns(), **_audit_columns(cleaning.listing_key(), now)}
    return conform_to_schema(new_listings.select(*named(columns), *keep), CARS, keep)


def classify_import_outcomes(
    records: DataFrame, inserted: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return each staged record's key and its import outcome, one of ``OUTCOMES``.

    ``inserted`` holds the new cars, each with its ``source_row``. A valid record whose key is not
    among them was already in the table.
    """
    valid_key = F.when(cleaning.rejection_reason().isNull(), cleaning.listing_key())
    inserted_lookup = LookupTable.of_stored(
        inserted.selectExpr(KEY, "source_row AS winner")
    )
    outcome = (
        F.when(F.col(KEY).isNull(), "skipped")
        .when(F.col("winner").isNull(), "already_stored")
        .when(F.col("winner") != F.col("source_row"), "repeated")
        .otherwise("inserted")
    )
    joined_df = inserted_lookup.join_to(
        records.select(*keep, valid_key.alias(KEY)), [KEY]
    )
    return joined_df.select(*keep, outcome.alias("outcome"), KEY)


def clean_latest_listings(listings: DataFrame, now: datetime) -> ListingBatch:
    """Return the last complete row of each listing, cleaned with the upsert loader's rules.

    The rejection reason is a comma-separated list of the row's missing required columns.
    """
    columns = upsert_cleaning.car_columns()
    missing = [
        F.when(columns[name].isNull(), name)
        for name in upsert_cleaning.REQUIRED_COLUMNS
    ]
    rejection = null_if(F.concat_ws(",", *missing), "")
    batch = _deduplicate_listings(
        listings, F.col(KEY), rejection, ["row_no"], last_per_key
    )
    cleaned_columns = named({**columns, **_audit_columns(F.col(KEY), now)})
    latest_df = batch.fetch(batch.listings.rows).select("row_no", *cleaned_columns)
    with short_methods(latest_df.sparkSession):
        staged_df = stage(latest_df)
    return replace(batch, listings=LookupTable.of_stored(staged_df), texts=None)


def count_missing_required(batch: ListingBatch) -> dict[str, int]:
    """Count the rows missing each required column in a ``clean_latest_listings`` batch."""
    return {
        f"missing_{name}": sum(
            n for reason, n in batch.rejected.items() if name in reason.split(",")
        )
        for name in upsert_cleaning.REQUIRED_COLUMNS
    }


def upsert_cars(cars: DataFrame, listings: LookupTable) -> DataFrame:
    """Upsert listings into ``cars`` and add ``action``. A matched car retains only its id."""
    update_columns = [name for name in CARS.names if name not in ("id", KEY)]
    return upsert_rows(cars, listings, KEY, update_columns)


def get_latest_values(listings: DataFrame, columns: cleaning.Columns) -> ListingBatch:
    """Return the cleaned ``columns`` from the last row per external id, skipping car validation."""
    external_id = null_if(KEY, "")
    cleaned_df = listings.select(KEY, "row_no", *named(columns))
    keyed_df = _with_key_and_rejection(
        cleaned_df, external_id, F.when(external_id.isNull(), "missing_external_id")
    )
    return ListingBatch.of(
        last_per_key(keyed_df, [KEY, "rejection"], ["row_no"], count_as="copies")
    )


def compute_dry_run_counts(listings: DataFrame, cars: DataFrame) -> DataFrame:
    """Return a single row of counts summarizing what an import would do.

    Both inputs are counted per key in one aggregation, which avoids a join.
    """
    valid_key = F.when(cleaning.rejection_reason().isNull(), cleaning.listing_key())
    tagged_df = listings.select(
        valid_key.alias(KEY), F.lit(True).alias("is_listing")
    ).union(cars.select(KEY, F.lit(False)))
    key_counts = tagged_df.groupBy(KEY).agg(
        F.expr("count_if(is_listing) AS listed"),
        F.expr("count_if(NOT is_listing) AS stored"),
    )
    is_valid = F.col(KEY).isNotNull()
    listing_count = F.col("listed")
    car_count = F.col("stored")
    is_new = is_valid & (car_count == 0)
    count_exprs = {
        "input_rows": listing_count,
        "skipped": F.when(~is_valid, listing_count),
        "already_stored": F.when(is_valid & (car_count > 0), listing_count),
        "repeated_in_file": F.when(is_new, listing_count - 1),
        "inserted": F.when(is_new, 1),
        "cars_before": car_count,
    }
    totals = key_counts.agg(
        *named({name: F.zeroifnull(F.sum(n)) for name, n in count_exprs.items()})
    )
    return totals.withColumn("cars_after", F.col("cars_before") + F.col("inserted"))
