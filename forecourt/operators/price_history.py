"""Build periods of constant asking price from listing snapshots."""

from pyspark.sql import DataFrame

from forecourt.functions.times import iso_utc_time
from forecourt.operators import cleaning
from forecourt.operators.loading import KEY
from forecourt.operators.ranking import last_per_key, with_row_number
from forecourt.sources.scratch import checkpoint


def extract_price_snapshots(listings: DataFrame) -> DataFrame:
    """Return each valid listing's price per ``time``, keeping the last row for duplicate times."""
    snapshots = listings.where(cleaning.rejection_reason().isNull()).select(
        cleaning.listing_key().alias(KEY),
        iso_utc_time("last_updated").alias("time"),
        cleaning.price_and_mileage()["price"].alias("price"),
        "row_no",
    )
    return last_per_key(
        snapshots.dropna(subset=["time"]), [KEY, "time"], ["row_no"]
    ).drop("row_no")


def build_price_periods(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots of a listing with the same price.

    A promoted listing may account for a third of all snapshots, which is too skewed for a window.
    Instead, snapshots are numbered across tasks and self-joined to the previous row number. The
    position after a listing's last snapshot counts as a price change, which closes its last period.
    """
    numbered_df = with_row_number(checkpoint(snapshots), [KEY], ["time"], "place")
    previous_df = numbered_df.selectExpr(
        KEY, "place + 1 AS place", "price AS price_before"
    )
    changes = numbered_df.join(previous_df, [KEY, "place"], "full").where(
        "NOT price <=> price_before"
    )
    starts = with_row_number(checkpoint(changes), [KEY], ["place"], "period_no")
    ends = starts.selectExpr(
        KEY, "period_no - 1 AS period_no", "time AS valid_to", "place AS end"
    )
    return starts.join(ends, [KEY, "period_no"]).selectExpr(
        KEY,
        "int(period_no) AS period_no",
        "price",
        "time AS valid_from",
        "valid_to",
        "end - place AS captures",
        "price - price_before AS price_change",
    )
