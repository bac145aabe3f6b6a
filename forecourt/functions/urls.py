"""URL helpers for search pages, listings and images."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import ColumnOrName, to_column
from forecourt.settings import SEARCH_URL


def base_name(path: ColumnOrName) -> Column:
    """Return the substring after the last slash."""
    return F.substring_index(path, "/", -1)


def listing_number(url: ColumnOrName) -> Column:
    """Extract the last path segment of a listing URL, ignoring trailing slashes."""
    return base_name(F.rtrim(url, F.lit("/")))


def image_file_name(external_id: ColumnOrName) -> Column:
    return F.concat(external_id, F.lit(".jpg"))


def filter_url(
    fuel: ColumnOrName,
    price_from: ColumnOrName,
    price_to: ColumnOrName,
    year_from: ColumnOrName,
    year_to: ColumnOrName,
) -> Column:
    """Build the URL of the first result page of a filtered search."""
    url_template = SEARCH_URL + "?fuel=%d&pricefrom=%d&priceto=%d&yearfrom=%d&yearto=%d"
    return F.format_string(url_template, fuel, price_from, price_to, year_from, year_to)


def feed_url() -> Column:
    """Return the URL of the first feed page, sorted by date descending."""
    return F.lit(SEARCH_URL + "?sortby=date&sortorder=desc")


def page_url(first_page_url: ColumnOrName, page_no: ColumnOrName) -> Column:
    """Build a paginated search URL. The first page has no ``page`` parameter."""
    page_no = to_column(page_no)
    suffix = F.when(page_no > 1, F.format_string("&page=%d", page_no)).otherwise("")
    return F.concat(first_page_url, suffix)
