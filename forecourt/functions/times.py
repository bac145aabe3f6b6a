"""ISO 8601 parsing and duration formatting, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.numbers import first_match
from forecourt.functions.text import ColumnOrName, strip, remove_substrings

# Match a date or datetime. A UTC offset may follow the time but is excluded from the match.
_OFFSET = r"[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
_LOCAL_TIME = rf"\A\d{{4}}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?=(?:Z|{_OFFSET})?\z))"


def timestamp(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_iso_local_time(text: ColumnOrName) -> Column:
    """Parse an ISO date or datetime, ignoring any UTC offset. Invalid input returns null."""
    return first_match(strip(text), _LOCAL_TIME).try_cast("timestamp_ntz")


def iso_utc_time(text: ColumnOrName) -> Column:
    """Parse an ISO date or datetime and convert it to UTC. Assume UTC if there is no offset."""
    time_part = F.substr(strip(text), F.lit(11))
    offset = remove_substrings(first_match(time_part, rf"{_OFFSET}\z"), ":")
    hhmm = F.zeroifnull(F.rpad(offset, len("+hhmm"), "0").cast("int"))
    utc_offset = F.make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)
    return parse_iso_local_time(text) - utc_offset


def duration_text(seconds: Column) -> Column:
    """Format seconds as a human-readable duration, such as '42s', '3.5m' or '1.2h'."""
    return (
        F.when(seconds < 60, F.format_string("%.0fs", seconds))
        .when(seconds < 3600, F.format_string("%.1fm", seconds / 60))
        .when(seconds >= 3600, F.format_string("%.1fh", seconds / 3600))
    )
