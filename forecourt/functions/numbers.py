"""Number parsing for listing text, and null-preserving arithmetic."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import (
    SPACE,
    ColumnOrName,
    to_column,
    constant,
    remove_substrings,
)

# Spark's cast also accepts '5f', '1e3', 'NaN' and 'Infinity', so text is validated first.
# The lookahead rejects numbers with too many digits for a double.
_PLAIN_DECIMAL = r"[+-]?(?!0*+[1-9][0-9]{308})(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_PLAIN_INTEGER = r"[+-]?(?:[0-9]++(?:\.0*+)?|\.0++)"

# Unit suffixes that may follow any integer on a listing page.
COMMON_UNITS = ("km/t", "km/h", "kmh", "kg", "cm")


def first_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the first match of a regular expression, or null."""
    return F.regexp_substr(text, constant(pattern))


def _trimmed_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the trimmed text if it fully matches, else null. Evaluates and scans the text once."""
    anchored_pattern = constant(rf"\A{SPACE}*+({pattern}){SPACE}*+\z")
    return F.get(F.regexp_extract_all(text, anchored_pattern), 0)


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse trimmed ASCII digits with an optional sign and decimal point as a double."""
    return _trimmed_full_match(text, _PLAIN_DECIMAL).cast("double")


def plain_integer(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a 32-bit integer; null if it is fractional or overflows."""
    return _trimmed_full_match(text, _PLAIN_INTEGER).cast("double").try_cast("int")


def rounded_integer(text: ColumnOrName) -> Column:
    """Parse a plain decimal and round half to even; null on 32-bit overflow."""
    return F.rint(parse_plain_decimal(text)).try_cast("int")


def normalize_decimal_separator(text: ColumnOrName) -> Column:
    return F.replace(text, constant(","), constant("."))


def parse_comma_decimal(text: ColumnOrName, *units: str) -> Column:
    """Parse a number with a comma or point as decimal separator: '14,7 sek.' becomes 14.7."""
    return parse_plain_decimal(
        normalize_decimal_separator(remove_substrings(text, *units))
    )


def parse_danish_decimal(text: ColumnOrName, *units: str) -> Column:
    """Parse a number with thousands dots and a decimal comma: '1.234,50 kr.' becomes 1234.5."""
    return parse_comma_decimal(text, *units, ".")


def whole_number(text: ColumnOrName, *units: str) -> Column:
    """Parse and truncate a Danish number: '1.345 kg' becomes 1345. Null on 32-bit overflow."""
    return parse_danish_decimal(text, *units, *COMMON_UNITS).try_cast("int")


def extract_int_before_unit(text: ColumnOrName, unit_pattern: str) -> Column:
    """Extract the first integer followed by the unit: 178 for 'hk' in '178 hk/230 nm'."""
    return first_match(text, rf"(?<![0-9])[0-9]++(?={SPACE}*+{unit_pattern})").try_cast(
        "int"
    )


def digits_only(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def clip(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clip a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    clipped = value = to_column(value)
    if low is not None:
        clipped = F.greatest(clipped, F.lit(low))
    if high is not None:
        clipped = F.least(clipped, F.lit(high))
    return F.when(value.isNotNull(), clipped)


def nan_as_null(value: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(to_column(value).cast("double"), F.lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is finite, using a range predicate that can be pushed down to Parquet."""
    return to_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double and replace NaN and infinite values with null."""
    value = to_column(value).cast("double")
    return F.when(is_finite(value), value)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
