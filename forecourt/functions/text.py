"""String helpers for trimming, missing-value markers and synonym lookups."""

from collections.abc import Iterable, Mapping
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.caching import built_once

ColumnOrName = Column | str

# Unicode whitespace, as literal characters and as a regex character class.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

_NAN_CASE_VARIANTS = tuple("".join(letters) for letters in product("nN", "aA", "nN"))


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that it parses as one identifier even with dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Turn a mapping of names to expressions into a select list."""
    return [column.alias(name) for name, column in columns.items()]


@built_once
def constant(text: str) -> Column:
    """Return a cached string literal, since building any Column requires a JVM call."""
    return F.lit(text)


@built_once
def word_array(*words: str) -> Column:
    """Build a literal string array in a single JVM call."""
    return F.expr(f"CAST(array({', '.join(map(sql_text, words))}) AS array<string>)")


def is_one_of(text: ColumnOrName, *words: str) -> Column:
    """Check whether the text exactly matches one of ``words``; null for null input."""
    return F.array_contains(word_array(*words), to_column(text))


def strip(text: ColumnOrName) -> Column:
    """Trim all Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, constant(WHITE_SPACE))


def remove_substrings(text: ColumnOrName, *substrings: str) -> Column:
    """Remove every occurrence of each substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, constant(substring))
    return to_column(text)


def null_if(text: ColumnOrName, *markers: str) -> Column:
    """Replace the text with null if it exactly matches one of the markers."""
    text = to_column(text)
    return F.when(~is_one_of(text, *markers), text)


def or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, constant(""))


def present(text: ColumnOrName, *more_markers: str) -> Column:
    """Replace empty strings, 'nan' (case-insensitive) and any ``more_markers`` with null."""
    return null_if(text, "", *_NAN_CASE_VARIANTS, *more_markers)


def clean_text(text: ColumnOrName, *more_markers: str) -> Column:
    """Trim the text and replace missing-value markers with null."""
    return present(strip(text), *more_markers)


def literal_map(words: Mapping[str, str]) -> Column:
    """Build a literal map column; looking up an unknown key returns null."""
    return F.map_from_arrays(word_array(*words), word_array(*words.values()))


def canonicalize_or_null(
    text: ColumnOrName, synonyms: Mapping[str, Iterable[str]]
) -> Column:
    """Map the text to its canonical value by exact synonym match, or to null if unmatched."""
    lookup = {
        alias: canonical for canonical, aliases in synonyms.items() for alias in aliases
    }
    return F.try_element_at(literal_map(lookup), text)


def canonicalize_or_keep(
    text: ColumnOrName, synonyms: Mapping[str, Iterable[str]]
) -> Column:
    """Map the text to its canonical value, leaving unmatched text unchanged."""
    return F.coalesce(canonicalize_or_null(text, synonyms), text)


def parse_boolean(
    text: ColumnOrName, true_values: Iterable[str], false_values: Iterable[str]
) -> Column:
    """Parse the listed values as true or false, and any other value as null."""
    return F.when(is_one_of(text, *true_values), True).when(
        is_one_of(text, *false_values), False
    )
