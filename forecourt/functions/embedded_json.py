"""Parsing of JSON embedded in web pages."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def build_nested_schema(types_by_path: Mapping[str, str]) -> str:
    """Build a nested struct DDL string from a mapping of dotted paths to data types."""
    if "" in types_by_path:
        return types_by_path[""]
    children = defaultdict(dict)
    for path, data_type in types_by_path.items():
        name, _, subpath = path.partition(".")
        children[name][subpath] = data_type
    fields = (
        f"{name} {build_nested_schema(child_types)}"
        for name, child_types in children.items()
    )
    return f"struct<{', '.join(fields)}>"


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object into the struct type ``schema``, returning null if it is malformed.

    ``from_json`` alone accepts trailing garbage and cannot distinguish a syntax error from a type
    mismatch. The text is therefore wrapped in an envelope, where trailing garbage becomes a syntax
    error, and the few corrupt records are reparsed as a variant, which fails only on syntax errors
    and turns mismatched fields into nulls.
    """
    envelope_schema = f"documents array<{schema}>, closed boolean"
    wrapped_json = F.concat(F.lit('{"documents":['), text, F.lit('],"closed":true}'))
    parsed_envelope = F.from_json(
        wrapped_json, f"{envelope_schema}, rejected string", _STRICT_JSON_OPTIONS
    )

    def reparse_if_corrupt(parsed: Column) -> Column:
        fallback = F.try_variant_get(
            F.try_parse_json(parsed.rejected), "$", f"struct<{envelope_schema}>"
        )
        return F.when(
            parsed.rejected.isNull(), parsed.dropFields("rejected")
        ).otherwise(fallback)

    def unwrap(parsed: Column) -> Column:
        return F.when(
            parsed.closed & (F.size(parsed.documents) == 1), F.get(parsed.documents, 0)
        )

    # Bind each result to a lambda variable via a one-element array so that it is evaluated once.
    return F.get(
        F.transform(F.transform(F.array(parsed_envelope), reparse_if_corrupt), unwrap),
        0,
    )
