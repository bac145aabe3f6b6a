"""Strategies for merging a batch into a table: insert if absent, update and upsert.

A batch has one row per key. The table may contain duplicate keys, and null keys never match.
The batch's keys are broadcast, either directly or as a Bloom filter, to avoid shuffling the
table's unmatched rows.
"""

from collections.abc import Callable, Sequence
from enum import Enum
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from forecourt.functions.text import quoted
from forecourt.operators.joins import LookupTable
from forecourt.sources.scratch import stage

# Metadata columns added by an update.
MERGE_RESULT_COLUMNS = ("matched", "changed_count")


class OverwritePolicy(Enum):
    """Controls which existing values of a matched row the batch overwrites."""

    ALWAYS = "if(matched, {new}, {old})"
    ONLY_NULLS = "coalesce({old}, {new})"


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns in schema order, fill missing ones with null and append ``keep``."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({quoted(field.name) if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        ],
        *keep,
    )


def check_columns(batch: DataFrame, schema: StructType, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` unless each column is in both the batch and schema with the same type."""
    actual = dict(batch.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"{name} is {actual.get(name, 'absent')} in the batch"
        f" and {expected.get(name, 'absent')} in the table"
        for name in columns
        if name not in actual or actual[name] != expected.get(name)
    ]
    if errors:
        raise ValueError("; ".join(errors))


def compare_schema(actual: StructType, expected: StructType) -> list[dict[str, Any]]:
    """Return a record per column in either schema, with status ok, wrong_type, missing or extra."""
    actual_types, expected_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (actual, expected)
    )

    def get_status(name: str) -> str:
        if name not in actual_types or name not in expected_types:
            return "missing" if name in expected_types else "extra"
        return "ok" if actual_types[name] == expected_types[name] else "wrong_type"

    return [
        {
            "column_name": name,
            "column_no": position if name in actual_types else None,
            "stored_type": actual_types.get(name),
            "expected_type": expected_types.get(name),
            "status": get_status(name),
        }
        for position, name in enumerate(actual_types | expected_types, start=1)
    ]


def build_key_filter(
    batch: LookupTable, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a DataFrame to the batch's keys."""
    return lambda df: batch.keys(keys).join_to(df, keys, "left_semi")


def prefilter_by_keys(
    table: DataFrame, batch: LookupTable, keys: Sequence[str]
) -> DataFrame:
    """Filter the table to rows that may match the batch, before any shuffle."""
    return batch.narrow(table, keys)


def get_existing_keys(
    table: DataFrame, batch: LookupTable, keys: Sequence[str]
) -> DataFrame:
    """Return distinct table keys, including at least all those that are also in the batch."""
    return prefilter_by_keys(table.select(*keys), batch, keys).distinct()


def get_unmatched_rows(
    table: DataFrame, batch: LookupTable, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the table."""
    return batch.rows.join(
        get_existing_keys(table, batch, keys), list(keys), "left_anti"
    )


def replace_rows(table: DataFrame, staged_df: DataFrame, key: str) -> DataFrame:
    """Union ``staged_df``, which is read more than once, with the table rows that have other keys."""
    unmatched_df = LookupTable.of_stored(staged_df.select(key)).join_to(
        table, [key], "left_anti"
    )
    return conform_to_schema(staged_df, table.schema).unionByName(unmatched_df)


def update_rows(
    table: DataFrame,
    batch: LookupTable,
    key: str,
    columns: Sequence[str],
    overwrite: OverwritePolicy = OverwritePolicy.ALWAYS,
) -> DataFrame:
    """Return the full table with ``columns`` updated from the batch where the key matches.

    Adds ``matched`` and ``changed_count``, the number of values that differ from the existing
    ones. Comparisons are typed and null-safe.
    """
    source = LookupTable(
        _prepare_merge_source(batch.rows, key, columns), batch.byte_bound
    )
    return _apply_updates(table, _left_join(table, source, key), columns, overwrite)


def resolve_target_ids(
    batch: LookupTable, table: DataFrame, key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Join each batch row to the ``id`` of every table row with its key, and stage the result.

    Only the id, key and ``keep`` columns are read from the table.
    """
    target_ids = stage(prefilter_by_keys(table.select("id", key, *keep), batch, [key]))
    return stage(
        LookupTable(batch.rows.drop("id"), batch.byte_bound).join_to(
            target_ids, [key], "inner"
        )
    )


def update_by_id(
    table: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Like ``update_rows``, for changes of any size. A table bucketed by id is not shuffled."""
    joined_df = table.join(
        _prepare_merge_source(changes, "id", columns).hint("merge"), "id", "left"
    )
    return _apply_updates(table, joined_df, columns, OverwritePolicy.ALWAYS)


def _prepare_merge_source(
    batch: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    renamed_columns = [
        f"{quoted(name)} AS {quoted('_new_' + name)}" for name in columns
    ]
    return batch.selectExpr(key, "true AS matched", *renamed_columns)


def _apply_updates(
    table: DataFrame,
    joined_df: DataFrame,
    columns: Sequence[str],
    overwrite: OverwritePolicy,
) -> DataFrame:
    joined_df = joined_df.fillna({"matched": False})
    update_exprs = {
        name: overwrite.value.format(old=quoted(name), new=quoted("_new_" + name))
        for name in columns
    }
    change_flags = [
        f"int(NOT ({expr} <=> {quoted(name)}))" for name, expr in update_exprs.items()
    ]
    return joined_df.selectExpr(
        *[
            f"{update_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in table.columns
        ],
        "matched",
        f"{' + '.join(change_flags)} AS changed_count",
    )


def upsert_rows(
    table: DataFrame, batch: LookupTable, key: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` for matched keys and insert the unmatched batch rows.

    Adds ``action``: 'updated', 'inserted' or 'kept'.
    """
    table_columns = [quoted(name) for name in table.columns]
    updated_df = update_rows(table, batch, key, columns)
    inserted_df = conform_to_schema(
        get_unmatched_rows(table, batch, [key]), table.schema
    )
    return updated_df.selectExpr(
        *table_columns, "if(matched, 'updated', 'kept') AS action"
    ).union(inserted_df.selectExpr("*", "'inserted' AS action"))


def _left_join(table: DataFrame, source: LookupTable, key: str) -> DataFrame:
    if source.is_small:
        return source.join_to(table, [key])
    if (keys := source.keys([key])).is_small:
        candidate_df, unmatched_df = (
            keys.join_to(table, [key], how) for how in ("left_semi", "left_anti")
        )
    elif bloom_filter := keys.bloom_filter([key]):
        candidate_df = bloom_filter.candidates(table)
        unmatched_df = bloom_filter.strangers(table)
    else:
        return source.join_to(table, [key])
    return source.join_to(candidate_df, [key]).unionByName(
        unmatched_df, allowMissingColumns=True
    )
