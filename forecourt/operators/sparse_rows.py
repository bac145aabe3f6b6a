"""Look up values for each row's active sparse one-hot features."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.vectors import Layout
from forecourt.operators.joins import LookupTable


def with_sparse_values(
    df: DataFrame, layout: Layout, lookup: LookupTable, output_col: str
) -> DataFrame:
    """Add an array of the values a (position, value) lookup table holds for a row's ``hot`` indices.

    A row has at most one index per field, so this joins once per field instead of exploding rows.
    """
    value_columns = [f"_value_{i}" for i in range(len(layout.fields))]
    for i, column in enumerate(value_columns):
        renamed_lookup = replace(lookup, rows=lookup.rows.toDF("_position", column))
        keyed_df = df.withColumn("_position", F.get("hot", i))
        df = renamed_lookup.join_to(keyed_df, ["_position"]).drop("_position")
    return df.withColumn(output_col, F.array_compact(F.array(*value_columns))).drop(
        *value_columns
    )


def add_sparse_sum(
    df: DataFrame, layout: Layout, lookup: LookupTable, target_col: str
) -> DataFrame:
    """Add the sum of the numeric lookup values for a row's ``hot`` indices to ``target_col``."""
    total = F.aggregate("_values", F.col(target_col), lambda acc, x: acc + x)
    return (
        with_sparse_values(df, layout, lookup, "_values")
        .withColumn(target_col, total)
        .drop("_values")
    )
