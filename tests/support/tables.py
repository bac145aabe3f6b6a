"""Helpers for reading and writing tables as lists of dicts without Spark."""

import csv
import math
import uuid
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.sources.schemas import INPUT_TABLES


def write_table(path, table_name, rows):
    """Write rows to Parquet using the table's schema. Missing columns are written as null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name])),
        path,
    )


def write_crawler_csv(path, rows):
    """Write rows as CSV with CRLF line endings, omitting ``row_no`` and empty columns."""
    columns = [
        name
        for name in rows[0]
        if name != "row_no" and any(row.get(name) for row in rows)
    ]
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [columns, *([row[name] for name in columns] for row in rows)]
        )


@cache
def _read_parquet_rows(path):
    return pq.read_table(path).to_pylist()


class Tables:
    """Expose the Parquet tables in a data directory as attributes."""

    def __init__(self, data_dir):
        self.dir = str(data_dir)

    @classmethod
    def write(cls, data_dir, **rows):
        """Write all input tables to a data directory. Unspecified tables are written empty."""
        for name in INPUT_TABLES:
            write_table(f"{data_dir}/{name}.parquet", name, rows.get(name, []))
        return cls(data_dir)

    def __getattr__(self, name):
        if name not in INPUT_TABLES:
            raise AttributeError(name)
        return _read_parquet_rows(f"{self.dir}/{name}.parquet")

    def query(self, sql):
        with duckdb.connect() as connection:
            for name in INPUT_TABLES:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.dir}/{name}.parquet'"
                )
            result = connection.execute(sql)
            columns = [column[0] for column in result.description]
            return [dict(zip(columns, row)) for row in result.fetchall()]


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def to_dicts(rows):
    return (
        [row.asDict() for row in rows.collect()]
        if isinstance(rows, DataFrame)
        else list(rows)
    )


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order. Extra columns in ``expected`` are ignored."""
    actual, expected = to_dicts(actual), to_dicts(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    columns = list(actual[0]) if actual else []
    float_columns = {
        name for row in actual for name in columns if isinstance(row[name], float)
    }

    def sort_key(row):
        exact_values = [
            repr(row[name]) for name in columns if name not in float_columns
        ]
        return exact_values, [
            f"{row[name] or 0:.6g}" for name in columns if name in float_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert (
            not mismatches
        ), f"(found, expected): {mismatches} where {columns[0]} = {actual_row[columns[0]]!r}"


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is filled on exit with each stage's shuffle write record count."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setJobGroup(job_group, "measured")
    yield counts
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for job_id in tracker.getJobIdsForGroup(job_group):
        for stage_id in filter(
            tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds
        ):
            counts.append(status_store.lastStageAttempt(stage_id).shuffleWriteRecords())
