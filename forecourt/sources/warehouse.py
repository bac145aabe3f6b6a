"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be updated in place, and overwriting a directory that is being read loses
data if the job fails. Every write therefore goes to a new directory, and a job commits by adding
a small JSON manifest, ``_versions/<n>.json``, that lists the directories of each table. Readers
use the latest manifest. A job that fails before committing leaves only unreferenced directories.

Small changes to ``cars`` are merged on read instead of rewriting its files: ``car_corrections``
holds full rows keyed by ``id``, and ``car_updates`` holds streamed updates keyed by
``external_id``. Reading ``cars`` applies both in that order, and rewriting it compacts them.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.operators.joins import LookupTable
from forecourt.operators.merge import replace_rows, update_rows
from forecourt.operators.ranking import last_per_key
from forecourt.reporting import count_rows, observe_counts, report
from forecourt.sources.files import Folder
from forecourt.sources.schemas import INPUT_TABLES, TABLES
from forecourt.sources.scratch import new_scratch_path, create_local_df

CAR_CORRECTIONS = "car_corrections"
CAR_UPDATES = "car_updates"


class ConcurrentChangeError(RuntimeError):
    """Another job modified a table after this job read it. It is safe to retry."""


class Warehouse:
    """Reads tables from ``data_dir`` and commits changes to ``output_dir``.

    The two may be the same directory. If they differ, ``data_dir`` is read-only, and ``output_dir``
    can serve as the ``data_dir`` of later jobs. Without ``output_dir``, changes go to a new scratch
    directory. An instance reads a snapshot of the version it opened, plus its own commits.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self._data_dir = Folder(spark, data_dir).uri
        self._output_dir = output_dir and Folder(spark, output_dir).uri
        self.refresh()

    def refresh(self) -> None:
        """Load the latest committed version."""
        self._state = {"inputs": self._data_dir, "folders": {}, "batches": {}}
        for root in filter(None, (self._output_dir, self._data_dir)):
            if manifest := _find_latest_version(self._versions(root))[1]:
                self._state = manifest
                break

    @property
    def output_dir(self) -> str:
        if not self._output_dir:
            self._output_dir = Folder(
                self.spark, new_scratch_path(self.spark, "trial")
            ).uri
        return self._output_dir

    def folders(self, name: str) -> list[str]:
        """Return the directories that hold the current version of a table or other output."""
        input_paths = (
            [f"{self._state['inputs']}/{name}.parquet"] if name in INPUT_TABLES else []
        )
        return self._state["folders"].get(name, input_paths)

    def location(self, name: str) -> str | None:
        """Return the directory of the latest export, report or model saved under ``name``."""
        return next(reversed(self.folders(name)), None)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema.

        Jobs may write extra columns that describe a change, such as ``action``. These stay in
        the files as an audit trail and are not part of the table.
        """
        df = self.read_without_updates(name)
        if name == "cars" and self.folders(CAR_UPDATES):
            return _apply_updates(df, self.read(CAR_UPDATES))
        return df

    def read_without_updates(self, name: str) -> DataFrame:
        """Read all rows and keys of a table, applying corrections but not streamed updates."""
        df = _read_table(self.spark, name, self.folders(name))
        if name == "cars" and self.folders(CAR_CORRECTIONS):
            return replace_rows(df, self.read(CAR_CORRECTIONS), "id")
        return df

    def stored_schema(self, name: str) -> StructType:
        """Return the physical schema of a table's oldest files, ignoring its declared schema."""
        return self.spark.read.parquet(self.folders(name)[0]).schema

    def last_batch(self, stream_id: str) -> int:
        """Return the id of a stream's last committed micro-batch, or -1 if there is none."""
        return self._state["batches"].get(stream_id, -1)

    def history(self) -> list[dict[str, Any]]:
        """Return the job name and counters of every commit to ``output_dir``, oldest first."""
        versions_dir = self._versions(self.output_dir)
        latest_version, _ = _find_latest_version(versions_dir)
        return [
            versions_dir.read_json(f"{version}.json")["change"]
            for version in range(1, latest_version + 1)
        ]

    def superseded_folders(self, keep_versions: int) -> list[str]:
        """Return the directories under ``output_dir`` that only expired versions reference."""
        versions_dir = self._versions(self.output_dir)
        latest_version, _ = _find_latest_version(versions_dir)
        expired_paths, retained_paths = set(), set()
        for version in range(1, latest_version + 1):
            for paths in versions_dir.read_json(f"{version}.json")["folders"].values():
                (
                    retained_paths
                    if version > latest_version - keep_versions
                    else expired_paths
                ).update(paths)
        return sorted(
            path
            for path in expired_paths - retained_paths
            if path.startswith(f"{self.output_dir}/")
        )

    @contextmanager
    def transaction(self, job: str) -> Iterator["Transaction"]:
        """Commit all writes in the ``with`` block atomically, unless the block raises."""
        txn = Transaction(self)
        yield txn
        if txn.folders or txn.batches:
            self._commit(job, txn)
        if txn.counters:
            report(job, ok=txn.ok, **txn.counters)

    def _commit(self, job: str, txn: "Transaction") -> None:
        versions_dir = self._versions(self.output_dir)
        latest_version, latest_manifest = _find_latest_version(versions_dir)
        latest_manifest = latest_manifest or self._state
        for name in txn.folders:
            if latest_manifest["folders"].get(name) != self._state["folders"].get(name):
                raise ConcurrentChangeError(f"{name} changed while {job} was running")
        new_manifest = {
            "inputs": latest_manifest["inputs"],
            "folders": {**latest_manifest["folders"], **txn.folders},
            "batches": {**latest_manifest["batches"], **txn.batches},
            "change": {"job": job, **txn.counters},
        }
        try:
            versions_dir.create_json(f"{latest_version + 1}.json", new_manifest)
        except FileExistsError as error:
            raise ConcurrentChangeError(f"another commit overtook {job}") from error
        self._state = new_manifest

    def _versions(self, root: str) -> Folder:
        return Folder(self.spark, f"{root}/_versions")


class Transaction:
    """The pending writes and counters of one job step. Nothing is visible before the commit.

    Write methods accept named conditions and record how many of the written rows match each.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._output_dir = warehouse.output_dir
        self.folders: dict[str, list[str]] = {}
        self.batches: dict[str, int] = {}
        self.counters: dict[str, Any] = {}
        self.ok = True

    def new_folder(self, name: str, append: bool = False) -> str:
        """Allocate a new path whose contents will overwrite ``name``, or be appended to it."""
        path = self._unused_path(name)
        existing_paths = (
            self.folders.get(name, self._warehouse.folders(name)) if append else []
        )
        self.folders[name] = [*existing_paths, path]
        return path

    def save(self, name: str, write: Callable[[str], None]) -> str:
        """Call ``write`` with a new path, which replaces ``name`` only if the call succeeds."""
        path = self._unused_path(name)
        write(path)
        self.folders[name] = [path]
        return path

    def replace(
        self, name: str, rows: DataFrame, **conditions: Column | bool
    ) -> DataFrame:
        """Overwrite a table. Returns the rows read back from storage to avoid recomputing them."""
        if name == "cars":
            self.folders |= {CAR_CORRECTIONS: [], CAR_UPDATES: []}
        return self._write(rows, self.new_folder(name), conditions)

    def append(
        self, name: str, rows: DataFrame, **conditions: Column | bool
    ) -> DataFrame:
        """Append rows without modifying existing files. Returns the appended rows as written."""
        return self._write(rows, self.new_folder(name, append=True), conditions)

    def correct_cars(self, corrections_df: DataFrame) -> None:
        """Replace cars by ``id`` with already materialised corrections.

        While all corrected ids can be broadcast, only ``car_corrections`` is written, so reads
        never shuffle the table. Beyond that size, or if streamed updates would override the
        corrections, ``cars`` is rewritten.
        """
        warehouse = self._warehouse
        pending_df = replace_rows(warehouse.read(CAR_CORRECTIONS), corrections_df, "id")
        if (
            warehouse.folders(CAR_UPDATES)
            or not LookupTable.of_stored(pending_df[["id"]]).is_small
        ):
            self.replace(
                "cars", replace_rows(warehouse.read("cars"), corrections_df, "id")
            )
            return
        self.replace(CAR_CORRECTIONS, pending_df)
        # Include these tables so that the commit fails if another job modified them concurrently.
        for name in ("cars", CAR_UPDATES):
            self.folders.setdefault(name, warehouse.folders(name))

    def record(self, **counters: Any) -> None:
        """Add counters to store with the commit and report once it succeeds."""
        self.counters.update(counters)

    def count(self, rows: DataFrame, **conditions: Column | bool) -> None:
        """Record how many rows match each named condition."""
        self.record(**count_rows(rows, **conditions))

    def _unused_path(self, name: str) -> str:
        return f"{self._output_dir}/{name}/{uuid.uuid4().hex}"

    def _write(
        self, rows: DataFrame, path: str, conditions: dict[str, Column | bool]
    ) -> DataFrame:
        if conditions:
            observed_df, observation = observe_counts(rows, **conditions)
            observed_df.write.parquet(path)
            self.record(**observation.get)
        else:
            rows.write.parquet(path)
        return self._warehouse.spark.read.schema(rows.schema).parquet(path)


def _read_table(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Read a table, scanning its input separately from job output as it may be partitioned."""
    schema = TABLES[name]
    input_paths = [path for path in paths if path.endswith(f"/{name}.parquet")]
    path_groups = filter(
        None, (input_paths, [path for path in paths if path not in input_paths])
    )
    dfs = [spark.read.schema(schema).parquet(*group) for group in path_groups]
    aligned_dfs = [
        df if df.columns == schema.names else df.select(schema.names) for df in dfs
    ]
    return (
        reduce(DataFrame.union, aligned_dfs)
        if dfs
        else create_local_df(spark, [], schema)
    )


def _apply_updates(cars_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Apply the latest update (highest ``row_no``) for each ``external_id`` to the cars."""
    latest_df = last_per_key(updates_df, ["external_id"], ["row_no"])
    update_columns = [
        name for name in cars_df.columns if name not in ("id", "external_id")
    ]
    updates_lookup = LookupTable(
        latest_df, LookupTable.of_stored(updates_df).byte_bound
    )
    return update_rows(cars_df, updates_lookup, "external_id", update_columns).select(
        cars_df.columns
    )


def _find_latest_version(versions_dir: Folder) -> tuple[int, dict[str, Any] | None]:
    """Return the latest version number and its manifest, or ``(0, None)`` if there is none.

    Version numbers are contiguous, so an exponential search avoids listing a long history.
    """
    version, step = 0, 1
    while step:
        if versions_dir.exists(f"{version + step}.json"):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version, versions_dir.read_json(f"{version}.json") if version else None
