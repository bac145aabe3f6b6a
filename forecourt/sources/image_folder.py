"""A data source that lists the image directory on the executors.

Spark's file sources collect all file names into one list before a scan, and skip empty files. This
source does neither. Each task streams the directory entries and stats only those in its own hash
partition, since stat calls are the bottleneck on a mounted directory. Other file systems are
listed through PyArrow.
"""

import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.shipping import distribute_package
from forecourt.sources.files import Folder
from forecourt.sources.schemas import TABLES

FILES_PER_BATCH = 10_000


class FolderListingDataSource(DataSource):
    """Lists a directory's files. Options: ``path`` (a URI) and ``tasks`` (the partition count)."""

    @classmethod
    def name(cls) -> str:
        return "forecourt_folder"

    def schema(self) -> StructType:
        return TABLES["image_files"]

    def reader(self, schema: StructType) -> DataSourceReader:
        return _FolderListingReader(
            self.options["path"], int(self.options["tasks"]), to_arrow_schema(schema)
        )


@dataclass
class _FolderListingReader(DataSourceReader):
    folder: str
    tasks: int
    columns: pa.Schema

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(partition_id) for partition_id in range(self.tasks)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        def belongs_to_partition(name: str) -> bool:
            is_hidden = name.startswith((".", "_"))
            return (
                not is_hidden
                and zlib.crc32(os.fsencode(name)) % self.tasks == partition.value
            )

        list_files = (
            _list_mounted_files
            if self.folder.startswith("file:")
            else _list_remote_files
        )
        files = list_files(self.folder, belongs_to_partition)
        while rows := list(islice(files, FILES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=self.columns)


def _list_mounted_files(
    folder: str, wanted: Callable[[str], bool]
) -> Iterator[tuple[str, int, int]]:
    """Yield the name, size and modification time in microseconds of each matching file."""
    with os.scandir(folder.removeprefix("file:")) as entries:
        for entry in entries:
            if wanted(entry.name) and entry.is_file():
                file_stat, name = entry.stat(), os.fsencode(entry.name).decode(
                    errors="replace"
                )
                yield name, file_stat.st_size, file_stat.st_mtime_ns // 1000


def _list_remote_files(
    folder: str, wanted: Callable[[str], bool]
) -> Iterator[tuple[str, int, int]]:
    file_system, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    for file_info in file_system.get_file_info(fs.FileSelector(path)):
        if wanted(file_info.base_name) and file_info.is_file:
            yield file_info.base_name, file_info.size, file_info.mtime_ns // 1000


def list_images(spark: SparkSession, folder: str, tasks: int = 8) -> DataFrame:
    """List a directory's non-hidden files as ``image_files`` rows, without opening them.

    The directory is listed again each time the DataFrame is evaluated. Raises
    ``FileNotFoundError`` if it does not exist.
    """
    if not (hadoop_folder := Folder(spark, folder)).exists():
        raise FileNotFoundError(f"no folder at {folder}")
    distribute_package(spark)
    spark.dataSource.register(FolderListingDataSource)
    return (
        spark.read.format(FolderListingDataSource.name())
        .option("tasks", tasks)
        .load(hadoop_folder.uri)
    )
