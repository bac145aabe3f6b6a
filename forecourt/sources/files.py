"""Read and write small metadata files on any Hadoop file system (local, HDFS, object stores)."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. Never deletes files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(str(path))
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self, name: str | None = None) -> bool:
        return self._file_system.exists(self._child(name) if name else self._path)

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically, or raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1, default=str).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._child(name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    def _child(self, name: str) -> Any:
        return self._path_class(self._path, name)
