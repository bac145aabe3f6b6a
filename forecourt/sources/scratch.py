"""Materialise intermediate results on shared storage so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.sources.files import Folder

# Session config declaring that a ``file:`` directory is mounted on every node of the cluster.
SHARED_MOUNT_SETTING = "spark.forecourt.sharedMount"

_SINGLE_NODE_MASTER_PATTERN = (
    r"local(-cluster)?(\[.*\])?|spark://(localhost|127\.[\d.]+):\d+"
)


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder that
    lasts as long as the process. A cluster refuses a folder on a machine's own disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="forecourt-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    is_shared_mount = spark.conf.get(SHARED_MOUNT_SETTING, None) == "true"
    if not (
        is_shared_mount or re.fullmatch(_SINGLE_NODE_MASTER_PATTERN, sc.master)
    ) and _is_local_path(spark, root):
        raise RuntimeError(
            f"{root} is local; set {SHARED_MOUNT_SETTING} if all machines mount it"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether a path is local. Paths without a scheme use the default file system."""
    return (urlparse(path).scheme or urlparse(Folder(spark, path).uri).scheme) == "file"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage. Best for narrow rows read in full."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Materialise a DataFrame as Parquet. Best for wide rows that benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, "stage")
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_df(
    spark: SparkSession,
    rows: Iterable[Sequence[Any] | Mapping[str, Any]],
    schema: StructType | str,
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without running a task.

    Each row is a sequence in schema order, or a mapping in which missing columns are null.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
