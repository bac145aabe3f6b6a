"""Make this package importable on Spark workers."""

import os
from pathlib import Path

from pyspark.sql import SparkSession


def distribute_package(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` when running in local mode.

    On a cluster, the package must be installed or submitted with ``--py-files``.
    """
    if spark.sparkContext.master.partition("[")[0] == "local":
        worker_env = spark.sparkContext.environment
        project_root = str(Path(__file__).parents[1])
        paths = worker_env.get("PYTHONPATH", project_root).split(os.pathsep)
        worker_env["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys([*paths, project_root])
        )
