"""SparkSession setup with recommended settings. The jobs also work with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, which halves the speed of wide projections.
    METHOD_LIMIT_SETTING: "8000",
    # The cleaning rules make thousands of Column calls; capturing their call sites adds seconds.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the recommended defaults."""
    builder = SparkSession.builder.appName("forecourt")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap codegen method size for JIT compilation, unless a limit is already set."""
    if spark.conf.get(METHOD_LIMIT_SETTING, None):
        yield
        return
    spark.conf.set(METHOD_LIMIT_SETTING, RECOMMENDED_SETTINGS[METHOD_LIMIT_SETTING])
    try:
        yield
    finally:
        spark.conf.unset(METHOD_LIMIT_SETTING)
