"""Job metrics, emitted as log records so that any logging handler can consume them."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)
logger.setLevel(logging.INFO)


@dataclass(frozen=True)
class Report:
    job: str
    ok: bool
    counters: dict[str, Any]


def report(job: str, *, ok: bool = True, **counters: Any) -> None:
    """Log a job's counters at INFO level, or at ERROR level if ``ok`` is false."""
    logger.log(
        logging.INFO if ok else logging.ERROR,
        "%s %s",
        job,
        json.dumps(counters, default=str),
        extra={"report": Report(job, ok, counters)},
    )


def count_rows(rows: DataFrame, **conditions: Column | bool) -> dict[str, int]:
    """Count the rows that match each named condition in a single pass."""
    return rows.agg(*_counts(conditions)).first().asDict()


def observe_counts(
    rows: DataFrame, **conditions: Column | bool
) -> tuple[DataFrame, Observation]:
    """Count matching rows during a write, without an extra pass. Retried tasks are counted once.

    The counts are available from ``Observation.get`` once the returned DataFrame is written.
    """
    observation = Observation()
    return rows.observe(observation, *_counts(conditions)), observation


def _counts(conditions: dict[str, Column | bool]) -> list[Column]:
    return [
        F.count_if(F.lit(condition)).alias(name)
        for name, condition in conditions.items()
    ]


class _ReportHandler(logging.Handler):
    def __init__(self) -> None:
        super().__init__()
        self.reports: list[Report] = []

    def emit(self, record: logging.LogRecord) -> None:
        self.reports.append(record.report)


@contextmanager
def captured_reports() -> Iterator[list[Report]]:
    """Capture the reports logged inside the ``with`` block."""
    handler = _ReportHandler()
    logger.addHandler(handler)
    try:
        yield handler.reports
    finally:
        logger.removeHandler(handler)
