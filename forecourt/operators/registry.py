"""Maintain the model registry, the model comparison table and the training run log."""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.identity import stable_id
from forecourt.functions.numbers import clip
from forecourt.functions.times import timestamp
from forecourt.operators.joins import LookupTable
from forecourt.operators.merge import conform_to_schema, upsert_rows
from forecourt.sources.schemas import TABLES
from forecourt.sources.scratch import create_local_df

MODEL_VERSION = "3.0.0"

# Maximum absolute value of R² and MAPE stored in the tables.
SCORE_LIMIT = 99.9999

_IMMUTABLE_COLUMNS = ("name", "id", "model_type", "algorithm", "created_at")


def _clip_scores(metrics: DataFrame) -> DataFrame:
    score_columns = {"r2_score": "r2", "mape": "mape"}
    return metrics.withColumns(
        {
            name: clip(score, -SCORE_LIMIT, SCORE_LIMIT)
            for name, score in score_columns.items()
        }
    )


def register(
    registry: DataFrame,
    metrics: DataFrame,
    now: datetime,
    version: str = MODEL_VERSION,
    reactivate: bool = True,
) -> DataFrame:
    """Upsert one row of test metrics per ``model_name`` into the registry and add ``action``.

    Any other registry columns in ``metrics``, such as the settings, are also stored. An existing
    model keeps its id, and also its active flag unless ``reactivate`` is set.
    """
    entries = _clip_scores(metrics).withColumns(
        {
            "name": F.col("model_name"),
            "id": stable_id("model", "model_name"),
            "version": F.lit(version),
            "is_active": F.lit(True),
            "created_at": timestamp(now),
            "updated_at": timestamp(now),
        }
    )
    preserved_columns = (
        _IMMUTABLE_COLUMNS if reactivate else (*_IMMUTABLE_COLUMNS, "is_active")
    )
    update_columns = [
        name
        for name in registry.columns
        if name in entries.columns and name not in preserved_columns
    ]
    return upsert_rows(registry, LookupTable.of(entries), "name", update_columns)


def build_comparison_rows(
    metrics: DataFrame, registry: DataFrame, runs: DataFrame
) -> DataFrame:
    """Build comparison table rows, plus ``model_name``, linked to the latest training run.

    Unregistered models are excluded, and the result is empty if there are no runs.
    """
    models = registry.select(
        F.col("name").alias("model_name"), F.col("id").alias("model_id")
    )
    comparison_df = (
        _clip_scores(metrics)
        .join(models, "model_name")
        .withColumns(
            {
                "id": stable_id(uuid.uuid4().hex, "model_id"),
                "training_run_id": F.lit(get_latest_run_id(runs)).cast("long"),
            }
        )
    )
    valid_df = comparison_df.dropna(subset=["training_run_id"])
    return conform_to_schema(
        valid_df, TABLES["model_comparison_metrics"], keep=["model_name"]
    )


def get_latest_run_id(runs: DataFrame, *statuses: str) -> int | None:
    """Return the id of the most recently created run, optionally filtered by status."""
    candidates = runs.where(F.col("status").isin(*statuses)) if statuses else runs
    return candidates.agg(F.max_by("id", F.struct("created_at", "id"))).first()[0]


@dataclass(frozen=True)
class RunOutcome:
    """The result of a finished training run, as recorded in the run log."""

    status: str
    train_size: int = 0
    test_size: int = 0
    models_trained: Sequence[str] = ()
    best_model_id: str | None = None
    seconds: float | None = None

    def columns(self, now: datetime) -> dict[str, Column]:
        values = {
            "status": self.status,
            "dataset_size": self.train_size + self.test_size,
            "train_size": self.train_size,
            "test_size": self.test_size,
            "models_trained": json.dumps(list(self.models_trained), ensure_ascii=False),
            "best_model_id": self.best_model_id,
            "training_duration_seconds": self.seconds,
        }
        return {
            "run_date": timestamp(now),
            **{name: F.lit(value) for name, value in values.items()},
        }


def start_run(runs: DataFrame) -> DataFrame:
    """Mark the latest pending run as running and set its ``action`` to 'started'."""
    updates = {"status": F.lit("running"), "action": F.lit("started")}
    return _update_run(
        _ensure_action_column(runs), get_latest_run_id(runs, "pending"), updates
    )


def finish_run(runs: DataFrame, outcome: RunOutcome, now: datetime) -> DataFrame:
    """Record the outcome on the latest pending or running run, with ``action`` 'finished'.

    If there is no such run, insert the outcome with the next id and ``action`` 'inserted'.
    """
    runs = _ensure_action_column(runs)
    active_run_id = get_latest_run_id(runs, "pending", "running")
    if active_run_id is not None:
        return _update_run(
            runs, active_run_id, {**outcome.columns(now), "action": F.lit("finished")}
        )
    next_id = runs.agg(F.zeroifnull(F.max("id")) + 1).first()[0]
    new_run_df = create_local_df(
        runs.sparkSession, [(next_id,)], "id bigint"
    ).withColumns(
        {
            **outcome.columns(now),
            "created_at": timestamp(now),
            "action": F.lit("inserted"),
        }
    )
    return runs.union(conform_to_schema(new_run_df, runs.schema))


def _ensure_action_column(runs: DataFrame) -> DataFrame:
    return (
        runs if "action" in runs.columns else runs.withColumn("action", F.lit("kept"))
    )


def _update_run(
    runs: DataFrame, run_id: int | None, updates: Mapping[str, Column]
) -> DataFrame:
    is_target_run = F.col("id") == F.lit(run_id)
    return runs.withColumns(
        {
            name: F.when(is_target_run, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
