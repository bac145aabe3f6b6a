"""Save and load a price model and its preprocessing pipeline as one self-contained folder.

Dense feature names and parameters are stored in ``state.json``. Vocabularies, their coefficients
and trees are stored as Parquet datasets alongside it, so none has to be written through a single
file. Nothing is pickled.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, fields, is_dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.features.encoding import LabelEncoder, OneHotEncoder, TargetEncoder
from forecourt.features.pipelines import (
    BasicPipeline,
    CorePipeline,
    FullPipeline,
    Pipeline,
)
from forecourt.features.scaling import Scaler
from forecourt.features.study import StudyEncoder, StudyPipeline
from forecourt.functions.vectors import Layout
from forecourt.models.linear import LinearModel
from forecourt.models.training_set import Regressor
from forecourt.models.trees import TreeModel
from forecourt.operators.joins import LookupTable
from forecourt.sources.files import Folder

STATE_FILE = "state.json"


@dataclass(frozen=True)
class PriceModel:
    name: str
    pipeline: Pipeline
    regressor: Regressor
    metrics: dict[str, float | None] = field(default_factory=dict)

    def predict(
        self, cars_df: DataFrame, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add ``predicted_price`` to rows with the ``cars`` schema.

        If ``keep`` is given, return only those columns and the prediction. A large forest
        materialises the rows after each batch of trees, so keeping fewer columns is cheaper.
        """
        features_df = self.pipeline.transform(cars_df)
        if keep is None:
            return self.regressor.predict(features_df)
        required_cols = [
            name for name in features_df.columns if name in (*keep, "features", "hot")
        ]
        return self.regressor.predict(features_df.select(required_cols)).select(
            *keep, "predicted_price"
        )

    def importances(self, max_sparse_features: int = 100) -> dict[str, float]:
        """Return feature importances as fractions of the model's total feature weight.

        Includes all dense features and the top ``max_sparse_features`` sparse features by weight.
        """
        weights = dict(
            zip(self.pipeline.names, self.regressor.feature_weights(), strict=True)
        )
        total = sum(weights.values())
        if (sparse_weights_df := self.regressor.rare_weights()) is not None:
            total += sparse_weights_df.agg(F.sum("weight")).first()[0] or 0.0
            named_df = sparse_weights_df.join(
                self.pipeline.one_hot.rare_columns(), "position"
            )
            ranked_df = named_df.select("feature", "weight").orderBy(
                F.desc("weight"), "feature"
            )
            weights.update(ranked_df.take(max_sparse_features))
        return {name: weight / (total or 1.0) for name, weight in weights.items()}


_SERIALIZABLE_TYPES = {
    cls.__name__: cls
    for cls in (
        PriceModel,
        LinearModel,
        TreeModel,
        Layout,
        BasicPipeline,
        CorePipeline,
        FullPipeline,
        StudyPipeline,
        LabelEncoder,
        OneHotEncoder,
        Scaler,
        StudyEncoder,
        TargetEncoder,
    )
}


def save(spark: SparkSession, artifact: PriceModel | Pipeline, path: str) -> None:
    """Save a model or standalone pipeline to a folder that does not already contain one."""
    pipeline = artifact.pipeline if isinstance(artifact, PriceModel) else artifact
    state = {
        "feature_names": list(pipeline.names),
        **_serialize_state(spark, artifact, str(path)),
    }
    Folder(spark, path).create_json(STATE_FILE, state)


def load(spark: SparkSession, path: str) -> PriceModel | Pipeline:
    """Load a model or pipeline written by ``save``, even if the folder has since been moved."""
    return _deserialize_state(
        spark, Folder(spark, path).read_json(STATE_FILE), str(path)
    )


def _serialize_state(spark: SparkSession, obj: Any, path: str) -> dict[str, Any]:
    if isinstance(obj, LookupTable):
        obj.rows.write.parquet(path)
        return {"table": obj.rows.schema.toDDL(), "bytes": obj.byte_bound}
    if is_dataclass(obj):
        field_states = {
            attr.name: _serialize_state(
                spark, getattr(obj, attr.name), f"{path}/{attr.name}"
            )
            for attr in fields(obj)
        }
        return {"type": type(obj).__name__, "parts": field_states}
    return {"value": obj}


def _deserialize_state(spark: SparkSession, state: dict[str, Any], path: str) -> Any:
    if "table" in state:
        return LookupTable(
            spark.read.schema(state["table"]).parquet(path), state["bytes"]
        )
    if "type" in state:
        field_values = {
            name: _deserialize_state(spark, field_state, f"{path}/{name}")
            for name, field_state in state["parts"].items()
        }
        return _SERIALIZABLE_TYPES[state["type"]](**field_values)
    return state["value"]
