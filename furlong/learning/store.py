"""Save and load fitted models as JSON strings in a Parquet table."""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from furlong.learning.boosting import BoostedModel
from furlong.learning.design import Design, RescaledDesign, Scaling
from furlong.learning.linear import LinearModel
from furlong.learning.models import ModelSet
from furlong.learning.neighbours import NeighbourModel
from furlong.learning.network import NetworkModel
from furlong.learning.training import MAX_GROUPS, with_group_numbers
from furlong.learning.trees import ForestModel
from furlong.operators.bounded import collect_bounded, create_local_df
from furlong.schemas import to_ddl
from furlong.sources.file_table import FileTable

MAX_LOADED_MODELS = 8 * MAX_GROUPS

_SAVED_TYPES = {
    cls.__name__: cls
    for cls in (
        Scaling,
        Design,
        RescaledDesign,
        LinearModel,
        NetworkModel,
        ForestModel,
        BoostedModel,
        NeighbourModel,
    )
}


@dataclass(frozen=True)
class ModelStore:
    """A table with one row per classifier and group, holding the model and its feature preprocessing.

    Saving overwrites existing models with the same classifier and speciality and leaves all others unchanged.
    """

    path: str
    keys: Sequence[str] = ("specialite",)

    def save(self, spark: SparkSession, model_set: ModelSet) -> ModelSet:
        """Write a model set and reload it, so that downstream steps use the persisted models."""
        version_id = self.write(spark, model_set)
        return next(
            iter(self.load(spark, where=F.col("edition") == version_id)), model_set
        )

    def save_designs(self, spark: SparkSession, model_set: ModelSet) -> ModelSet:
        """Save only the designs, under the classifier name ``none``, and reload them."""
        designs_only = dataclasses.replace(
            model_set, models={key: {"none": None} for key in model_set.designs}
        )
        return dataclasses.replace(self.save(spark, designs_only), models={})

    def write(self, spark: SparkSession, model_set: ModelSet) -> str:
        """Write all models in a set and return their version ID (``edition``). k-NN training rows are written first."""
        knn = model_set.only(model_set.votes)
        version_id = uuid.uuid4().hex
        if knn.models:
            train_df = with_group_numbers(model_set.rows, self.keys, knn.models).drop(
                "group"
            )
            train_df.write.parquet(f"{self.path}/voters/{version_id}")
        rows = [
            (name, *key, version_id, design_json, to_json(model))
            for key, design_json in zip(
                model_set.designs, map(to_json, model_set.designs.values()), strict=True
            )
            for name, model in model_set.models.get(key, {}).items()
        ]
        if rows:
            self._table.replace(
                create_local_df(spark, rows, to_ddl(self._table.columns))
            )
        return version_id

    def load(
        self,
        spark: SparkSession,
        classifiers: Collection[str] | None = None,
        where: Column | None = None,
    ) -> list[ModelSet]:
        """Load models, optionally filtered. Models that were saved together are returned as one set."""
        models_df = self._table.read(spark)
        if classifiers is not None:
            models_df = models_df.filter(F.col("classifier").isin(list(classifiers)))
        if where is not None:
            models_df = models_df.filter(where)
        model_sets = {}
        for name, *key, version_id, design_json, model_json in sorted(
            collect_bounded(models_df, MAX_LOADED_MODELS, "models")
        ):
            model_set = model_sets.setdefault(version_id, ModelSet(self.keys, {}, {}))
            model = from_json(model_json)
            if tuple(key) not in model_set.designs:
                model_set.designs[tuple(key)] = from_json(design_json)
            model_set.models.setdefault(tuple(key), {})[name] = model
            if isinstance(model, NeighbourModel) and model_set.rows is None:
                train_df = spark.read.parquet(f"{self.path}/voters/{version_id}")
                model_sets[version_id] = dataclasses.replace(model_set, rows=train_df)
        return list(model_sets.values())

    @property
    def _table(self) -> FileTable:
        columns = dict.fromkeys(
            ["classifier", *self.keys, "edition", "design", "model"], "string"
        )
        return FileTable(f"{self.path}/fitted", columns, ("classifier", "specialite"))


def to_json(value: Any) -> str:
    """Serialise a design or model to JSON that round-trips losslessly."""

    def encode_object(obj: Any) -> dict:
        if isinstance(obj, np.ndarray):
            return {
                "type": obj.dtype.name,
                "shape": obj.shape,
                "values": obj.ravel().tolist(),
            }
        return {"type": type(obj).__name__, **vars(obj)}

    return json.dumps(value, default=encode_object)


def from_json(text: str) -> Any:
    """Deserialise a design or model. Only allowlisted types and arrays are built, so a file cannot execute code."""

    def decode_object(fields: dict) -> Any:
        type_name = fields.pop("type")
        if type_name in _SAVED_TYPES:
            return _SAVED_TYPES[type_name](**fields)
        return np.array(fields["values"], type_name).reshape(fields["shape"])

    return json.loads(text, object_hook=decode_object)
