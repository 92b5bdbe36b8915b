"""Spark ML pipeline stages for feature conversion and preprocessing, usable with any built-in estimator."""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from furlong.learning.models import ModelSet, fit_models
from furlong.learning.store import from_json, to_json
from furlong.plans.features import with_features, with_label
from furlong.plans.scaling import robust_scaling, standard_scaling
from furlong.plans.splits import BY_SPECIALITY
from furlong.session import pin

_SCALING_METHODS = {"standard": standard_scaling, "robust": robust_scaling}


class RunnerFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Converts the feature columns of runner rows in place and adds ``label``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_features(with_label(dataset))


class FeaturePreparation(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits each speciality's feature preprocessing (its design) on converted features.

    The selected terms differ between specialities, so train any downstream estimator on a single speciality.
    """

    scaling = Param(
        Params._dummy(), "scaling", "standard or robust", TypeConverters.toString
    )

    def __init__(self, scaling: str = "standard"):
        super().__init__()
        self._set(scaling=scaling)

    def _fit(self, dataset: DataFrame) -> PreparedFeatures:
        model_set = fit_models(
            pin(dataset),
            BY_SPECIALITY,
            lambda _: {},
            _SCALING_METHODS[self.getOrDefault(self.scaling)],
        )
        return PreparedFeatures(
            json.dumps(
                {name: to_json(design) for (name,), design in model_set.designs.items()}
            )
        )


class PreparedFeatures(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the design vector as the ``features`` column."""

    designs = Param(
        Params._dummy(),
        "designs",
        "each speciality's design as JSON",
        TypeConverters.toString,
    )

    def __init__(self, designs: str = "{}"):
        super().__init__()
        self._set(designs=designs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        designs = {
            (name,): from_json(design_json)
            for name, design_json in json.loads(self.getOrDefault(self.designs)).items()
        }
        features_df = ModelSet(BY_SPECIALITY, designs, {}).vectors(
            dataset, dataset.columns
        )
        return features_df.withColumn("features", array_to_vector("features"))
