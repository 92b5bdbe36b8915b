"""Registry of classifier families, their default hyperparameters, and overrides from parameter files."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from furlong.learning.boosting import Boosting
from furlong.learning.interfaces import Estimator, GroupInfo
from furlong.learning.linear import Linear, Ridge
from furlong.learning.neighbours import Neighbours
from furlong.learning.network import Network
from furlong.learning.trees import Forest

Parameters = Mapping[str, Any]


def _whole(value: Any) -> int:
    if (
        isinstance(value, bool)
        or not isinstance(value, int | float)
        or value != int(value)
        or value < 1
    ):
        raise ValueError(f"{value!r} is not a positive whole number")
    return int(value)


def _parse_bool(value: Any) -> bool:
    if not isinstance(value, bool):
        raise ValueError(f"{value!r} is neither true nor false")
    return value


def _parse_hidden_layer_size(value: Any) -> int:
    return _whole(value[0] if isinstance(value, list) and len(value) == 1 else value)


def _parse_loss(value: Any) -> str:
    return "log" if value == "log_loss" else str(value)


_TREE_PARAMETERS = {
    "criterion": ("criterion", str),
    "max_depth": ("max_depth", lambda value: None if value is None else _whole(value)),
    "max_features": ("max_features", lambda value: value),
    "min_samples_split": ("min_samples_split", _whole),
}

# Maps each family to its estimator class and to {parameter file key: (estimator field, value parser)}.
# Other parameters, such as solvers and learning rate schedules, only affect how the same optimum is
# reached and are ignored.
_FAMILIES = {
    "adaboostclassifier": (
        Boosting,
        {"n_estimators": ("stumps", _whole), "learning_rate": ("rate", float)},
    ),
    "ridgeclassifier": (
        Ridge,
        {"fit_intercept": ("fit_intercept", _parse_bool), "alpha": ("alpha", float)},
    ),
    "sgdclassifier": (
        Linear,
        {
            "loss": ("loss", _parse_loss),
            "penalty": ("penalty", str),
            "alpha": ("alpha", float),
            "fit_intercept": ("fit_intercept", _parse_bool),
            "max_iter": ("max_passes", _whole),
        },
    ),
    "mlpclassifier": (
        Network,
        {
            "hidden_layer_sizes": ("units", _parse_hidden_layer_size),
            "activation": ("activation", str),
            "early_stopping": ("early_stopping", _parse_bool),
            "alpha": ("alpha", float),
            "max_iter": ("max_passes", _whole),
        },
    ),
    "kneighborsclassifier": (
        Neighbours,
        {"n_neighbors": ("k", _whole), "metric": ("metric", str)},
    ),
    "decisiontreeclassifier": (Forest, _TREE_PARAMETERS),
    "randomforestclassifier": (
        Forest,
        {**_TREE_PARAMETERS, "n_estimators": ("trees", _whole)},
    ),
}

# Overrides of the estimator defaults: family-wide settings, and settings tuned per speciality.
_FAMILY_SETTINGS = {
    "randomforestclassifier": {"trees": 10, "max_features": 1, "bootstrap": True}
}
_TUNED_SETTINGS = {
    ("adaboostclassifier", "trot_attele"): {"stumps": 20},
    ("adaboostclassifier", "trot_monte"): {"stumps": 20},
    ("adaboostclassifier", "plat"): {"stumps": 60, "rate": 0.5},
    ("adaboostclassifier", "obstacle"): {"stumps": 70},
    ("ridgeclassifier", "trot_attele"): {"fit_intercept": False},
    ("ridgeclassifier", "trot_monte"): {"fit_intercept": False},
    ("ridgeclassifier", "plat"): {"fit_intercept": False},
    ("sgdclassifier", "trot_monte"): {"loss": "log", "penalty": "l1"},
    ("sgdclassifier", "plat"): {"loss": "huber", "penalty": "elasticnet"},
    ("sgdclassifier", "obstacle"): {"loss": "huber"},
}


def estimator(
    classifier: str, specialite: str | None = None, parameters: Parameters | None = None
) -> Estimator:
    """Build a family's estimator from the speciality's tuned settings, overridden by ``parameters``.

    Raises ValueError if a parameter value is invalid for the family.
    """
    estimator_cls, supported_parameters = _FAMILIES[classifier]
    settings = {
        **_FAMILY_SETTINGS.get(classifier, {}),
        **_TUNED_SETTINGS.get((classifier, specialite), {}),
    }
    try:
        for name, value in (parameters or {}).items():
            if name in supported_parameters:
                setting, parse = supported_parameters[name]
                settings[setting] = parse(value)
        return estimator_cls(**settings)
    except (TypeError, OverflowError) as error:
        raise ValueError(
            f"a parameter of {classifier} has the wrong type: {error}"
        ) from error


def standard_estimator(
    classifier: str, group: GroupInfo, parameters: Parameters | None = None
) -> dict[str, Estimator]:
    """Return ``{classifier: estimator}`` for the group's speciality (``key[0]``), or ``{}`` if it cannot be fitted.

    Only ridge regression and k-nearest neighbours can be fitted when all runners have the same label.
    """
    if group.has_both_labels or classifier in (
        "ridgeclassifier",
        "kneighborsclassifier",
    ):
        return {classifier: estimator(classifier, group.key[0], parameters)}
    return {}


def panel() -> dict[str, Estimator]:
    """Return the all-in-one predictor's ensemble of five classifiers, with the same settings for every speciality."""
    return {
        "sgdclassifier": estimator(
            "sgdclassifier", parameters={"loss": "squared_hinge"}
        ),
        "kneighborsclassifier": estimator("kneighborsclassifier"),
        "decisiontreeclassifier": estimator("decisiontreeclassifier"),
        "randomforestclassifier": estimator("randomforestclassifier"),
        "adaboostclassifier": estimator("adaboostclassifier"),
    }
