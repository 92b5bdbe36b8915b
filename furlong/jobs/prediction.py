"""Predict which runners on the race cards will finish first or second."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.days import get_distinct_dates
from furlong.jobs.training import (
    DEFAULT_OPTIONS,
    MAX_REPORT_LINES,
    TrainingOptions,
    build_estimators_from_params,
    fit_described,
    get_tuned_model_store,
)
from furlong.learning.families import panel
from furlong.learning.interfaces import GroupInfo
from furlong.learning.models import ModelSet, fit_models
from furlong.learning.store import ModelStore
from furlong.operators.bounded import collect_bounded, create_local_df
from furlong.operators.skew import broadcast_or_salted_join
from furlong.operators.unions import union_all
from furlong.plans.features import (
    filter_specialities,
    materialise_features,
    with_features,
)
from furlong.plans.scaling import robust_scaling
from furlong.plans.scoring import MAX_PICKS_PER_RACE, cap_per_race
from furlong.plans.splits import BY_SPECIALITY, hold_out_at_random
from furlong.schemas import RACE_KEY, SPECIALITIES
from furlong.session import pin
from furlong.sources.file_table import validate_write_mode
from furlong.sources.workspace import Workspace

log = logging.getLogger(__name__)


def predict_places(
    cards: DataFrame,
    history: DataFrame,
    param_files: DataFrame,
    workspace: Workspace,
    options: TrainingOptions = DEFAULT_OPTIONS,
    folder: str = "",
    mode: str = "append",
) -> DataFrame:
    """Score the cards and write the picks, first training any model that has only a parameter file."""
    validate_write_mode(mode)
    cards = filter_specialities(cards, options.specialities)
    model_sets = load_or_train_models(cards, history, param_files, workspace, options)
    picks = pin(predict_picks(cards, model_sets))
    write_picks(picks, cards, model_sets, workspace.picks.at(folder), mode)
    pick_counts_df = picks.groupBy("specialite", "index_classifier").count()
    pick_counts = {
        row[:2]: row[2]
        for row in collect_bounded(pick_counts_df, MAX_REPORT_LINES, "models")
    }
    card_counts = _count_by_speciality(cards)
    for key in sorted(_get_available_models(model_sets)):
        log.info(
            "%s %s: %d cards read, %d picks made",
            *key,
            card_counts[key[0]],
            pick_counts.get(key, 0),
        )
    return picks


def load_or_train_models(
    cards: DataFrame,
    history: DataFrame,
    param_files: DataFrame,
    workspace: Workspace,
    options: TrainingOptions,
) -> list[ModelSet]:
    """Load the selected models for the cards' specialities; train and save any that have only a parameter file."""
    spark = cards.sparkSession
    store = get_tuned_model_store(workspace)
    specialities = list(_count_by_speciality(cards))
    model_sets = store.load(
        spark, options.classifiers, F.col("specialite").isin(specialities)
    )
    missing_keys = set(
        product(specialities, options.classifiers)
    ) - _get_available_models(model_sets)
    if missing_keys:
        estimators = {
            key: estimator
            for key, estimator in build_estimators_from_params(
                param_files, options
            ).items()
            if key in missing_keys
        }
        if estimators:
            model_sets.append(
                store.save(
                    spark,
                    fit_described(
                        options.split(history).filter("not held_out"), estimators
                    ),
                )
            )
    for speciality, classifier in sorted(
        missing_keys - _get_available_models(model_sets)
    ):
        log.warning(
            "skipping %s for %s: it has no model and none could be trained",
            classifier,
            speciality,
        )
    return model_sets


def predict_with_ensemble(
    cards: DataFrame,
    history: DataFrame,
    workspace: Workspace,
    folder: str = "",
    mode: str = "append",
    cap: int | None = MAX_PICKS_PER_RACE,
) -> DataFrame:
    """Score the cards with five classifiers and write each one's picks for races where it stays within ``cap``.

    Classifiers are trained only for specialities that have no saved models.
    """
    validate_write_mode(mode)
    spark = cards.sparkSession
    store = ModelStore(workspace.models("panel"))
    model_sets = store.load(spark)
    untrained = set(_count_by_speciality(cards)) - {
        speciality for speciality, _ in _get_available_models(model_sets)
    }
    if untrained:
        train_df = hold_out_at_random(filter_specialities(history, untrained)).filter(
            "not held_out"
        )
        model_sets.append(
            store.save(spark, fit_panel(materialise_features(train_df), BY_SPECIALITY))
        )
    for speciality in sorted(
        untrained - {speciality for speciality, _ in _get_available_models(model_sets)}
    ):
        log.warning("skipping %s: its history has too little to train on", speciality)

    capped_df = cap_per_race(
        predict_picks(cards, model_sets), ["index_classifier", "specialite"], cap
    ).drop("race_picks")
    picks = pin(capped_df.withColumn("specialite", F.translate("specialite", "_", " ")))
    write_picks(picks, cards, model_sets, workspace.picks.at(folder), mode)
    return picks


def fit_panel(rows: DataFrame, keys: Sequence[str]) -> ModelSet:
    """Fit the five classifiers on robust-scaled features for every group that contains both labels."""

    def build_estimators(group: GroupInfo) -> dict:
        return panel() if group.has_both_labels else {}

    return fit_models(rows, keys, build_estimators, robust_scaling)


def predict_picks(cards: DataFrame, model_sets: Sequence[ModelSet]) -> DataFrame:
    """Return one row per model and runner predicted to place, with the model's ``score``."""
    cards_with_raw_values = cards.withColumns(
        {"filed_numero": F.col("numero"), "filed_rapport": F.col("rapport")}
    )
    passthrough_columns = [
        "line_id",
        *RACE_KEY,
        "filed_numero",
        "nom",
        "filed_rapport",
        "specialite",
        "hippo_code",
    ]
    scored_df = union_all(
        model_set.score(with_features(cards_with_raw_values), passthrough_columns)
        for model_set in model_sets or [ModelSet(BY_SPECIALITY, {}, {})]
    )
    return scored_df.filter("prediction = 1").selectExpr(
        "model as index_classifier",
        "line_id",
        *RACE_KEY,
        "filed_numero as numero",
        "prediction as place",
        "nom",
        "filed_rapport as rapport",
        "specialite",
        "hippo_code",
        "score",
    )


def write_picks(
    picks: DataFrame,
    cards: DataFrame,
    model_sets: Sequence[ModelSet],
    table: FileTable,
    mode: str = "append",
) -> None:
    """Overwrite the picks table, or upsert into it, replacing existing picks for the same models and races."""
    if mode == "overwrite":
        table.write(picks, "overwrite")
        return
    if table.exists(picks.sparkSession):
        retained_df = _drop_superseded_picks(
            table.read(picks.sparkSession, get_distinct_dates(cards)),
            cards,
            _get_available_models(model_sets),
        )
        picks = pin(retained_df.unionByName(picks.select(*table.columns)))
    table.replace(picks, covered=cards)


def _count_by_speciality(cards: DataFrame) -> dict[str, int]:
    counts = filter_specialities(cards).groupBy("specialite").count()
    return dict(collect_bounded(counts, len(SPECIALITIES), "specialities"))


def _get_available_models(model_sets: Sequence[ModelSet]) -> set[tuple[str, str]]:
    return {
        (key[0], name)
        for model_set in model_sets
        for key, models in model_set.models.items()
        for name in models
    }


def _drop_superseded_picks(
    existing_picks: DataFrame, cards: DataFrame, models: Collection[tuple[str, str]]
) -> DataFrame:
    """Drop the given models' existing picks for races that have cards in the model's speciality."""
    models_df = create_local_df(
        cards.sparkSession, models, "filed_under string, index_classifier string"
    )
    race_columns = [
        name for name in ("folder", *RACE_KEY) if name in existing_picks.columns
    ]
    rescored_keys = (
        cards.selectExpr(*race_columns, "specialite as filed_under")
        .distinct()
        .join(models_df, "filed_under")
    )
    normalised_picks = existing_picks.withColumn(
        "filed_under", F.translate("specialite", " ", "_")
    )
    return broadcast_or_salted_join(
        normalised_picks, rescored_keys, rescored_keys.columns, "left_anti"
    ).drop("filed_under")
