"""Train classifiers per speciality, save them, and evaluate them on held-out runners."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.learning.families import Parameters, estimator, standard_estimator
from furlong.learning.interfaces import Estimator, GroupInfo
from furlong.learning.linear import Linear
from furlong.learning.losses import LOSSES, row_loss
from furlong.learning.models import ModelSet, fit_models
from furlong.learning.store import ModelStore
from furlong.operators.bounded import collect_bounded
from furlong.plans.features import filter_specialities, split_features
from furlong.plans.history import with_line_ids
from furlong.plans.scoring import returns_by_month
from furlong.plans.splits import BY_SPECIALITY, SEED, TEST_SHARE, limit_rows
from furlong.schemas import RACE_KEY, SPECIALITIES
from furlong.session import pin
from furlong.sources.file_table import FileTable
from furlong.sources.parameters import SUPPORTED_CLASSIFIERS, build_parameter_registry
from furlong.sources.workspace import Workspace

log = logging.getLogger(__name__)

MAX_REPORT_LINES = 10_000


@dataclass(frozen=True)
class TrainingOptions:
    """Classifier and training data selection. ``row_limit`` is a string: a number or ``max``.

    The last rows are held out by default; with ``shuffle``, a random sample based on ``seed`` is held out.
    """

    classifiers: Sequence[str] = SUPPORTED_CLASSIFIERS
    specialities: Sequence[str] = SPECIALITIES
    row_limit: str | None = None
    test_share: float = TEST_SHARE
    shuffle: bool = False
    seed: int = SEED

    def split(self, history: DataFrame, *extra_columns: str) -> DataFrame:
        """Return labelled features for the selected history rows, with test rows flagged as ``held_out``."""
        selected_df = limit_rows(
            filter_specialities(history, self.specialities), self.row_limit
        )
        return split_features(
            selected_df,
            *extra_columns,
            test_share=self.test_share,
            seed=self.seed if self.shuffle else None,
        )


DEFAULT_OPTIONS = TrainingOptions()


def read_runner_rows(
    spark: SparkSession, table: FileTable, folder: str = ""
) -> DataFrame:
    """Read a folder's ingested history or cards as model input, with line IDs assigned in race order."""
    return with_line_ids(table.at(folder).read(spark))


def get_tuned_model_store(workspace: Workspace) -> ModelStore:
    """Return the store for models produced by training and hyperparameter search."""
    return ModelStore(workspace.models("tuned"))


def train_models(
    history: DataFrame,
    param_files: DataFrame,
    workspace: Workspace,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Train and save a model for each valid parameter file, and score the held-out rows with it."""
    spark = history.sparkSession
    store = get_tuned_model_store(workspace)
    split_df = options.split(history)
    model_set = fit_described(
        split_df.filter("not held_out"),
        build_estimators_from_params(param_files, options),
    )
    scored_df = score_and_report(
        store.save(spark, model_set), split_df.filter("held_out")
    )
    return scored_df.selectExpr(
        "model as classifier", "line_id", "specialite", "label", "score", "prediction"
    )


def fit_family(
    history: DataFrame,
    classifier: str,
    workspace: Workspace,
    parameters: Parameters | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> tuple[ModelSet, DataFrame]:
    """Train and save one model family with per-speciality settings; return the models and the train/test split."""
    split_df = options.split(history)
    estimator_factory = partial(standard_estimator, classifier, parameters=parameters)
    model_set = fit_models(
        split_df.filter("not held_out"), BY_SPECIALITY, estimator_factory
    )
    get_tuned_model_store(workspace).write(history.sparkSession, model_set)
    return model_set, split_df


def score_and_report(model_set: ModelSet, split_df: DataFrame) -> DataFrame:
    """Score rows from a train/test split and log each model's accuracy on the held-out rows.

    Scores are materialised only if the set includes voting models; formula-based scores are cheaper
    to recompute than to write.
    """
    passthrough_columns = ["line_id", "specialite", "held_out", "label"]
    if model_set.only(model_set.votes).models:
        scored_df = pin(model_set.score(split_df, passthrough_columns))
        scored_test_df = scored_df.filter("held_out")
    else:
        scored_df = model_set.score(split_df, passthrough_columns)
        scored_test_df = model_set.score(
            split_df.filter("held_out"), passthrough_columns
        )
    log_accuracy(scored_test_df, ["model", "specialite"])
    return scored_df


def compare_losses(
    history: DataFrame, options: TrainingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Fit a linear classifier for each loss function and return the score and loss of each held-out row."""

    def build_estimators(group: GroupInfo) -> dict:
        return {loss: Linear(loss) for loss in LOSSES if group.has_both_labels}

    split_df = options.split(history)
    scored_df = score_and_report(
        fit_models(split_df.filter("not held_out"), BY_SPECIALITY, build_estimators),
        split_df.filter("held_out"),
    )
    return (
        scored_df.withColumns(
            {"loss": F.col("model"), "margin": F.expr("(2 * label - 1) * score")}
        )
        .withColumn("row_loss", row_loss(F.col("loss")))
        .select(
            "loss", "line_id", "specialite", "label", "score", "row_loss", "prediction"
        )
    )


def backtest(
    history: DataFrame,
    payouts: DataFrame,
    classifier: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Train on the older rows, simulate a one-euro bet on each held-out pick, and report monthly returns."""
    split_df = options.split(
        history.withColumn("runner", F.col("numero")), *RACE_KEY, "runner"
    )
    model_set = fit_models(
        split_df.filter("not held_out"),
        BY_SPECIALITY,
        partial(standard_estimator, classifier),
    )
    scored_df = model_set.score(
        split_df.filter("held_out"), ["specialite", *RACE_KEY, "runner"]
    )
    return returns_by_month(
        scored_df.filter("prediction = 1").withColumnRenamed("runner", "numero"),
        payouts,
    )


def build_estimators_from_params(
    param_files: DataFrame, options: TrainingOptions
) -> dict[tuple[str, str], Estimator]:
    """Build an estimator for each selected speciality and classifier that has a valid parameter file."""
    registry = build_parameter_registry(param_files, options.classifiers)
    entries = collect_bounded(
        registry, len(SUPPORTED_CLASSIFIERS) * len(SPECIALITIES), "registry entries"
    )
    estimators = {}
    for entry in sorted(entries):
        if (
            not entry.selected
            or entry.specialite not in options.specialities
            or entry.state == "absent"
        ):
            continue
        try:
            if entry.state == "broken":
                raise ValueError("it is not a JSON object")
            raw_parameters = json.loads(entry.body).items()
            parameters = {
                name.replace(f"{entry.classifier}__", ""): value
                for name, value in raw_parameters
            }
            estimators[entry.specialite, entry.classifier] = _build_estimator_from_file(
                entry.classifier, entry.specialite, parameters
            )
        except ValueError as error:
            log.warning(
                "skipping %s_%s.json: %s", entry.classifier, entry.specialite, error
            )
    known_file_names = [
        f"{entry.classifier}_{entry.specialite}.json" for entry in entries
    ]
    unknown_files = param_files.filter(
        ~F.col("file_name").isin(known_file_names)
    ).select("file_name")
    for (name,) in sorted(
        collect_bounded(
            unknown_files, MAX_REPORT_LINES, "other files in the model folder"
        )
    ):
        log.warning(
            "skipping %s: it names no supported classifier and speciality", name
        )
    return estimators


def fit_described(
    train_df: DataFrame, estimators: Mapping[tuple[str, str], Estimator]
) -> ModelSet:
    """Fit estimators keyed by (speciality, classifier), skipping specialities that lack either label."""

    def get_group_estimators(group: GroupInfo) -> dict:
        group_estimators = {
            name: candidate
            for (speciality, name), candidate in estimators.items()
            if (speciality,) == group.key
        }
        if not group.has_both_labels:
            log.warning(
                "skipping %s: its training rows all have the same label", *group.key
            )
        return group_estimators if group.has_both_labels else {}

    return fit_models(
        filter_specialities(train_df, {key[0] for key in estimators}),
        BY_SPECIALITY,
        get_group_estimators,
    )


def log_accuracy(scored_test_df: DataFrame, group_columns: Sequence[str]) -> None:
    """Log the prediction accuracy of each group of scored, held-out rows."""
    is_correct = (F.col("prediction") == F.col("label")).cast("double")
    accuracies = scored_test_df.groupBy(*group_columns).agg(
        F.avg(is_correct), F.count("*")
    )
    for *group_key, accuracy, row_count in sorted(
        collect_bounded(accuracies, MAX_REPORT_LINES, "accuracies")
    ):
        log.info(
            "%s: accuracy %.4f on %d held-out runners",
            " ".join(group_key),
            accuracy,
            row_count,
        )


def _build_estimator_from_file(
    classifier: str, speciality: str, parameters: Parameters
) -> Estimator:
    """Build an estimator from a parameter file, which fully specifies it; ``fit_intercept`` defaults to True."""
    return estimator(classifier, speciality, {"fit_intercept": True, **parameters})
