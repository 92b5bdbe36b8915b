"""Training, validation and prediction queries for the place classifiers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from furlong.days import get_date_span
from furlong.jobs import prediction, training
from furlong.jobs.daily import run_daily_pipeline
from furlong.jobs.replay import replay_months
from furlong.jobs.search import search_models
from furlong.jobs.tracks import predict_by_track
from furlong.learning import validation
from furlong.learning.ablation import evaluate_feature_ablation
from furlong.learning.families import Parameters
from furlong.learning.models import fit_models
from furlong.learning.studies import run_hinge_baseline, runner_clusters
from furlong.learning.terms import build_term_report
from furlong.plans.evaluation import evaluate_predictions
from furlong.plans.features import labelled_features, split_features
from furlong.plans.splits import BY_SPECIALITY
from furlong.session import pin
from furlong.sources.parameters import (
    parse_classifier_names,
    build_parameter_registry,
    parse_parameter_files,
)
from furlong.sources.tables import read_table, read_tables
from furlong.sources.workspace import Workspace


def model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the parameter files into one row per classifier, speciality and parameter."""
    return parse_parameter_files(read_table(spark, data_dir, "param_files"))


def model_registry(
    spark: SparkSession, data_dir: str, names: str | None = "Ridge,ada,mlp,svc"
) -> DataFrame:
    """Report which classifiers have a valid parameter file and which are selected by ``names``."""
    return build_parameter_registry(
        read_table(spark, data_dir, "param_files"), parse_classifier_names(names)
    ).drop("body")


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the variance of each polynomial term up to degree two, and whether the term is selected."""
    return build_term_report(_read_training_rows(spark, data_dir))


def design_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature preprocessing per speciality, then apply the saved version to the race cards."""
    fitted_models = fit_models(
        _read_training_rows(spark, data_dir), BY_SPECIALITY, lambda _: {}
    )
    saved_designs = training.get_tuned_model_store(
        Workspace.scratch(spark)
    ).save_designs(spark, fitted_models)
    return saved_designs.vectors(
        labelled_features(read_table(spark, data_dir, "race_cards")),
        ["line_id", "specialite"],
    )


def ridge_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge classifier per speciality and score every runner."""
    return _evaluate_classifier(spark, data_dir, "ridgeclassifier").drop("leaf")


def adaboost_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AdaBoost ensemble of decision stumps per speciality and score every runner."""
    return _evaluate_classifier(spark, data_dir, "adaboostclassifier").drop("leaf")


def linear_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear classifier with each speciality's own loss and penalty, and score every runner."""
    return _evaluate_classifier(spark, data_dir, "sgdclassifier").drop("leaf")


def mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multilayer perceptron with one hidden layer per speciality and score every runner."""
    return _evaluate_classifier(spark, data_dir, "mlpclassifier").drop("leaf")


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small random forest per speciality and score every runner."""
    return _evaluate_classifier(spark, data_dir, "randomforestclassifier").drop("leaf")


def tree_classifier(
    spark: SparkSession,
    data_dir: str,
    criterion: str = "gini",
    max_depth: int | None = 5,
    max_features: int | str | None = None,
) -> DataFrame:
    """Fit a decision tree per speciality and return each runner's score and leaf."""
    parameters = {
        "criterion": criterion,
        "max_depth": max_depth,
        "max_features": max_features,
    }
    return _evaluate_classifier(spark, data_dir, "decisiontreeclassifier", parameters)


def linear_loss_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear classifiers across all eight loss functions on the holdout set."""
    return training.compare_losses(_read_history(spark, data_dir))


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model per parameter file, and score the holdout set with each."""
    input_dfs = read_tables(spark, data_dir, "runner_history", "param_files")
    return training.train_models(*input_dfs, Workspace.scratch(spark))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every trained model on the holdout set: accuracy, hit rate, recall and ROC AUC."""
    return evaluate_predictions(
        train_models(spark, data_dir), ["classifier", "specialite"]
    )


def search_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, save and evaluate the best hyperparameters per classifier family and speciality."""
    return search_models(_read_history(spark, data_dir), Workspace.scratch(spark))


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the ridge classifier together with its feature preprocessing."""
    return validation.cross_validate(
        split_features(_read_history(spark, data_dir)), "ridgeclassifier"
    )


def learning_curve(
    spark: SparkSession, data_dir: str, classifier: str = "ridgeclassifier"
) -> DataFrame:
    """Report a classifier's accuracy at increasing training set sizes."""
    return validation.learning_curve(
        split_features(_read_history(spark, data_dir)), classifier
    )


def predict_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate picks for the race cards with every model defined by a parameter file."""
    input_dfs = read_tables(
        spark, data_dir, "race_cards", "runner_history", "param_files"
    )
    return prediction.predict_places(*input_dfs, Workspace.scratch(spark)).drop(
        "rapport", "score"
    )


def predict_places_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate picks with five classifiers, keeping only races where a classifier picks at most three runners."""
    input_dfs = read_tables(spark, data_dir, "race_cards", "runner_history")
    return prediction.predict_with_ensemble(*input_dfs, Workspace.scratch(spark)).drop(
        "score"
    )


def track_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each race card with classifiers trained only on that track's history."""
    input_dfs = read_tables(spark, data_dir, "race_cards", "runner_history")
    return predict_by_track(*input_dfs, Workspace.scratch(spark))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily pipeline from the first programme date to the day after the last."""
    input_dfs = read_tables(
        spark,
        data_dir,
        "programme_docs",
        "runner_docs",
        "payout_docs",
        "runner_history",
    )
    dates = get_date_span(input_dfs[0]) or [date.today()]
    return run_daily_pipeline(
        *input_dfs, Workspace.scratch(spark), dates[0], dates[-1] + timedelta(1)
    )


def replay_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all months from the raw documents and report each classifier's simulated earnings."""
    table_names = (
        "programme_docs",
        "runner_docs",
        "payout_docs",
        "runner_history",
        "param_files",
    )
    return replay_months(
        *read_tables(spark, data_dir, *table_names), Workspace.scratch(spark)
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's importance by evaluating the ridge classifier without it on the holdout set."""
    return evaluate_feature_ablation(
        split_features(_read_history(spark, data_dir)), "ridgeclassifier"
    )


def backtest_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ridge classifier by month on the holdout set, staking one euro per pick."""
    return training.backtest(
        *read_tables(spark, data_dir, "runner_history", "payouts"), "ridgeclassifier"
    )


def trot_hinge_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the harness-racing baseline on the raw numeric features, evaluate it and score the race cards."""
    scored_df = pin(
        run_hinge_baseline(
            *read_tables(spark, data_dir, "runner_history", "race_cards")
        )
    )
    training.log_accuracy(scored_df.filter("label is not null"), ["source"])
    return scored_df


def cluster_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group harness runners into three clusters and evaluate the clustering on the holdout set."""
    return runner_clusters(_read_history(spark, data_dir))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runner_history")


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_features(_read_history(spark, data_dir)).filter("not held_out")


def _evaluate_classifier(
    spark: SparkSession,
    data_dir: str,
    classifier: str,
    parameters: Parameters | None = None,
) -> DataFrame:
    fitted_models, features_df = training.fit_family(
        _read_history(spark, data_dir), classifier, Workspace.scratch(spark), parameters
    )
    return training.score_and_report(fitted_models, features_df).drop("model")
