"""Feature engineering, train/test split, scaling and profiling queries over the runner history and race cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions import form
from furlong.operators.unions import union_with_source
from furlong.plans import profiles, rivals
from furlong.plans.categories import with_one_hot_encoding, with_label_codes
from furlong.plans.features import (
    degree_two_terms,
    labelled_features,
    numbered_card_features,
    filter_specialities,
    explode_form_tokens,
    split_features,
    materialise_features,
    filter_complete_measures,
    with_features,
    with_label,
)
from furlong.plans.scaling import (
    apply_scaling,
    fit_minmax_scaling,
    robust_scaling,
    standard_scaling,
)
from furlong.plans.splits import (
    BY_SPECIALITY,
    SEED,
    SHUFFLED_TEST_SHARE,
    TEST_SHARE,
    hold_out_at_random,
    hold_out_last,
    numbered_split,
    with_folds,
)
from furlong.schemas import MEASURES, NUMERIC_FEATURES, RACE_KEY
from furlong.sources.tables import read_table, read_tables

_LINE = ("line_id", "specialite")


def form_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each runner's form by its mean penalty points."""
    metrics = {
        "tokens": form.form_length,
        "points": form.form_points,
        "score": form.form_score,
    }
    scored = _read_history(spark, data_dir).withColumns(
        {name: fn(F.col("musique")) for name, fn in metrics.items()}
    )
    return scored.select("line_id", *metrics)


def form_tokens(
    spark: SparkSession, data_dir: str, pattern: str = form.NARROW_TOKEN
) -> DataFrame:
    """Explode each runner's form string into one row per past race."""
    return explode_form_tokens(_read_history(spark, data_dir), pattern)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 19 features and the label from the runner history."""
    return labelled_features(_read_history(spark, data_dir))


def prediction_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the race cards, ranking each race's runners by runner number."""
    return numbered_card_features(read_table(spark, data_dir, "race_cards"))


def distinct_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct races to predict, numbered in schedule order."""
    return profiles.races_to_predict(read_table(spark, data_dir, "race_cards"))


def label_counts_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows and labels per speciality and track."""
    return profiles.label_counts(_read_history(spark, data_dir))


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each measure per speciality."""
    return profiles.describe_measures(_read_history(spark, data_dir), BY_SPECIALITY)


def measure_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each measure per speciality and track."""
    return profiles.approx_quartiles(_read_history(spark, data_dir), profiles.BY_TRACK)


def ordered_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE
) -> DataFrame:
    """Hold out the last rows of each speciality as the test set."""
    return numbered_split(
        filter_specialities(_read_history(spark, data_dir)), test_share
    )


def shuffled_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = SHUFFLED_TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Hold out a reproducible random sample of each speciality as the test set."""
    return hold_out_at_random(
        filter_specialities(_read_history(spark, data_dir)).select(*_LINE),
        test_share,
        seed,
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each speciality's training rows to five unshuffled folds, stratified by label."""
    labelled_df = with_label(
        filter_specialities(_read_history(spark, data_dir))
    ).select(*_LINE, "label")
    return with_folds(
        hold_out_last(labelled_df).filter("not held_out").drop("held_out")
    )


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric features using statistics from each speciality's training rows."""
    scaled = _standardise(split_features(_read_history(spark, data_dir)))
    return scaled.select(*_LINE, "held_out", *NUMERIC_FEATURES)


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the numeric features by each speciality's median and interquartile range."""
    features_df = materialise_features(_read_history(spark, data_dir)).select(
        *_LINE, *NUMERIC_FEATURES
    )
    scaling_params = robust_scaling(features_df, BY_SPECIALITY, NUMERIC_FEATURES)
    return apply_scaling(features_df, scaling_params, BY_SPECIALITY, NUMERIC_FEATURES)


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the measures using the range of each speciality's training rows."""
    split_df = hold_out_last(training_set(spark, data_dir)).select(
        *_LINE, "held_out", *MEASURES
    )
    scaling_params = fit_minmax_scaling(
        split_df.filter("not held_out"), BY_SPECIALITY, MEASURES
    )
    return apply_scaling(split_df, scaling_params, BY_SPECIALITY, MEASURES, how="left")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the race cards' track and shoeing using the categories seen in the history."""
    cards = with_features(read_table(spark, data_dir, "race_cards"))
    encoded = with_one_hot_encoding(cards, training_set(spark, data_dir))
    return encoded.select(*_LINE, "width", "track_slot", "shoeing_slot", "indicators")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode track and shoeing in the history and race cards, with codes fitted on the history."""
    history, cards = read_tables(spark, data_dir, "runner_history", "race_cards")
    output_cols = ["hippo_index", "deferre_index"]
    df = union_with_source({"history": history, "card": cards}, "source")
    return with_label_codes(df, history, ["hippo_code", "deferre"], output_cols).select(
        "source", "line_id", *output_cols
    )


def polynomial_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate polynomial features up to degree two for runners with no missing measures."""
    complete_df = filter_complete_measures(_read_history(spark, data_dir))
    return complete_df.select("line_id", degree_two_terms(MEASURES).alias("terms"))


def rival_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between the runners of each past race on standardised features."""
    history = _read_history(spark, data_dir).withColumn("runner", F.col("numero"))
    return rivals.numeric_distances(
        _standardise(split_features(history, "runner", *RACE_KEY))
    )


def rival_distances_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise boolean dissimilarities between the runners of each race card."""
    return rivals.boolean_distances(read_table(spark, data_dir, "race_cards"))


def rival_distances_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between each race card's runners, accounting for variance and missing values."""
    return rivals.whitened_distances(
        *read_tables(spark, data_dir, "race_cards", "runner_history")
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runner_history")


def _standardise(rows: DataFrame) -> DataFrame:
    scaling_params = standard_scaling(
        rows.filter("not held_out"), BY_SPECIALITY, NUMERIC_FEATURES
    )
    return apply_scaling(rows, scaling_params, BY_SPECIALITY, NUMERIC_FEATURES)
