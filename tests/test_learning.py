"""Test feature preprocessing and estimators against brute-force references and holdout metrics."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from furlong.learning import passes, training
from furlong.learning.boosting import Boosting
from furlong.learning.families import estimator
from furlong.learning.linear import L1_RATIOS, Linear, Ridge
from furlong.learning.losses import LOSSES, loss_and_derivative
from furlong.learning.models import fit_models
from furlong.learning.network import ACTIVATIONS, Network
from furlong.learning.stages import FeaturePreparation, RunnerFeatures
from furlong.learning.store import ModelStore, to_json
from furlong.learning.trees import Forest
from furlong.plans.evaluation import evaluate_predictions
from furlong.plans.features import labelled_features
from furlong.plans.scaling import robust_scaling
from furlong.plans.splits import BY_SPECIALITY, hold_out_last
from furlong.queries import models
from furlong.schemas import MEASURES
from furlong.session import pin
from furlong.sources.tables import read_table
from tests import brute_force
from tests.brute_force import cards_of, history_of, fit_preprocessor, roc_area
from tests.building import runners, write_tables
from tests.comparing import assert_same_rows

ESTIMATORS = {
    "ridge": Ridge(),
    **{loss: Linear(loss) for loss in LOSSES},
    "log l1": Linear("log", "l1", alpha=1e-2),
    "huber elasticnet": Linear("huber", "elasticnet"),
    **{activation: Network(12, activation) for activation in ACTIVATIONS},
    "tree": Forest(),
    "entropy tree": Forest(criterion="entropy", max_depth=2),
    "full tree": Forest(max_depth=None, max_features="sqrt"),
    "forest": estimator("randomforestclassifier"),
    "boosted": Boosting(12, 0.5),
    "diverging": Boosting(30, 4.5),
}


@pytest.fixture(scope="module")
def made_up_dir(tmp_path_factory):
    history = runners(2_400)
    for row in history[::97]:
        row.update(age=None, hippo_code=None)
    return write_tables(tmp_path_factory.mktemp("made_up"), runner_history=history)


@pytest.fixture(scope="module")
def split(spark, made_up_dir):
    return pin(
        hold_out_last(
            labelled_features(read_table(spark, made_up_dir, "runner_history"))
        )
    )


@pytest.fixture(scope="module")
def fitted(split):
    """Fit all estimators on blocks small enough that aggregation spans multiple tasks and stages."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "BLOCK_ROWS", 250)
        patch.setattr(passes, "FAN_IN", 4)
        return fit_models(
            split.where("not held_out"), BY_SPECIALITY, lambda _: ESTIMATORS
        )


@pytest.fixture(scope="module")
def scored(fitted, split):
    rows = fitted.score(split, ["line_id", "held_out", "label"]).toPandas()
    return dict(list(rows.sort_values("line_id").groupby("model")))


@pytest.fixture(scope="module")
def terms_and_labels(made_up_dir):
    train_rows = history_of(made_up_dir).query("not held_out")
    return fit_preprocessor(train_rows)(train_rows), train_rows.label.to_numpy()


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_design_vectors_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = models.design_vectors(spark, data_dir).toPandas().sort_values("line_id")
    train_rows = history_of(data_dir).query("not held_out")
    cards = cards_of(data_dir)
    assert set(actual.specialite) == set(train_rows.specialite)
    for specialite, rows in train_rows.groupby("specialite"):
        expected = fit_preprocessor(rows)(cards[cards.specialite == specialite])
        np.testing.assert_allclose(
            np.stack(actual[actual.specialite == specialite].features),
            expected,
            1e-9,
            1e-9,
        )


def test_robust_scaling_matches_brute_force(split, made_up_dir):
    preprocessor = fit_models(
        split.where("not held_out"), BY_SPECIALITY, lambda _: {}, robust_scaling
    )
    actual = preprocessor.vectors(split, ["line_id"]).toPandas().sort_values("line_id")
    history = history_of(made_up_dir)
    expected = fit_preprocessor(history.query("not held_out"), robust=True)(history)
    np.testing.assert_allclose(np.stack(actual.features), expected, 1e-9, 1e-9)


def test_variance_report_lists_every_polynomial_term(spark, awkward_dir):
    report = models.variance_filter(spark, awkward_dir).toPandas()
    report = report.assign(is_product=report.j >= 0).sort_values(
        ["is_product", "i", "j"]
    )
    for specialite, rows in (
        history_of(awkward_dir).query("not held_out").groupby("specialite")
    ):
        actual = report[report.specialite == specialite]
        variances = brute_force.fit_polynomial_features(rows)(rows).var(axis=0)
        np.testing.assert_allclose(actual.variance, variances, 1e-9, 1e-9)
        np.testing.assert_array_equal(actual.kept, variances > 0.05)
        assert (
            list(actual.slot.dropna())
            == list(actual.slot[actual.kept])
            == list(range(actual.kept.sum()))
        )


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_ridge_scores_match_exact_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = models.ridge_classifier(spark, data_dir).toPandas().sort_values("line_id")
    for specialite, rows in history_of(data_dir).groupby("specialite"):
        train_rows = rows.query("not held_out")
        expected = (
            brute_force.ridge(train_rows, specialite == "obstacle")(rows)
            if len(train_rows)
            else []
        )
        np.testing.assert_allclose(
            actual[actual.specialite == specialite].score, expected, atol=1e-7
        )


def ridge_accuracy(train_rows, eval_rows, specialite):
    return (
        (brute_force.ridge(train_rows, specialite == "obstacle")(eval_rows) > 0)
        == eval_rows.label
    ).mean()


def test_cross_validation_matches_brute_force(spark, awkward_dir):
    expected = {}
    for specialite, rows in (
        history_of(awkward_dir).query("not held_out").groupby("specialite")
    ):
        for fold, validation_rows in rows.groupby("fold"):
            train_rows = rows[rows.fold != fold]
            sizes = (
                len(train_rows),
                len(validation_rows),
                fit_preprocessor(train_rows)(validation_rows).shape[1],
            )
            expected[specialite, fold] = (
                *sizes,
                pytest.approx(ridge_accuracy(train_rows, validation_rows, specialite)),
            )
    actual = models.ridge_cross_validation(spark, awkward_dir).collect()
    assert {
        row[:2]: (row.n_fit, row.n_valid, row.n_terms, row.accuracy) for row in actual
    } == expected


def test_learning_curve_matches_brute_force(spark, awkward_dir):
    history = history_of(awkward_dir).query("not held_out")
    curve = models.learning_curve(spark, awkward_dir).collect()
    assert len(curve) == 2 * 5 * 5
    for point in curve:
        rows = history[history.specialite == point.specialite]
        validation_rows, train_folds = (
            rows[rows.fold == point.fold],
            rows[rows.fold != point.fold],
        )
        train_rows = train_folds.head(point.step * len(train_folds) // 5)
        accuracies = [
            ridge_accuracy(train_rows, subset, point.specialite)
            for subset in (train_rows, validation_rows)
        ]
        assert point[3:] == pytest.approx(
            (len(train_rows), len(validation_rows), *accuracies)
        )


@pytest.mark.parametrize("name", sorted(set(ESTIMATORS) - {"diverging", "full tree"}))
def test_models_exceed_minimum_holdout_auc(scored, fitted, name):
    # The odds are the only informative feature here. A forest that samples one feature per split rarely
    # selects them, and the Huber loss fits the median label; both have a lower AUC even at their optimum.
    assert roc_area(scored[name].query("held_out")) > (
        0.6 if name.startswith(("forest", "huber")) else 0.7
    )
    threshold = fitted.models["plat",][name].threshold
    np.testing.assert_array_equal(
        scored[name].prediction, scored[name].score > threshold
    )


@pytest.mark.parametrize("loss", LOSSES)
def test_loss_derivatives_match_finite_differences(loss):
    margins = np.linspace(-4, 4, 333)
    (loss_minus, _), (_, derivative), (loss_plus, _) = (
        loss_and_derivative(loss, margins + shift, 0.1) for shift in (-1e-7, 0, 1e-7)
    )
    np.testing.assert_allclose(derivative, (loss_plus - loss_minus) / 2e-7, atol=1e-5)


@pytest.mark.parametrize("name", ["log", "log l1", "squared_hinge", "huber elasticnet"])
def test_linear_models_reach_near_optimal_objective(fitted, terms_and_labels, name):
    (features, labels), params, model = (
        terms_and_labels,
        ESTIMATORS[name],
        fitted.models["plat",][name],
    )
    signed_features = (
        np.column_stack([features, np.ones(len(features))]) * (2 * labels - 1)[:, None]
    )
    alphas = np.append(np.full(features.shape[1], params.alpha), 0)
    l1 = alphas * L1_RATIOS[params.penalty]
    l2 = alphas * (1 - L1_RATIOS[params.penalty])

    def objective(coef):
        return (
            loss_and_derivative(params.loss, signed_features @ coef, 0)[0].mean()
            + l1 @ np.abs(coef)
            + l2 @ coef**2 / 2
        )

    step_size = len(signed_features) / (2 * np.linalg.norm(signed_features, 2) ** 2)
    reference_coef = lookahead = np.zeros(signed_features.shape[1])
    for iteration in range(3_000):
        updated = lookahead - step_size * (
            loss_and_derivative(params.loss, signed_features @ lookahead, 0)[1]
            @ signed_features
            / len(signed_features)
            + l2 * lookahead
        )
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0)
        reference_coef, lookahead = thresholded, thresholded + iteration / (
            iteration + 3
        ) * (thresholded - reference_coef)
    assert objective(np.append(model.weights, model.intercept)) <= 1.02 * objective(
        reference_coef
    )


@pytest.mark.parametrize("activation", ACTIVATIONS)
def test_networks_beat_base_rate_on_training_rows(scored, activation):
    train_rows = scored[activation].query("not held_out")

    def log_loss(probability):
        return -np.log(
            np.where(train_rows.label == 1, probability, 1 - probability)
        ).mean()

    assert log_loss(train_rows.score) < log_loss(train_rows.label.mean())


@pytest.mark.parametrize(
    ("name", "most_leaves"), [("tree", 32), ("entropy tree", 4), ("full tree", 1_920)]
)
def test_tree_score_equals_leaf_positive_rate(scored, name, most_leaves):
    positive_rates = scored[name].query("not held_out").groupby("leaf").label.mean()
    assert 1 < len(positive_rates) <= most_leaves
    np.testing.assert_allclose(
        scored[name].score, positive_rates[scored[name].leaf], atol=1e-10
    )


def test_tree_without_depth_limit_has_pure_leaves(scored):
    train_rows = scored["full tree"].query("not held_out")
    np.testing.assert_array_equal(train_rows.score, train_rows.label)


def test_boosting_stump_weights_match_weighted_errors(fitted, scored, terms_and_labels):
    (features, labels), model = terms_and_labels, fitted.models["plat",]["boosted"]
    sample_weights = np.ones(len(labels))
    positive_votes = 0
    assert len(model.vote) == 12
    for feature_index, threshold, left_label, right_label, stump_weight in zip(
        model.term, model.cut, model.below, model.above, model.vote, strict=True
    ):
        predicted = np.where(
            features[:, feature_index] <= threshold, left_label, right_label
        )
        error = sample_weights[predicted != labels].sum() / sample_weights.sum()
        assert stump_weight == pytest.approx(0.5 * np.log((1 - error) / error))
        sample_weights = sample_weights * np.exp(stump_weight * (predicted != labels))
        positive_votes = positive_votes + stump_weight * predicted
    np.testing.assert_allclose(
        scored["boosted"].query("not held_out").score,
        positive_votes / model.vote.sum(),
        atol=1e-10,
    )
    assert scored["diverging"].score.between(0, 1).all()


def test_models_are_independent_of_partitioning_and_holdout_labels(
    split, fitted, monkeypatch
):
    monkeypatch.setattr(training, "BLOCK_ROWS", 250)
    monkeypatch.setattr(passes, "FAN_IN", 4)
    altered_df = split.withColumn(
        "label", (split.label + split.held_out.cast("int")) % 2
    ).repartition(5)
    refitted = fit_models(
        altered_df.where("not held_out"), BY_SPECIALITY, lambda _: ESTIMATORS
    )
    assert_same_rows(
        refitted.score(altered_df, ["line_id"]), fitted.score(split, ["line_id"]), 0
    )


def test_clearing_cache_between_passes_does_not_change_model(
    spark, split, fitted, monkeypatch
):
    original_measure = passes._measure

    def clear_cache_and_measure(*args):
        spark.catalog.clearCache()
        return original_measure(*args)

    monkeypatch.setattr(training, "BLOCK_ROWS", 250)
    monkeypatch.setattr(passes, "FAN_IN", 4)
    monkeypatch.setattr(passes, "_measure", clear_cache_and_measure)
    refitted = fit_models(
        split.where("not held_out"),
        BY_SPECIALITY,
        lambda _: {"forest": ESTIMATORS["forest"]},
    )
    assert to_json(refitted.models["plat",]["forest"]) == to_json(
        fitted.models["plat",]["forest"]
    )


def test_model_store_preserves_scores_and_overwrites_only_matching_models(
    spark, fitted, split, tmp_path
):
    store = ModelStore(str(tmp_path))
    assert_same_rows(
        store.save(spark, fitted).score(split, ["line_id"]),
        fitted.score(split, ["line_id"]),
        0,
    )
    store.write(
        spark,
        replace(fitted, models={("plat",): {"ridge": fitted.models["plat",]["tree"]}}),
    )
    model_types = {
        name: type(model)
        for saved in store.load(spark)
        for name, model in saved.models["plat",].items()
    }
    assert (
        set(model_types) == set(ESTIMATORS)
        and model_types["ridge"] is model_types["tree"]
    )


def test_loss_sweep_reports_per_row_loss(spark, awkward_dir):
    actual = models.linear_loss_sweep(spark, awkward_dir).toPandas()
    assert set(actual.loss) == set(LOSSES) and set(actual.specialite) == {
        "plat",
        "trot_attele",
    }
    for loss, rows in actual.groupby("loss"):
        margins = (rows.score * (2 * rows.label - 1)).to_numpy()
        np.testing.assert_allclose(
            rows.row_loss, loss_and_derivative(loss, margins, 1e-12)[0], atol=1e-9
        )


def test_hinge_baseline_scores_cards_and_reaches_minimum_holdout_auc(spark, medium_dir):
    actual = models.trot_hinge_study(spark, medium_dir).toPandas()
    cards = (
        cards_of(medium_dir)
        .query("specialite == 'trot_attele'")
        .dropna(subset=list(MEASURES))
    )
    assert set(actual[actual.source == "card"].line_id) == set(cards.line_id)
    assert actual[actual.source == "card"].label.isna().all()
    assert roc_area(actual[actual.source == "holdout"]) >= 0.65


def test_runner_kmeans_converges(spark, small_dir):
    actual = models.cluster_runners(spark, small_dir).toPandas().sort_values("line_id")
    rows = (
        history_of(small_dir)
        .query("specialite == 'trot_attele'")
        .dropna(subset=list(MEASURES))
    )
    assert list(actual.line_id) == list(rows.line_id) and actual.held_out.sum() == -(
        -len(rows) // 5
    )
    features = brute_force.add_polynomial_terms(rows[list(MEASURES)].to_numpy())
    train_mask = ~actual.held_out.to_numpy()
    features = (features - features[train_mask].mean(axis=0)) / features[
        train_mask
    ].std(axis=0)
    centroids = (
        pd.DataFrame(features[train_mask])
        .groupby(actual.cluster[train_mask].to_numpy())
        .mean()
        .to_numpy()
    )
    sq_distances = brute_force.pairwise_distances(features, centroids) ** 2
    assert len(centroids) == 3
    assert (
        sq_distances[np.arange(len(features)), actual.cluster][train_mask].sum()
        > 0.999 * actual.sq_distance[train_mask].sum()
    )
    np.testing.assert_allclose(actual.sq_distance, sq_distances.min(axis=1), rtol=0.02)
    np.testing.assert_allclose(
        actual.holdout_score, -actual.sq_distance[~train_mask].sum()
    )


def test_distances_to_well_separated_runner_clusters_are_exact(spark, tmp_path):
    history = [
        row | {name: row[name] + 3**15 * (row["numero"] % 3) for name in MEASURES[2:]}
        for row in runners(150)
    ]
    data_dir = write_tables(
        tmp_path,
        runner_history=[row | {"specialite": "trot_attele"} for row in history],
    )
    actual = models.cluster_runners(spark, data_dir).toPandas().sort_values("line_id")
    rows = history_of(data_dir)
    train_mask = ~actual.held_out.to_numpy()
    features = brute_force.add_polynomial_terms(rows[list(MEASURES)].to_numpy())
    features = (features - features[train_mask].mean(axis=0)) / features[
        train_mask
    ].std(axis=0)
    centroids = (
        pd.DataFrame(features[train_mask])
        .groupby(actual.cluster[train_mask].to_numpy())
        .mean()
        .to_numpy()
    )
    sq_distances = (brute_force.pairwise_distances(features, centroids) ** 2).min(
        axis=1
    )
    np.testing.assert_allclose(actual.sq_distance, sq_distances, rtol=1e-9)
    np.testing.assert_allclose(
        actual.holdout_score, -sq_distances[~train_mask].sum(), rtol=1e-9
    )


@pytest.mark.parametrize(
    ("query", "least_area"),
    [
        (models.adaboost_classifier, 0.72),
        (models.linear_classifier, 0.6),
        (models.mlp_classifier, 0.65),
        (models.tree_classifier, 0.7),
        (models.forest_classifier, 0.6),
    ],
)
def test_tuned_classifiers_converge_and_reach_minimum_auc(
    spark, medium_dir, caplog, query, least_area
):
    holdout_rows = query(spark, medium_dir).where("held_out").toPandas()
    aucs = [
        roc_area(rows)
        for _, rows in holdout_rows.groupby("specialite")
        if len(rows) >= 500
    ]
    assert len(aucs) >= 2 and min(aucs) >= least_area
    assert "before it had converged" not in caplog.text


def test_fit_logs_when_stopped_at_max_passes(split, caplog):
    fit_models(split, BY_SPECIALITY, lambda _: {"hasty": Linear("log", max_passes=2)})
    assert "stopped after 2 passes" in caplog.text


def test_ablation_matches_fitting_without_the_feature(spark, awkward_dir):
    actual = {
        row[:2]: row for row in models.feature_ablation(spark, awkward_dir).collect()
    }
    assert (
        len(actual)
        == 20 * history_of(awkward_dir).query("not held_out").specialite.nunique()
    )
    for dropped_feature, fill_value in {
        "none": 0,
        "rapport": 0.0,
        "musique": 0.0,
        "hippo_code": "A",
        "deferre": 0,
    }.items():
        rows = (
            history_of(awkward_dir)
            .query("specialite == 'plat'")
            .assign(**{dropped_feature: fill_value})
        )
        train_rows = rows.query("not held_out")
        holdout_rows = rows.query("held_out")
        holdout_rows = holdout_rows.assign(
            score=brute_force.ridge(train_rows, False, [dropped_feature])(
                holdout_rows
            ).round(9)
        )
        predicted = holdout_rows.score > 0
        n_features = fit_preprocessor(train_rows, without=[dropped_feature])(
            holdout_rows
        ).shape[1]
        counts = (
            n_features,
            len(holdout_rows),
            predicted.sum(),
            holdout_rows.label[predicted].sum(),
        )
        assert actual["plat", dropped_feature][2:] == pytest.approx(
            (*counts, (predicted == holdout_rows.label).mean(), roc_area(holdout_rows))
        )


def test_evaluation_metrics_match_brute_force(fitted, split, scored):
    metrics = evaluate_predictions(
        fitted.score(split.where("held_out"), ["label"]), ["model"]
    ).collect()
    assert len(metrics) == len(ESTIMATORS)
    for row in metrics:
        holdout_rows = scored[row.model].query("held_out")
        assert (row.tips, row.hits) == (
            holdout_rows.prediction.sum(),
            (holdout_rows.prediction * holdout_rows.label).sum(),
        )
        assert (row.accuracy, row.roc_area) == pytest.approx(
            (
                (holdout_rows.prediction == holdout_rows.label).mean(),
                roc_area(holdout_rows),
            )
        )


def test_feature_preparation_works_in_saved_spark_ml_pipeline(
    spark, made_up_dir, tmp_path
):
    history = hold_out_last(read_table(spark, made_up_dir, "runner_history"))
    stages = [RunnerFeatures(), FeaturePreparation(), LogisticRegression(maxIter=5)]
    Pipeline(stages=stages).fit(history.where("not held_out")).save(
        str(tmp_path / "model")
    )
    predictions_df = PipelineModel.load(str(tmp_path / "model")).transform(
        history.where("held_out")
    )
    assert BinaryClassificationEvaluator().evaluate(predictions_df) > 0.7


@pytest.mark.parametrize(
    ("classifier", "parameters"),
    [
        ("adaboostclassifier", {"n_estimators": 2.5}),
        ("adaboostclassifier", {"learning_rate": None}),
        ("ridgeclassifier", {"fit_intercept": "no"}),
        ("sgdclassifier", {"penalty": "l3"}),
        ("mlpclassifier", {"hidden_layer_sizes": [10, 10]}),
        ("kneighborsclassifier", {"metric": "haversine"}),
        ("decisiontreeclassifier", {"max_features": "half"}),
    ],
)
def test_invalid_parameters_raise_value_error(classifier, parameters):
    with pytest.raises(ValueError):
        estimator(classifier, "plat", parameters)
