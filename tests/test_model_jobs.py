"""Test the training, search and prediction jobs: their files, reports and reuse of saved models."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from furlong.jobs import prediction
from furlong.jobs.daily import run_daily_pipeline
from furlong.jobs.replay import replay_months
from furlong.jobs.tracks import (
    predict_by_track,
    get_track_model_store,
    get_untrained_tracks_table,
)
from furlong.jobs.training import TrainingOptions, train_models, get_tuned_model_store
from furlong.learning.families import panel
from furlong.queries import features, models
from furlong.sources.parameters import SUPPORTED_CLASSIFIERS, parse_classifier_names
from furlong.sources.tables import read_table, read_tables
from tests import brute_force
from tests.brute_force import cards_of, history_of, roc_area
from tests.building import (
    bet,
    day,
    make_participant,
    make_fetch,
    make_participants_body,
    make_df,
    programme,
    race,
    runners,
)
from tests.comparing import assert_same_rows


def forbid_training(monkeypatch):
    for name in "fit_described", "fit_panel":
        monkeypatch.setattr(
            prediction, name, lambda *_: pytest.fail("a saved model was trained again")
        )


def test_parameter_files_are_parsed_into_rows(spark, awkward_dir):
    rows = {
        row[:3]: row[3:] for row in models.model_params(spark, awkward_dir).collect()
    }
    assert {
        key[2]: value
        for key, value in rows.items()
        if key[0] in ("ridgeclassifier", "sgdclassifier")
    } == {
        "solver": ("svd", None),
        "alpha": (None, 1.0),
        "x": (None, None),
        "fit_intercept": ("false", None),
        "sgdclassifier__eta0": (None, 0.1),
        "loss": ("no such loss", None),
        "penalty": (None, None),
    }
    assert rows["decisiontreeclassifier", "plat", "note"] == ("7", None)
    assert len(rows) == 12


def test_registry_distinguishes_malformed_from_missing_files(spark, awkward_dir):
    registry = {
        row[:2]: row[2:] for row in models.model_registry(spark, awkward_dir).collect()
    }
    assert len(registry) == 24
    assert registry["ridgeclassifier", "plat"] == ("ready", 3, True)
    assert registry["ridgeclassifier", "trot_monte"] == ("ready", 0, True)
    assert registry["sgdclassifier", "trot_monte"] == ("absent", None, False)
    assert sum(state == "broken" for state, *_ in registry.values()) == 4
    assert parse_classifier_names("SGD, ridge,ada,svc") == ("sgdclassifier",)
    assert parse_classifier_names(None) == SUPPORTED_CLASSIFIERS


def test_training_skips_and_logs_unusable_inputs(spark, awkward_dir, workspace, caplog):
    with caplog.at_level("INFO", "furlong"):
        scored = train_models(
            *read_tables(spark, awkward_dir, "runner_history", "param_files"), workspace
        ).toPandas()
    assert set(zip(scored.classifier, scored.specialite, strict=True)) == {
        ("ridgeclassifier", "plat"),
        ("decisiontreeclassifier", "plat"),
        ("kneighborsclassifier", "trot_attele"),
    }
    for skipped in (
        "mlpclassifier_plat.json",
        "sgdclassifier_plat.json",
        "RidgeClassifier_PLAT.JSON",
        "trot_monte",
    ):
        assert f"skipping {skipped}" in caplog.text
    assert "ridgeclassifier plat: accuracy" in caplog.text

    history = history_of(awkward_dir)
    plat_rows = history.query("specialite == 'plat'")
    knn_train_rows = history.query("specialite == 'trot_attele' and not held_out")
    expected = brute_force.ridge(plat_rows.query("not held_out"), intercept=True)(
        plat_rows.query("held_out")
    )
    scored = scored.sort_values("line_id")
    np.testing.assert_allclose(
        scored[scored.classifier == "ridgeclassifier"].score, expected, atol=1e-7
    )
    np.testing.assert_allclose(
        scored[scored.classifier == "kneighborsclassifier"].score,
        knn_train_rows.label.mean(),
    )


def test_models_from_parameter_files_reach_minimum_holdout_auc(spark, medium_dir):
    aucs = [
        row.roc_area
        for row in models.model_accuracy(spark, medium_dir)
        .where("runners >= 500")
        .collect()
    ]
    assert len(aucs) >= 5 and min(aucs) >= 0.7


def test_prediction_trains_once_and_appends_without_duplicates(
    spark, awkward_dir, workspace, monkeypatch, caplog
):
    inputs = read_tables(
        spark, awkward_dir, "race_cards", "runner_history", "param_files"
    )
    plat_options = TrainingOptions(specialities=["plat"])
    with caplog.at_level("INFO", "furlong"):
        picks = prediction.predict_places(
            *inputs, workspace, plat_options, "run"
        ).toPandas()
    assert (
        "skipping mlpclassifier for plat" in caplog.text
        and "plat ridgeclassifier: 25 cards read" in caplog.text
    )
    cards = cards_of(awkward_dir).query("specialite == 'plat'")
    scores = brute_force.ridge(
        history_of(awkward_dir).query("specialite == 'plat' and not held_out"), True
    )(cards)
    assert set(picks[picks.index_classifier == "ridgeclassifier"].line_id) == set(
        cards.line_id[scores > 0]
    )

    forbid_training(monkeypatch)
    ridge_options = TrainingOptions(["ridgeclassifier"], ["plat"])
    for mode, expected in ("append", len(picks)), ("overwrite", (scores > 0).sum()):
        prediction.predict_places(*inputs, workspace, ridge_options, "run", mode)
        assert workspace.picks.at("run").read(spark).count() == expected > 0


def test_ensemble_limits_picks_per_race_and_favours_short_odds(spark, workspace):
    history = make_df(spark, "runner_history", runners(1_600, "trot_monte"))
    cards = make_df(
        spark,
        "race_cards",
        [*runners(400, "trot_monte", seed=1), *runners(8, "plat", 5_000)],
    )
    picks = prediction.predict_with_ensemble(cards, history, workspace).toPandas()
    assert set(picks.specialite) == {"trot monte"}
    assert set(picks.index_classifier) >= set(panel()) - {"randomforestclassifier"}
    assert picks.groupby(["index_classifier", "race_date", "course"]).size().max() <= 3
    assert (
        picks.groupby("index_classifier").rapport.median().max()
        < cards.agg(F.median("rapport")).first()[0]
    )


def test_trains_separate_models_per_track(spark, workspace):
    history = make_df(
        spark,
        "runner_history",
        runners(400, tracks="AB") + runners(16, first_id=9_000, tracks="C"),
    )
    cards = make_df(spark, "race_cards", runners(32, seed=1, tracks="ABCD"))
    scored = predict_by_track(cards, history, workspace)
    assert set(scored.groupBy("hippo_code", "n_train").count().collect()) == {
        ("A", 160, 40),
        ("B", 160, 40),
    }
    assert sorted(get_untrained_tracks_table(workspace).read(spark).collect()) == [
        ("plat", "C", 8),
        ("plat", "D", 8),
    ]
    (saved,) = get_track_model_store(workspace, 0).load(spark)
    assert {key: set(fitted) for key, fitted in saved.models.items()} == {
        ("plat", code): set(panel()) for code in "AB"
    }
    assert_same_rows(
        predict_by_track(cards, history, workspace, tracks_per_lot=1), scored, 1e-4
    )


def test_daily_pipeline_is_idempotent_across_single_day_and_date_range_runs(
    spark, awkward_dir, workspace, monkeypatch
):
    documents = read_tables(
        spark, awkward_dir, "programme_docs", "runner_docs", "payout_docs"
    )
    inputs = *documents, make_df(spark, "runner_history", runners(160))
    date_range_result = (
        run_daily_pipeline(*inputs, workspace, day(0), day(1), folder="together")
        .sort("race_date")
        .collect()
    )
    assert [(row.cards, row.payouts, row.races) for row in date_range_result] == [
        (11, 5, 11),
        (0, 0, 0),
    ]

    forbid_training(monkeypatch)
    assert run_daily_pipeline(*inputs, workspace, day(0)).first().payouts == 0
    run_daily_pipeline(*inputs, workspace, day(1))
    assert (
        run_daily_pipeline(*inputs, workspace, day(0), day(1))
        .sort("race_date")
        .collect()
        == date_range_result
    )
    quarantine_df = workspace.quarantine.read(spark)
    assert quarantine_df.count() == quarantine_df.distinct().count() > 0


def test_backtest_bets_on_holdout_picks(spark, small_dir):
    bet_counts = dict(
        models.backtest_ridge(spark, small_dir)
        .groupBy("specialite")
        .sum("played")
        .collect()
    )
    for specialite, rows in history_of(small_dir).groupby("specialite"):
        holdout_rows = rows.query("held_out")
        picks = holdout_rows[
            brute_force.ridge(rows.query("not held_out"), specialite == "obstacle")(
                holdout_rows
            )
            > 0
        ]
        assert bet_counts[specialite] == len(
            picks[["race_date", "reunion", "course", "runner"]]
            .dropna()
            .drop_duplicates()
        )


@pytest.mark.parametrize("with_panel", [False, True])
def test_appending_other_races_on_same_day_preserves_existing_picks(
    spark, workspace, with_panel
):
    history = make_df(spark, "runner_history", runners(240))
    cards = make_df(spark, "race_cards", runners(48, seed=1))
    param_files = make_df(
        spark, "param_files", [{"file_name": "ridgeclassifier_plat.json", "body": "{}"}]
    )

    def predict(race_filter):
        if with_panel:
            return prediction.predict_with_ensemble(
                cards.where(race_filter), history, workspace
            ).count()
        return prediction.predict_places(
            cards.where(race_filter), history, param_files, workspace
        ).count()

    odd_count, even_count, _ = map(
        predict, ["course % 2 = 1", "course % 2 = 0", "course % 2 = 1"]
    )
    assert (
        odd_count
        and even_count
        and workspace.picks.read(spark).count() == odd_count + even_count
    )


def test_shuffled_training_holdout_matches_shuffled_split(spark, awkward_dir):
    def get_holdout_ids(df):
        return {row.line_id for row in df.where("held_out").collect()}

    history = read_table(spark, awkward_dir, "runner_history")
    holdout_ids = get_holdout_ids(
        TrainingOptions(test_share=0.05, shuffle=True).split(history)
    )
    assert holdout_ids == get_holdout_ids(features.shuffled_split(spark, awkward_dir))
    assert holdout_ids != get_holdout_ids(
        TrainingOptions(test_share=0.05, shuffle=True, seed=1).split(history)
    )


def test_replay_uses_point_in_time_data_and_accumulates_months(
    spark, workspace, monkeypatch
):
    # Synthetic races in which the favourite, number 1, is placed. A later fetch swaps the odds.
    versions = make_participants_body(
        make_participant(1, 1.5), make_participant(2, 90)
    ), make_participants_body(make_participant(1, 90), make_participant(2, 1.5))
    day_offsets = 0, 1, 31
    runner_docs = [
        make_fetch(
            2 * offset + version, "R1/C1", versions[version], offset, 8 + 24 * version
        )
        for offset in day_offsets
        for version in (0, 1)
    ]
    history = [
        row | {"ordre_arrivee": 1 if row["rapport"] < 5 else 9} for row in runners(80)
    ]
    inputs = (
        make_df(
            spark,
            "programme_docs",
            [
                make_fetch(offset, "main", programme(race(1)), offset)
                for offset in day_offsets
            ],
        ),
        make_df(spark, "runner_docs", runner_docs),
        make_df(
            spark,
            "payout_docs",
            [
                make_fetch(
                    offset, "R1/C1", [bet("E_SIMPLE_PLACE", (150, ["1"]))], offset
                )
                for offset in (0, 31)
            ],
        ),
        make_df(spark, "runner_history", history),
        make_df(
            spark,
            "param_files",
            [{"file_name": "decisiontreeclassifier_plat.json", "body": "{}"}],
        ),
    )
    march = "03 2024", "plat", "decisiontreeclassifier", 4, 2, 1.5, 2, 1, 0.5
    april = "04 2024", "plat", "decisiontreeclassifier", 2, 1, 1.5, 1, 1, 1.0
    assert replay_months(*inputs, workspace, [day(40)]).collect() == [april]
    forbid_training(monkeypatch)
    assert sorted(replay_months(*inputs, workspace).collect()) == [march, april]
    output_tables = workspace.picks, workspace.score_detail, workspace.scores
    assert [table.read(spark).count() for table in output_tables] == [3, 3, 2]


def test_track_models_rank_favourites_above_outsiders(spark, medium_dir):
    scored = (
        models.track_models(spark, medium_dir)
        .toPandas()
        .merge(cards_of(medium_dir)[["line_id", "rapport"]])
    )
    favourites_and_outsiders = scored.query("1 <= rapport <= 5 or rapport > 20").assign(
        label=scored.rapport <= 5
    )
    aucs = {
        classifier: roc_area(rows)
        for classifier, rows in favourites_and_outsiders.groupby("classifier")
    }
    assert set(aucs) == set(panel()) and min(aucs.values()) > 0.5
