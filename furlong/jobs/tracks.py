"""Train and apply separate classifiers for each speciality and track."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.jobs.prediction import fit_panel
from furlong.learning.models import ModelSet
from furlong.learning.store import ModelStore
from furlong.operators.ranking import with_row_numbers
from furlong.operators.skew import broadcast_or_salted_join
from furlong.operators.unions import union_all
from furlong.plans.features import labelled_features, materialise_features
from furlong.plans.profiles import BY_TRACK
from furlong.plans.splits import TEST_SHARE, hold_out_at_random, groups_with_both_labels
from furlong.session import run_concurrently, pin
from furlong.sources.file_table import FileTable
from furlong.sources.workspace import Workspace

log = logging.getLogger(__name__)

MIN_ROWS_PER_LABEL = 10

# Train tracks in batches of this size to limit the number of models held in memory.
TRACKS_PER_BATCH = 256


def predict_by_track(
    cards: DataFrame,
    history: DataFrame,
    workspace: Workspace,
    tracks_per_lot: int = TRACKS_PER_BATCH,
) -> DataFrame:
    """Train and save five classifiers per speciality and track, and score each card with its track's models.

    Tracks with cards but insufficient history are written to the table from `get_untrained_tracks_table`.
    """
    features, cards = materialise_features(
        history.filter("hippo_code is not null")
    ), labelled_features(cards)
    trainable_tracks = groups_with_both_labels(features, BY_TRACK, MIN_ROWS_PER_LABEL)
    batch_id_col = F.expr(f"(row_no - 1) div {tracks_per_lot}").alias("lot")
    track_batches = pin(
        with_row_numbers(trainable_tracks, [], BY_TRACK).select(*BY_TRACK, batch_id_col)
    )
    _report_untrained(cards, track_batches, workspace)
    train_df = hold_out_at_random(
        broadcast_or_salted_join(features, track_batches, BY_TRACK),
        TEST_SHARE,
        keys=BY_TRACK,
    ).filter("not held_out")
    max_batch_id = track_batches.agg(F.max("lot")).first()[0] or 0
    return union_all(
        _predict_track_batch(
            cards,
            train_df.filter(F.col("lot") == batch_id),
            get_track_model_store(workspace, batch_id),
        )
        for batch_id in range(max_batch_id + 1)
    )


def get_track_model_store(workspace: Workspace, batch_id: int) -> ModelStore:
    """Return the model store for one batch of tracks."""
    return ModelStore(workspace.models(f"tracks/lot-{batch_id:05d}"), BY_TRACK)


def get_untrained_tracks_table(workspace: Workspace) -> FileTable:
    """Return the table of tracks whose cards were not scored in the last run."""
    columns = {"specialite": "string", "hippo_code": "string", "cards": "bigint"}
    return FileTable(workspace.models("tracks/untrained"), columns)


def _predict_track_batch(
    cards: DataFrame, train_df: DataFrame, store: ModelStore
) -> DataFrame:
    spark = cards.sparkSession
    model_set = fit_panel(train_df, BY_TRACK)
    return run_concurrently(
        spark,
        lambda: _score_cards(model_set, cards),
        lambda: store.write(spark, model_set),
    )[0]


def _score_cards(model_set: ModelSet, cards: DataFrame) -> DataFrame:
    scored_df = broadcast_or_salted_join(
        model_set.score(cards, ["line_id", *BY_TRACK]), model_set.sizes(), BY_TRACK
    )
    columns = (
        "model as classifier",
        "line_id",
        *BY_TRACK,
        "n_fit as n_train",
        "score",
        "prediction",
    )
    return pin(scored_df.selectExpr(*columns))


def _report_untrained(
    cards: DataFrame, track_batches: DataFrame, workspace: Workspace
) -> None:
    table = get_untrained_tracks_table(workspace)
    card_counts = cards.groupBy(*BY_TRACK).agg(F.count("*").alias("cards"))
    table.write(
        card_counts.join(track_batches, list(BY_TRACK), "left_anti"), "overwrite"
    )
    if num_untrained := table.read(cards.sparkSession).count():
        log.warning(
            "%d tracks have cards but too little history; they are listed in %s",
            num_untrained,
            table.path,
        )
