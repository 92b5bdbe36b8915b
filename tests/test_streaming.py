"""Test that streaming jobs converge to the batch result despite out-of-order input and restarts."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from furlong.jobs.training import fit_family
from furlong.queries import streams_sql
from furlong.sources.file_table import FileTable
from furlong.sources.tables import read_table
from furlong.streaming.health import follow_fetch_health
from furlong.streaming.ingest import follow_history, follow_payouts, live_history
from furlong.streaming.landing import STATE_STORE_SETTINGS, Landing
from furlong.streaming.picks import follow_cards, follow_picks, follow_scores
from tests import brute_force
from tests.brute_force import cards_of, history_of
from tests.building import (
    make_participant,
    make_fetch,
    make_participants_body,
    make_df,
    programme,
    race,
)
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def landing(tmp_path):
    return Landing(str(tmp_path / "landing"))


@pytest.fixture
def deliver(spark, landing, awkward_dir):
    def deliver_rows(table_name, condition="true"):
        landing.deliver(
            table_name, read_table(spark, awkward_dir, table_name).where(condition)
        )

    return deliver_rows


def run_with_crash_after_write(monkeypatch, method_name, path_substring, run_job):
    """Run a job and simulate a crash right after it writes a table whose path contains `path_substring`."""
    original_write = getattr(FileTable, method_name)

    def write_then_crash(table, *args):
        original_write(table, *args)
        if path_substring in table.path:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FileTable, method_name, write_then_crash)
        run_job()


def test_history_stream_matches_batch_after_crash(
    spark, landing, deliver, workspace, awkward_dir, monkeypatch
):
    def run_job():
        return follow_history(spark, landing, workspace)

    deliver("runner_docs", "doc_id > 1")
    deliver("programme_docs", "doc_id = 1")
    assert {row.course for row in run_job().collect()} == {1, 3}
    deliver("runner_docs", "doc_id <= 4")
    deliver("programme_docs", "doc_id > 1")
    run_with_crash_after_write(monkeypatch, "write", "participants", run_job)
    for _ in range(2):
        assert_same_rows(
            run_job(), run_sql(streams_sql.STREAM_INGEST_HISTORY_SQL, awkward_dir)
        )
    rejects_df = workspace.quarantine.read(spark)
    assert rejects_df.count() == rejects_df.distinct().count()
    assert rejects_df.where("reason = 'malformed_runner'").count() == 3


def test_late_document_rewrites_only_its_partition_with_snapshot_isolation(
    spark, landing, workspace, monkeypatch
):
    def run_job():
        return follow_history(spark, landing, workspace)

    def deliver_fetches(table_name, *fetches):
        landing.deliver(table_name, make_df(spark, table_name, list(fetches)))

    deliver_fetches(
        "programme_docs", make_fetch(0, "main", programme(*map(race, range(1, 13))))
    )
    deliver_fetches(
        "runner_docs",
        *[
            make_fetch(
                race_no, f"R1/C{race_no}", make_participants_body(make_participant(1))
            )
            for race_no in range(1, 13)
        ],
    )
    snapshot_df = run_job()
    table = live_history(workspace)
    versions_before = table.editions(spark)
    deliver_fetches(
        "runner_docs",
        make_fetch(
            99,
            "R1/C5",
            make_participants_body(make_participant(7), make_participant(8)),
            hour=20,
        ),
    )
    run_with_crash_after_write(monkeypatch, "write", "participants", run_job)
    assert table.editions(spark) == versions_before
    assert sorted(row.numero for row in run_job().collect()) == [1] * 11 + [7, 8]
    assert (
        len(versions_before) > 5
        and len(table.editions(spark).items() - versions_before.items()) == 1
    )
    assert [row.numero for row in snapshot_df.collect()] == [1] * 12


def test_payouts_stream_matches_batch_after_crash(
    spark, landing, deliver, workspace, awkward_dir, monkeypatch
):
    def run_job():
        return follow_payouts(
            read_table(spark, awkward_dir, "programme_docs"), landing, workspace
        )

    deliver("payout_docs", "doc_id = 2")
    assert [row.specialite for row in run_job().collect()] == ["trot_attele"]
    deliver("payout_docs")
    run_with_crash_after_write(monkeypatch, "write", "live", run_job)
    assert_same_rows(
        run_job(), run_sql(streams_sql.STREAM_INGEST_PAYOUTS_SQL, awkward_dir)
    )


def test_fetch_health_stream_matches_batch_after_crash(
    spark, landing, deliver, workspace, awkward_dir, monkeypatch
):
    deliver("runner_docs", "doc_id > 8")
    run_with_crash_after_write(
        monkeypatch,
        "write",
        "live",
        lambda: follow_fetch_health(spark, landing, workspace),
    )
    deliver("runner_docs", "doc_id <= 8")
    expected = run_sql(streams_sql.STREAM_FETCH_HEALTH_SQL, awkward_dir)
    assert_same_rows(follow_fetch_health(spark, landing, workspace), expected)


def test_picks_stream_configures_state_store_and_deduplicates(
    spark, landing, deliver, workspace, awkward_dir
):
    for key in STATE_STORE_SETTINGS:
        spark.conf.unset(key)
    assert follow_picks(spark, landing, workspace).isEmpty()
    assert {
        key: spark.conf.get(key) for key in STATE_STORE_SETTINGS
    } == STATE_STORE_SETTINGS
    deliver("picks", "course = 2")
    assert follow_picks(spark, landing, workspace).count() == 3
    deliver("picks")
    assert_same_rows(
        follow_picks(spark, landing, workspace),
        run_sql(streams_sql.STREAM_DEDUP_PICKS_SQL, awkward_dir),
    )


def test_scores_stream_matches_batch_after_crash(
    spark, landing, deliver, workspace, awkward_dir, monkeypatch
):
    deliver("payouts", "rapport = 1.5")
    deliver("picks", "course = 1")
    run_with_crash_after_write(
        monkeypatch,
        "write",
        "scoreboard",
        lambda: follow_scores(spark, landing, workspace),
    )
    deliver("payouts")
    deliver("picks")
    assert_same_rows(
        follow_scores(spark, landing, workspace),
        run_sql(streams_sql.STREAM_SCORE_SQL, awkward_dir),
    )


def test_cards_stream_matches_reference_ridge_scores(
    spark, landing, deliver, workspace, awkward_dir
):
    fit_family(
        read_table(spark, awkward_dir, "runner_history"), "ridgeclassifier", workspace
    )
    deliver("race_cards", "line_id > 40")
    follow_cards(spark, landing, workspace)
    deliver("race_cards", "line_id <= 40")
    picks = follow_cards(spark, landing, workspace).toPandas().sort_values("line_id")

    cards = cards_of(awkward_dir).assign(score=-1.0)
    for specialite, train_pdf in (
        history_of(awkward_dir).query("not held_out").groupby("specialite")
    ):
        speciality_mask = cards.specialite == specialite
        cards.loc[speciality_mask, "score"] = brute_force.ridge(
            train_pdf, intercept=False
        )(cards[speciality_mask])
    np.testing.assert_allclose(
        picks[["line_id", "score"]],
        cards[cards.score > 0][["line_id", "score"]],
        atol=1e-7,
    )
