"""Tests for the output, quarantine handling and rerun behaviour of the ingest jobs."""

from pathlib import Path

import pytest

from furlong.jobs import backfill
from furlong.jobs.ingest import (
    IngestRequest,
    ingest_catalogue,
    ingest_history,
    ingest_payouts,
)
from furlong.jobs.rejects import quarantine_documents
from furlong.sources.documents import RUNNERS
from furlong.sources.tables import read_table, read_tables
from tests.building import (
    bet,
    day,
    make_participant,
    make_fetch,
    make_participants_body,
    make_df,
    programme,
    race,
)
from tests.comparing import assert_same_rows

PROGRAMME_DOCS = [
    make_fetch(
        day_offset, "main", programme(race(1), race(2, "OBSTACLE")), on=day_offset
    )
    for day_offset in range(3)
]
RUNNER_DOCS = [
    make_fetch(
        2 * day_offset + n,
        f"R1/C{n}",
        make_participants_body(make_participant(1)),
        on=day_offset,
    )
    for day_offset in range(3)
    for n in (1, 2)
]


def documents(spark, *extra_programmes):
    return make_df(
        spark, "programme_docs", [*PROGRAMME_DOCS, *extra_programmes]
    ), make_df(spark, "runner_docs", RUNNER_DOCS)


def stored(spark, workspace, folder=""):
    return sorted(
        (row.race_date.day, row.specialite)
        for row in workspace.history.at(folder).read(spark).collect()
    )


def test_invalid_input_is_quarantined_once_and_rerun_is_idempotent(
    spark, awkward_dir, workspace
):
    inputs = read_tables(spark, awkward_dir, "programme_docs", "runner_docs")
    first_result = ingest_history(*inputs, workspace).toArrow()
    rejects = workspace.quarantine.read(spark).toArrow()
    assert set(rejects["reason"].to_pylist()) == {
        *("no_answer", "http_error", "empty_body", "bad_json", "no_list"),
        *("unknown_speciality", "unnumbered_race", "malformed_runner"),
    }
    assert "<html>busy</html>" in rejects["content"].to_pylist()
    assert_same_rows(ingest_history(*inputs, workspace), first_result)
    quarantine_documents({RUNNERS: inputs[1]}, workspace)
    assert_same_rows(workspace.quarantine.read(spark), rejects)


def test_quarantines_malformed_array_elements_and_keeps_valid_ones(spark, workspace):
    programme_body = programme(race(1), race(2))
    dividends = bet("E_SIMPLE_PLACE", (150, ["1"]), (250, ["2"]))
    programme_body["programme"]["reunions"][0]["courses"][1:1] = ["NC", 7]
    dividends["rapports"].insert(1, "NC")
    programmes_df = make_df(
        spark, "programme_docs", [make_fetch(1, "main", programme_body)]
    )
    payouts_df = ingest_payouts(
        programmes_df,
        make_df(spark, "payout_docs", [make_fetch(2, "R1/C2", [dividends])]),
        workspace,
    )
    assert sorted(payouts_df.select("course", "numero", "rapport").collect()) == [
        (2, 1, 1.5),
        (2, 2, 2.5),
    ]
    assert sorted(
        workspace.quarantine.read(spark).select("part", "content").collect()
    ) == [
        ("[0].rapports[1]", "NC"),
        ("reunions[0].courses[1]", "NC"),
        ("reunions[0].courses[2]", "7"),
    ]


def test_quarantines_json_with_trailing_content(spark, workspace):
    # These bodies are intentionally malformed.
    malformed_bodies = [
        '{"participants":[]},"x":1',
        '{"participants":[]},"ended":true}',
        '{"participants":[]}]',
    ]
    later_fetches = [
        make_fetch(50 + i, "R1/C1", body, hour=20)
        for i, body in enumerate(malformed_bodies)
    ]
    assert (
        ingest_history(
            documents(spark)[0],
            make_df(spark, "runner_docs", RUNNER_DOCS + later_fetches),
            workspace,
        ).count()
        == 6
    )
    assert [row.reason for row in workspace.quarantine.read(spark).collect()] == [
        "bad_json"
    ] * 3


def test_writes_semicolon_delimited_csv_with_single_header(spark, workspace):
    ingest_history(
        *documents(spark), workspace, IngestRequest(day(0), count=1, folder="03 2024")
    )
    (file,) = Path(workspace.history.at("03 2024", "plat", day(0)).path).glob("*.csv")
    header, line = file.read_text().splitlines()
    assert (
        header.startswith("date;reunion;course;hippo_code;") and header.count(";") == 31
    )
    assert line.startswith(
        "2024-03-01;1;1;VIN;VALLON;HORSE 1;1;4.5;0;0;0;0;0;0;False;0;"
    )


def test_respects_date_range_speciality_filter_and_write_mode(spark, workspace):
    inputs = documents(spark)
    ingest_history(
        *inputs, workspace, IngestRequest(day(0), day(3), step=2, specialities=["plat"])
    )
    assert stored(spark, workspace) == [(1, "plat"), (3, "plat")]
    ingest_history(*inputs, workspace, IngestRequest(day(2), count=1))
    assert stored(spark, workspace) == [(1, "plat"), (3, "obstacle"), (3, "plat")]
    ingest_history(
        *inputs,
        workspace,
        IngestRequest(day(1), count=1, specialities=["plat"], mode="overwrite"),
    )
    assert stored(spark, workspace) == [(2, "plat"), (3, "obstacle")]


def test_dry_run_writes_nothing(spark, workspace):
    assert (
        ingest_history(
            *documents(spark), workspace, IngestRequest(dry_run=True)
        ).count()
        == 6
    )
    assert not Path(workspace.root).exists()


def test_later_cancellation_clears_partition_but_failed_fetch_does_not(
    spark, workspace
):
    ingest_history(*documents(spark), workspace)
    cancelled = make_fetch(
        10,
        "main",
        programme(race(1, statut="COURSE_ANNULEE"), race(2, "OBSTACLE")),
        hour=20,
    )
    updates_df = make_df(
        spark,
        "programme_docs",
        [cancelled, make_fetch(11, "main", None, on=1, status=500)],
    )
    ingest_history(updates_df, make_df(spark, "runner_docs", RUNNER_DOCS), workspace)
    assert stored(spark, workspace) == [
        (1, "obstacle"),
        (2, "obstacle"),
        (2, "plat"),
        (3, "obstacle"),
        (3, "plat"),
    ]


def test_rerunning_a_day_does_not_duplicate_results(spark, awkward_dir, workspace):
    programmes_df, dividends_df = read_tables(
        spark, awkward_dir, "programme_docs", "payout_docs"
    )
    for _ in range(2):
        assert (
            ingest_payouts(
                programmes_df, dividends_df, workspace, IngestRequest(day(0), count=1)
            ).count()
            == 5
        )
        assert (
            ingest_catalogue(
                programmes_df, workspace, IngestRequest(day(4), count=1)
            ).count()
            == 1
        )
    assert (
        workspace.quarantine.read(spark).filter("reason = 'no_dividend'").count() == 2
    )


@pytest.mark.parametrize("arguments", [{"mode": "w"}, {"count": 3}])
def test_rejects_invalid_requests(arguments):
    with pytest.raises(ValueError):
        IngestRequest(**arguments)


def test_backfill_resumes_after_failure_between_data_write_and_ledger_update(
    spark, workspace, monkeypatch
):
    args = *documents(spark), workspace, [day(0), day(1), day(2)]
    start_dates = []

    def ingest_and_fail_second_call(
        programmes_df, runners_df, target_workspace, request
    ):
        start_dates.append(request.start)
        result_df = ingest_history(programmes_df, runners_df, target_workspace, request)
        if len(start_dates) == 2:
            raise InterruptedError
        return result_df

    monkeypatch.setattr(backfill, "ingest_history", ingest_and_fail_second_call)
    with pytest.raises(InterruptedError):
        backfill.backfill_history(*args, days_per_instalment=2)
    ledger_df = backfill.backfill_history(*args, days_per_instalment=2)
    assert start_dates == [day(0), day(2), day(2)]
    assert [row[1:] for row in ledger_df.collect()] == [("loaded", 2, 2)] * 3
    assert len(stored(spark, workspace)) == 6


def test_backfill_retries_failed_days_only_when_requested(
    spark, awkward_dir, workspace
):
    failed_programmes_df, (programmes_df, runners_df) = read_table(
        spark, awkward_dir, "programme_docs"
    ), documents(spark)
    assert (
        backfill.backfill_history(failed_programmes_df, runners_df, workspace, [day(1)])
        .first()
        .status
        == "failed"
    )
    assert (
        backfill.backfill_history(programmes_df, runners_df, workspace, [day(1)])
        .first()
        .status
        == "failed"
    )
    assert (
        backfill.backfill_history(
            programmes_df, runners_df, workspace, [day(1)], retry_failed=True
        )
        .first()
        .status
        == "loaded"
    )
