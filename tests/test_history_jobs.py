"""Tests for the history merge, compaction, import and export jobs."""

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from furlong.jobs.history import (
    compact_history,
    export_history,
    import_archive,
    merge_into_history,
)
from furlong.sources.archive import read_lines
from furlong.sources.tables import read_table
from tests.awkward import EDGE_CASE_NAMES
from tests.building import day, make_df, runners
from tests.comparing import assert_same_rows


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, workspace):
    earlier_month_rows = [
        {**row, "race_date": day(-40)} for row in runners(8, first_id=900)
    ]
    store = workspace.history_store
    store.publish(make_df(spark, "runner_history", runners(16) + earlier_month_rows))
    ingested_df = make_df(spark, "runner_history", runners(5, "obstacle")).drop(
        "line_id"
    )

    report_df = merge_into_history(ingested_df, workspace)
    assert sorted((row.outcome, row.runners) for row in report_df.collect()) == [
        ("kept", 8),
        ("kept", 8),
        ("replaced", 5),
    ]
    assert [
        partition.name for partition in max(Path(store.path).iterdir()).glob("month=*")
    ] == ["month=2024-03-01"]
    merged = store.read(spark).toArrow()
    assert len(set(merged["line_id"].to_pylist())) == 21
    merge_into_history(ingested_df, workspace)
    assert_same_rows(store.read(spark), merged)


def test_read_ignores_uncommitted_version(spark, workspace):
    store = workspace.history_store
    store.publish(make_df(spark, "runner_history", runners(16)))
    store.publish(make_df(spark, "runner_history", runners(3)))
    (max(Path(store.path).iterdir()) / "_SUCCESS").unlink()
    assert store.read(spark).count() == 16
    store.publish(make_df(spark, "runner_history", runners(4)))
    assert store.read(spark).count() == 4


def test_compaction_is_idempotent(spark, awkward_dir, workspace):
    compacted_df = compact_history(
        read_table(spark, awkward_dir, "runner_history"), workspace
    )
    recompacted_df = compact_history(compacted_df, workspace)
    assert_same_rows(recompacted_df.drop("copies"), compacted_df.drop("copies"))
    assert recompacted_df.filter("copies != 1").isEmpty()


@given(
    st.lists(
        st.text(
            st.sampled_from('";\\\n\r\t\0 ,#') | st.characters(codec="utf-8"),
            max_size=6,
        ),
        min_size=150,
    )
)
def test_export_round_trips_arbitrary_text(spark, workspace, names):
    rows = [
        {**row, "nom": name or None}
        for row, name in zip(runners(len(names)), names, strict=True)
    ]
    history_df = make_df(spark, "runner_history", rows)
    assert_same_rows(
        export_history(history_df, workspace), history_df.drop("line_id"), 0
    )


def test_exported_files_are_valid_archive_files(spark, workspace, tmp_path):
    names = [name for name in EDGE_CASE_NAMES if name and "\n" not in name]
    rows = [
        {**row, "nom": name, "indicateur_inedit": True}
        for row, name in zip(runners(8), names, strict=False)
    ]
    history_df = make_df(spark, "runner_history", rows)
    export_history(history_df, workspace)
    (exported_file,) = Path(workspace.history_export.path).rglob("*.csv")
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "participants_plat.csv").write_bytes(
        exported_file.read_bytes()
    )
    imported_df = import_archive(
        read_lines(spark, str(tmp_path / "archive")), workspace
    )
    assert_same_rows(imported_df.drop("line_id"), history_df.drop("line_id"), 0)


def test_export_modes_and_failures(spark, workspace):
    history_df = make_df(spark, "runner_history", runners(8))
    assert export_history(history_df, workspace, dry_run=True).count() == 8
    assert not Path(workspace.root).exists()
    counts = [
        export_history(history_df, workspace, mode).count()
        for mode in ("append", "append", "overwrite")
    ]
    assert counts == [8, 16, 8]
    (Path(workspace.root) / "blocked").write_text("a file where a folder is needed")
    with pytest.raises(Py4JJavaError):
        export_history(history_df, type(workspace)(f"{workspace.root}/blocked"))


def test_import_reports_skipped_accepted_and_rejected_lines(
    spark, awkward_dir, workspace, caplog
):
    with caplog.at_level("INFO", "furlong"):
        num_accepted = import_archive(
            read_table(spark, awkward_dir, "history_lines"), workspace
        ).count()
    rejected_rows = workspace.quarantine.read(spark).collect()
    assert (
        f"3 skipped, {num_accepted} accepted, {len(rejected_rows)} refused"
        in caplog.text
    )
    assert {row.reason for row in rejected_rows} == {
        *("unclosed_quote", "wrong_field_count", "no_race_key"),
        *("bad_race_date", "bad_numero", "bad_rapport", "bad_indicateur_inedit"),
    }
    assert {row.origin for row in rejected_rows} == {"a/b/participants_plat.csv"}
