"""End-to-end CLI tests in which each job reads the output of the previous one."""

import shlex
from pathlib import Path

import pytest

from furlong.cli import build_parser, run_command
from furlong.sources.parameters import write_parameter_file
from tests.building import (
    bet,
    blobs,
    make_participant,
    make_fetch,
    make_participants_body,
    make_point_rows,
    programme,
    race,
    write_tables,
)


def test_pipeline_from_ingestion_to_scoring(spark, tmp_path, workspace):
    # Synthetic race days on which the two favourites always finish first and second.
    participants = make_participants_body(
        *[
            make_participant(number, odds=number**2, ordreArrivee=number)
            for number in range(1, 7)
        ]
    )
    dividends = [bet("E_SIMPLE_PLACE", (150, ["1"]), (250, ["2"]))]
    data_dir = write_tables(
        tmp_path,
        programme_docs=[
            make_fetch(day_offset, "main", programme(race(1)), on=day_offset)
            for day_offset in range(6)
        ],
        runner_docs=[
            make_fetch(day_offset, "R1/C1", participants, on=day_offset)
            for day_offset in range(6)
        ],
        payout_docs=[make_fetch(5, "R1/C1", dividends, on=5)],
    )

    def run(command):
        use_flags = "--use history --use cards --use parameters --use results"
        command_line = (
            f"--data {data_dir} --workspace {workspace.root} {use_flags} {command}"
        )
        return run_command(
            spark, build_parser().parse_args(shlex.split(command_line))
        ).collect()

    write_parameter_file(
        spark, workspace.parameters, "decisiontreeclassifier", "plat", {"max_depth": 2}
    )
    assert len(run("ingest-history --start 01/03/24 --end 06032024")) == 30
    assert len(run("ingest-cards --start 06032024 --count 1 --folder '03 2024'")) == 6
    assert len(run("train --classifiers decisiontree --rows 24 --test-share 0.25")) == 6
    assert sorted(row.numero for row in run("predict --folder '03 2024'")) == [1, 2]
    assert len(run("ingest-results --start 06032024 --count 1 --folder '03 2024'")) == 2
    assert {
        (row.month, row.gain, row.pct) for row in run("score --folder '03 2024'")
    } == {(3, 4.0, 1.0)}
    assert {row.target: row.rows_stored for row in run("load-warehouse")} == {
        "picks": 2,
        "payouts": 2,
        "race_list": 1,
    }
    assert {row.outcome for row in run("merge-history")} == {"inserted"}
    assert Path(workspace.scores.at("03 2024").path).is_dir()


def test_cluster_command_applies_parameter_overrides(spark, tmp_path, workspace):
    data_dir = write_tables(tmp_path, point_sets=make_point_rows(blobs(60)))
    command_line = (
        f"--data {data_dir} --workspace {workspace.root} cluster ward --set clusters=2"
    )
    run_command(spark, build_parser().parse_args(command_line.split()))
    sizes_df = (
        workspace.cluster_labels.read(spark)
        .groupBy("method", "cluster")
        .count()
        .drop("cluster")
    )
    assert sorted(sizes_df.collect()) == [("ward", 20), ("ward", 40)]


@pytest.mark.parametrize(
    "command",
    ["ingest-history --start 2024-03-01", "predict --mode a", "query no_such_query"],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command.split())
