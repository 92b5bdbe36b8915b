"""Test the warehouse load job."""

from pathlib import Path
from furlong.jobs.warehouse import load_warehouse
from furlong.sources.tables import read_table
from furlong.sources.warehouse import WAREHOUSE_TABLES
from tests.building import day
from tests.comparing import assert_same_rows


def test_warehouse_tables_are_registered_and_folder_reload_is_idempotent(
    spark, awkward_dir, workspace
):
    inputs = {name: read_table(spark, awkward_dir, name) for name in WAREHOUSE_TABLES}

    def snapshot_tables():
        return [
            spark.sql(f"select * from {workspace.name}_{name}").toArrow()
            for name in WAREHOUSE_TABLES
        ]

    load_warehouse(inputs, workspace)
    tables_before = snapshot_tables()
    num_rejects = workspace.quarantine.read(spark).count()
    assert (
        spark.sql(
            f"select hippo_code from {workspace.name}_race_list where folder = '03 2024'"
        ).first()[0]
        == "NEW"
    )
    assert {
        row.folder for row in load_warehouse(inputs, workspace, ["03 2024"]).collect()
    } == {"03 2024"}
    for actual, expected in zip(snapshot_tables(), tables_before, strict=True):
        assert_same_rows(actual, expected)
    assert workspace.quarantine.read(spark).count() == num_rejects == 4
