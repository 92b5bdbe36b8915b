"""Test physical plan properties and session configuration that matter on a cluster."""

import re
from types import SimpleNamespace

import pytest

from furlong.days import filter_by_days
from furlong.queries import features, history, ingest
from furlong.session import get_checkpoint_dir
from furlong.sources.tables import read_table
from tests.building import day


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_form_score_prunes_columns_and_uses_codegen_without_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(features.form_score(spark, small_dir))
    assert "ReadSchema: struct<line_id:bigint,musique:string>" in plan
    assert "* Project" in plan and "Exchange" not in plan


def test_day_and_speciality_filters_are_pushed_down(spark, small_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*In\(specialite",
        plan_of(features.training_set(spark, small_dir)),
    )
    documents_df = filter_by_days(
        read_table(spark, small_dir, "runner_docs"), [day(0), day(1)]
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(race_date", plan_of(documents_df)
    )


def test_runner_documents_are_shuffled_once_and_parsed_once_per_level(
    spark, small_dir, plan_of
):
    plan = plan_of(ingest.runner_entries(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert plan.count("from_json(") == 2


@pytest.mark.parametrize("query", [history.limit_history_rows])
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, small_dir)))


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
