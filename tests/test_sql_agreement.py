"""Test that each query with a DuckDB reference SQL statement returns the same rows as that statement."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from furlong.queries.catalogue import named_queries
from tests.comparing import assert_same_rows, run_sql


def get_reference_sql(name, query):
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), f"{name.upper()}_SQL", None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in named_queries().items()
    if (sql := get_reference_sql(name, query))
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, awkward_dir, name):
    query, sql = QUERIES_WITH_SQL[name]
    expected = run_sql(sql, awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, awkward_dir), expected)


@pytest.mark.parametrize("name", ["stratified_folds", "label_encode", "cluster_dbscan"])
def test_query_matches_reference_sql_with_salting_and_without_broadcast(
    spark, awkward_dir, as_if_huge, name
):
    query, sql = QUERIES_WITH_SQL[name]
    assert_same_rows(query(spark, awkward_dir), run_sql(sql, awkward_dir))
