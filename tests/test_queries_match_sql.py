"""Tests that each built-in query matches its reference SQL, where one is defined."""

from importlib import import_module

import pytest

from ledgerloom.cli import discover_queries
from tests.awkward_tables import write_edge_case_tables
from tests.comparison import assert_matches_sql


def queries_with_sql():
    for name, query in discover_queries().items():
        sql_module = import_module(query.__module__.replace(".queries", ".sql"))
        if sql := getattr(sql_module, name.upper(), None):
            yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def tables(small_tables, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_tables, output_dir)
    return str(output_dir)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)
