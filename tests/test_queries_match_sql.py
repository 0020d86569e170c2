"""Tests that each query matches its reference SQL, where one exists."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from dwellmap.queries import all_queries
from tests.compare import assert_matches_sql
from tests.samples import write_tables


def _queries_with_sql():
    for name, query in all_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


CASES = list(_queries_with_sql())


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert assert_matches_sql(query(spark, folder), sql, folder) > 0


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_handles_empty_tables(spark, empty, query, sql):
    assert_matches_sql(query(spark, empty), sql, empty)
