"""Tests for the DuckDB reference versions of the queries that can be expressed in SQL."""

import pytest

from shelfwatch.plain_sql import plain_sql
from tests.support import connect_duckdb

SQL = plain_sql()


def test_every_query_returns_rows_on_edge_case_data(awkward_dir):
    connection = connect_duckdb(awkward_dir)
    assert [
        name for name, sql in SQL.items() if not connection.sql(sql).fetchall()
    ] == []
