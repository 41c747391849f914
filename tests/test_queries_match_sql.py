"""Tests that every query with reference SQL returns exactly the same result as that SQL."""

from __future__ import annotations

import pytest

from feedmill.plans.catalog import all_queries, expected_sql
from tests.comparison import assert_same_table, run_sql

QUERIES = {name: query for name, query in all_queries().items() if expected_sql(query)}


@pytest.fixture(scope="module")
def results(spark, data_dir, run_selected):
    return run_selected(lambda name: QUERIES[name](spark, data_dir).toArrow())


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_sql(results, data_dir, name):
    expected = run_sql(expected_sql(QUERIES[name]), data_dir)
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)
