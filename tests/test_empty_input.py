"""Every query runs on empty input tables."""

from __future__ import annotations

import pytest

from feedmill.plans.catalog import all_queries
from tests.made_up import write_tables

QUERIES = all_queries()
# Queries that return summary rows even for empty input.
FIXED_ROW_COUNTS = {"event_profile": 9, "analytics_report": 11, "lexicon_agreement": 9}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, run_selected):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return run_selected(lambda name: QUERIES[name](spark, empty_dir).collect())


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, name):
    assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
