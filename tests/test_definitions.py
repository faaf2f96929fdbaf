"""Tests that every query with a SQL definition returns the same result as that definition."""

import pytest

from ordermill.definitions import SqlDefinitions
from ordermill.queries import QUERIES
from tests.sql_comparison import assert_same_rows, run_sql

DEFINITIONS = SqlDefinitions()

# Plan nodes that scale poorly: Cartesian products, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in DEFINITIONS])
def test_query_matches_sql_definition(spark, data_dirs, name, data):
    result_df = QUERIES[name](spark, data_dirs[data])
    assert_same_rows(result_df, run_sql(DEFINITIONS[name], data_dirs[data]))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in UNSCALABLE_NODES if node in plan]
