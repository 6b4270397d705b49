"""Tests that compare each exact query with its DuckDB SQL and run every query on empty tables."""

import importlib
import importlib.util

import pytest

from martwright.cli import jobs
from tests.events import recorded
from tests.support import assert_same_table, run_duckdb

LOAD_TIMESTAMP_COLUMNS = {
    "course_review_mart": "c_changed_dttm",
    "wide_feature_mart_staged": "t_changed_dttm",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def get_job_sql(job_name: str) -> str | None:
    module_name = jobs()[job_name].__module__.replace(".queries", ".duckdb_sql")
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def run_with_plan_checks(spark, job_name: str, data_dir: str):
    """Run a job and return its result, asserting that no batch or streaming plan uses an unscalable operator."""
    with recorded(spark) as metrics:
        result = jobs()[job_name](spark, data_dir).toArrow()
    assert metrics.operators
    assert not [
        operator
        for operator in metrics.operators
        for pattern in UNSCALABLE_OPERATORS
        if pattern in operator
    ]
    return result


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in jobs() if get_job_sql(name)])
def test_query_matches_duckdb_reference(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    actual = run_with_plan_checks(spark, name, data_dir)
    if timestamp_col := LOAD_TIMESTAMP_COLUMNS.get(name):
        assert actual[timestamp_col].null_count == 0
        assert len(actual[timestamp_col].unique()) <= 1
        actual = actual.drop_columns(timestamp_col)
    assert_same_table(actual, run_duckdb(data_dir, get_job_sql(name)))


@pytest.mark.parametrize("name", [name for name in jobs() if not get_job_sql(name)])
def test_inexact_query_accepts_empty_tables(spark, empty_dir, name):
    expected_row_counts = {"feature_partition_stats": 1, "review_column_stats": 18}
    assert len(run_with_plan_checks(spark, name, empty_dir)) == expected_row_counts.get(
        name, 0
    )
