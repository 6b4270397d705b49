"""Test that compaction merges small files without changing any rows."""

from dataclasses import replace

import pytest

from martwright.plans.activity import queries
from martwright.session import scoped_settings
from martwright.sources.compaction import compact
from martwright.sources.layout import Field, Layout
from martwright.sources.tables import Table, partition_sizes
from tests.support import (
    Stopped,
    assert_same_table,
    describe_table,
    get_data_files,
    collect_sorted_rows,
    run_duckdb,
    inject_failure_after,
)

LAYOUT = Layout(
    "Test rows", (Field("value", "int", "Value"), Field("part", "int", "Part")), "part"
)

WEEKLY_CONTENT_SQL = """
SELECT report_dt + (7 - isodow(report_dt))::INT AS week_dt,
       count(DISTINCT (loaded_dt < '2025-10-27', loaded_dt < '2025-11-03'))::INT AS appends,
       count(*) AS row_count, sum(num_meetings)::BIGINT AS num_meetings, 1::BIGINT AS files_after
FROM meetings GROUP BY 1
"""


def insert(table: Table, *partitions: int | None) -> None:
    """Append one file of identical rows to each of the given partitions."""
    partitions_sql = ", ".join(
        "NULL" if partition is None else str(partition) for partition in partitions
    )
    df = table.spark.range(60).selectExpr(
        "7 AS value", f"explode(array({partitions_sql})) AS part"
    )
    table.insert(df)


def get_file_counts(table: Table) -> dict[int | None, int]:
    return dict(
        collect_sorted_rows(partition_sizes(table.read(), "part"), "part", "file_count")
    )


@pytest.fixture
def table(spark, database):
    fragmented_table = Table(spark, f"{database}.appended", LAYOUT)
    fragmented_table.create()
    for partitions in ((1, 2, None), (1, None), (1,)):
        insert(fragmented_table, *partitions)
    return fragmented_table


def test_rewrites_only_fragmented_partitions(spark, table):
    original_rows = collect_sorted_rows(table.read())
    original_files = get_data_files(table.read())
    with scoped_settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        sizes_before_df = compact(table)
    assert dict(collect_sorted_rows(sizes_before_df, "part", "file_count")) == {
        None: 2,
        1: 3,
        2: 1,
    }
    assert get_file_counts(table) == {None: 1, 1: 1, 2: 1}
    assert collect_sorted_rows(table.read()) == original_rows
    assert get_data_files(table.read()) & original_files == {
        path for path in original_files if "part=2" in path
    }
    assert describe_table(spark, table.name, "value")["max"] == "7"

    compacted_files = get_data_files(table.read())
    compact(table)
    assert get_data_files(table.read()) == compacted_files


def test_splits_large_partition_of_identical_rows_into_target_file_count(
    table, as_if_large
):
    sizes = dict(
        collect_sorted_rows(partition_sizes(table.read(), "part"), "part", "size_bytes")
    )
    compact(table, target_bytes=sizes[1] // 2 + 1)
    assert get_file_counts(table) == {None: 2, 1: 2, 2: 1}


def test_recovery_from_interrupted_overwrite_preserves_old_and_new_rows(
    table, monkeypatch
):
    original_rows = collect_sorted_rows(table.read())
    inject_failure_after(monkeypatch, Table, "overwrite")
    with pytest.raises(Stopped):
        compact(table)
    table.drop_partitions([1])
    insert(table, None)
    compact(table)
    assert collect_sorted_rows(table.read()) == [(7, None)] * 60 + original_rows
    assert set(get_file_counts(table).values()) == {1}


def test_rejects_unpartitioned_table(spark):
    with pytest.raises(ValueError, match="must have partitions"):
        compact(Table(spark, "flat", replace(LAYOUT, partition_by=None)))


def test_compaction_report_reconciles_with_source_meetings(spark, awkward_dir):
    report = queries.weekly_partition_compaction(spark, awkward_dir).toArrow()
    actual = report.drop_columns(["files_before", "bytes_before"])
    assert_same_table(actual, run_duckdb(awkward_dir, WEEKLY_CONTENT_SQL))
    weeks = report.to_pylist()
    assert all(
        week["files_before"] >= week["appends"] and week["bytes_before"]
        for week in weeks
    )
    assert any(week["appends"] > 1 for week in weeks)
