"""Tests for creating, loading and merging tables, including recovery from interrupted loads."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from martwright.session import scoped_settings
from martwright.sources import scratch
from martwright.sources.inputs import read_input_parallelized, require_inputs
from martwright.sources.layout import Field, Layout, infer_fields
from martwright.sources.tables import Table, partition_stats
from tests.events import recorded
from tests.support import (
    Stopped,
    describe_table,
    get_data_files,
    get_physical_plan,
    collect_sorted_rows,
    inject_failure_after,
)

LAYOUT = Layout(
    "The team's notes",
    (
        Field("year", "int", "Year"),
        Field("id", "bigint", "A note's id"),
        Field("text", "string", ""),
    ),
    partition_by="year",
)
KEY = ["year", "id"]
INITIAL_ROWS = [(2023, 1, "a"), (2024, 2, "b"), (2024, 3, "c")]
UPSERT_ROWS = [(2024, 2, None), (2025, 4, "d")]
MERGED_ROWS = [(2023, 1, "a"), (2024, 2, None), (2024, 3, "c"), (2025, 4, "d")]


def notes(spark, rows):
    return spark.createDataFrame(rows, "year int, id int, text string")


@pytest.fixture
def table(spark, database):
    notes_table = Table(spark, f"{database}.notes", LAYOUT)
    notes_table.overwrite(notes(spark, INITIAL_ROWS))
    return notes_table


def test_publish_stores_comments_types_and_statistics(spark, table):
    df = notes(spark, [*INITIAL_ROWS, (None, 9, None)])
    published_df = table.publish(df.select("text", "id", "year"))
    assert collect_sorted_rows(published_df) == [(None, 9, None), *INITIAL_ROWS]
    table_metadata = describe_table(spark, table.name)
    id_metadata = describe_table(spark, table.name, "id")
    assert (table_metadata["Comment"], table_metadata["Provider"]) == (
        "The team's notes",
        "parquet",
    )
    assert table_metadata["Statistics"].endswith("4 rows")
    assert id_metadata["comment"] == "A note's id"
    assert (id_metadata["data_type"], id_metadata["max"]) == ("bigint", "9")


def test_append_keeps_rows_and_truncate_removes_them(spark, database):
    table = Table(spark, f"{database}.notes_by_run", LAYOUT.by_run())
    for day in (1, 2, 2, 1):
        table.append(date(2025, 1, day), lambda _: notes(spark, INITIAL_ROWS))
    assert collect_sorted_rows(table.read().drop("run_dt")) == sorted(INITIAL_ROWS * 2)
    table.truncate()
    assert (collect_sorted_rows(table.read()), table.is_loaded()) == ([], False)


def test_missing_table_can_be_truncated_and_dropped(spark, database):
    missing_table = Table(spark, f"{database}.missing", LAYOUT)
    missing_table.truncate()
    missing_table.drop()
    assert not missing_table.exists()


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_overwrite_ignores_and_preserves_session_overwrite_mode(spark, table, mode):
    config_key = "spark.sql.sources.partitionOverwriteMode"
    with scoped_settings(spark, {config_key: mode}):
        table.overwrite_partitions(notes(spark, UPSERT_ROWS))
        assert collect_sorted_rows(table.read()) == [INITIAL_ROWS[0], *UPSERT_ROWS]
        table.overwrite(notes(spark, UPSERT_ROWS))
        assert collect_sorted_rows(table.read()) == UPSERT_ROWS
        assert spark.conf.get(config_key).lower() == mode


def test_overwrite_partition_removes_orphan_files_from_failed_write(spark, table):
    orphan_df = LAYOUT.conform(notes(spark, [(2025, 8, "stray")])).drop("year")
    orphan_df.write.parquet(
        f"{describe_table(spark, table.name)['Location']}/year=2025"
    )
    assert "2025" not in table.partitions()
    table.overwrite_partition(table.read().where("year = 2023").drop("year"), 2025)
    assert "2025" in table.partitions()
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, (2025, 1, "a")]


def test_merge_rewrites_only_affected_partitions(spark, table):
    initial_files = get_data_files(table.read())
    table.merge(notes(spark, UPSERT_ROWS), KEY)
    assert collect_sorted_rows(table.read()) == MERGED_ROWS
    assert get_data_files(table.read()) & initial_files == {
        path for path in initial_files if "year=2023" in path
    }


def test_resume_completes_merge_interrupted_during_partition_overwrite(
    spark, table, monkeypatch
):
    def drop_partition_and_fail(self, df):
        self.drop_partitions([2024])
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "overwrite_partitions", drop_partition_and_fail)
        table.merge(notes(spark, UPSERT_ROWS), KEY)
    table.resume_merge()
    assert collect_sorted_rows(table.read()) == MERGED_ROWS


def test_resume_discards_merge_interrupted_before_rows_are_staged(
    spark, table, monkeypatch
):
    inject_failure_after(monkeypatch, Table, "create")
    with pytest.raises(Stopped):
        table.merge(notes(spark, UPSERT_ROWS), KEY)
    table.resume_merge()
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_partition_stats_count_each_file_once(spark, table):
    LAYOUT.conform(notes(spark, INITIAL_ROWS[1:])).coalesce(1).write.insertInto(
        table.name
    )
    file_sizes = {
        path: Path(urlparse(path).path).stat().st_size
        for path in get_data_files(table.read())
    }

    def sum_file_sizes(path_fragment: str) -> int:
        return sum(size for path, size in file_sizes.items() if path_fragment in path)

    assert collect_sorted_rows(partition_stats(table.read(), "year")) == [
        (None, 5, 3, sum_file_sizes("year=")),
        (2023, 1, 1, sum_file_sizes("year=2023")),
        (2024, 4, 2, sum_file_sizes("year=2024")),
    ]


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in get_data_files(materialized_df)
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_require_inputs_reports_all_missing_or_empty_inputs(spark, tmp_path):
    (tmp_path / "meetings.parquet").mkdir()
    with pytest.raises(FileNotFoundError, match="meetings, resumes"):
        require_inputs(spark, str(tmp_path), "meetings", "resumes")


def test_repartitions_only_inputs_with_few_small_files(spark, awkward_dir, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    repartitioned_df = read_input_parallelized(spark, awkward_dir, "meetings")
    assert repartitioned_df.select(spark_partition_id()).distinct().count() == min(
        parallelism, 32
    )
    repartitioned_df.repartition(parallelism).write.parquet(
        str(tmp_path / "meetings.parquet")
    )
    assert "Exchange" not in get_physical_plan(
        read_input_parallelized(spark, str(tmp_path), "meetings")
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "10"}):
        assert "Exchange" not in get_physical_plan(
            read_input_parallelized(spark, awkward_dir, "meetings")
        )


def test_publish_computes_statistics_for_all_columns_of_wide_table(spark, database):
    df = spark.range(1).selectExpr(*(f"id + {i} AS c{i}" for i in range(40)))
    Table(spark, f"{database}.wide", Layout("Numbers", infer_fields(df))).publish(df)
    max_values = [
        describe_table(spark, f"{database}.wide", column)["max"]
        for column in df.columns
    ]
    assert max_values == [str(i) for i in range(40)]


def test_analyze_scans_once_and_combines_small_files(spark, database):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(4 * parallelism).selectExpr(*(f"id AS c{i}" for i in range(40)))
    table = Table(
        spark,
        f"{database}.wide",
        Layout("Numbers", infer_fields(df), partition_by="c0"),
    )
    table.overwrite(df)
    small_split_settings = {"spark.sql.files.maxPartitionBytes": "4m"}
    with scoped_settings(spark, small_split_settings), recorded(spark) as metrics:
        table.analyze()
    records_per_task = [
        count for count in metrics.per_task("Input Metrics", "Records Read") if count
    ]
    assert sum(records_per_task) == 4 * parallelism
    assert len(records_per_task) <= parallelism + 1


def test_publish_supports_table_with_only_complex_columns(spark, database):
    df = spark.range(1).selectExpr("array(id) AS ids")
    table = Table(spark, f"{database}.lists", Layout("Lists", infer_fields(df)))
    assert collect_sorted_rows(table.publish(df)) == [([0],)]


def test_quarantined_row_count_is_logged(spark, table, caplog):
    assert collect_sorted_rows(table.quarantine(notes(spark, []))) == []
    assert "set aside" not in caplog.text
    assert (
        collect_sorted_rows(table.quarantine(notes(spark, UPSERT_ROWS))) == UPSERT_ROWS
    )
    assert f"2 rows were set aside in {table.name}" in caplog.text
