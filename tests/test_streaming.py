"""Tests for streaming sinks and for job recovery after a mid-batch failure."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from martwright.cli import jobs
from martwright.sources.feeds import replay
from martwright.sources.layout import Field, Layout
from martwright.streaming import duckdb_sql, queries
from martwright.streaming.runner import StreamRun, deduplicate_within_arrow_batches
from martwright.streaming.sinks import (
    BatchLog,
    LiveTable,
    AggregateTable,
    build_pushdown_filter,
)
from tests.events import recorded
from tests.support import (
    assert_same_table,
    create_input_df,
    get_physical_plan,
    collect_sorted_rows,
    run_duckdb,
    inject_failure_after,
    sunday_of_week,
)

STREAM_JOBS = [
    name for name, job in jobs().items() if job.__module__ == queries.__name__
]


def test_upsert_table_applies_batches_across_snapshots_and_retries(spark, database):
    layout = Layout(
        "Letters", (Field("k", "int", "Key"), Field("v", "string", "Value"))
    )
    sink = LiveTable(f"{database}.letters", layout, ["k"], snapshot_every=2)
    batches = [
        (
            [(1, "a", False), (1, "b", False), (None, "n", False)],
            [(None, "n"), (1, "a"), (1, "b")],
        ),
        ([(1, "c", False), (2, "hidden", True)], [(None, "n"), (1, "c")]),
        ([(None, None, True), (3, "d", False)], [(1, "c"), (3, "d")]),
        ([], [(1, "c"), (3, "d")]),
        ([(None, "back", False)], [(None, "back"), (1, "c"), (3, "d")]),
    ]
    schema = "k int, v string, is_withdrawn boolean"
    for batch_id, (changes, expected) in enumerate(batches):
        sink.apply(
            spark.createDataFrame([(9, "failed attempt", False)], schema), batch_id
        )
        sink.apply(spark.createDataFrame(changes, schema), batch_id)
        assert collect_sorted_rows(spark.table(sink.name)) == expected
    assert (2, "hidden", True) in collect_sorted_rows(sink.before(spark, len(batches)))
    assert "InMemoryFileIndex(1 paths)" in get_physical_plan(spark.table(sink.name))


def test_aggregate_table_counts_each_batch_once_across_snapshots_and_retries(
    spark, database
):
    layout = Layout("Counts", (Field("k", "int", "Key"), Field("n", "bigint", "Count")))
    sink = AggregateTable(
        f"{database}.counts", layout, ["k"], snapshot_every=2, combine={"n": "sum"}
    )
    batches = [
        ([(1, 1), (None, 2)], [(None, 2), (1, 1)]),
        ([], [(None, 2), (1, 1)]),
        ([(1, 4), (2, None)], [(None, 2), (1, 5), (2, None)]),
        ([(None, 1), (2, 7)], [(None, 3), (1, 5), (2, 7)]),
    ]
    for batch_id, (increments, expected) in enumerate(batches):
        for _ in range(2):
            sink.apply(spark.createDataFrame(increments, "k int, n bigint"), batch_id)
        assert collect_sorted_rows(spark.table(sink.name)) == expected


def test_weekly_rollup_handles_late_duplicate_and_null_rows_with_only_dedup_state(
    spark, database, tmp_path
):
    def append_and_run_stream(*rows: tuple) -> list[tuple]:
        input_df = create_input_df(
            spark, "interactions", [(*row, None, friday) for row in rows]
        )
        input_df.coalesce(1).write.parquet(
            str(tmp_path / "interactions.parquet"), mode="append"
        )
        options = {"database": database, "checkpoint": str(tmp_path / "progress")}
        return collect_sorted_rows(
            queries.stream_weekly_rollup(spark, str(tmp_path), **options)
        )

    thursday = datetime(2025, 1, 2)
    friday = datetime(2025, 1, 3)
    call_row = (1, 1, 2, "call", friday)
    null_id_row = (None, 3, 4, None, friday)
    append_and_run_stream(
        call_row,
        call_row,
        null_id_row,
        (2, None, 2, "call", friday),
        (3, 1, 2, "call", None),
    )
    late_rows = [(4, 1, 2, "call", thursday), (5, 1, 2, "meeting", thursday)]
    assert append_and_run_stream(call_row, null_id_row, *late_rows) == [
        (1, 2, sunday_of_week(0), 3, 1, 2, friday),
        (3, 4, sunday_of_week(0), 1, 0, 0, None),
    ]
    state_metadata_df = spark.read.format("state-metadata").load(
        str(tmp_path / "progress")
    )
    assert collect_sorted_rows(state_metadata_df, "operatorName") == [("dedupe",)]


@pytest.mark.parametrize("files", [1, 7])
def test_replay_delivers_each_row_once_across_batches(
    spark, awkward_dir, tmp_path, files
):
    source_df = spark.read.parquet(f"{awkward_dir}/meetings.parquet")
    source_df.repartition(files).write.parquet(str(tmp_path / "meetings.parquet"))
    batch_sizes = []
    run = StreamRun("unused", str(tmp_path / "progress"))
    stream_df = replay(spark, str(tmp_path), "meetings")
    run.start(
        stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == source_df.count()


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_job_recovers_from_failure_after_batch_write(
    spark, awkward_dir, monkeypatch, name
):
    original_start = StreamRun.start

    def start_fail_and_restart(run, stream_df, write_batch):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            original_start(run, stream_df, write_batch).awaitTermination()
        return original_start(run, stream_df, write_batch)

    inject_failure_after(monkeypatch, LiveTable, "apply", calls=2)
    monkeypatch.setattr(StreamRun, "start", start_fail_and_restart)
    expected = run_duckdb(awkward_dir, getattr(duckdb_sql, name.upper()))
    assert_same_table(jobs()[name](spark, awkward_dir).toArrow(), expected)


def test_checkpointed_job_processes_only_new_files(spark, database, tmp_path):
    def append_and_run_stream(week: int, count: int) -> list[tuple]:
        meetings_df = create_input_df(
            spark, "meetings", [(1, 2, sunday_of_week(week), count, sunday_of_week(9))]
        )
        meetings_df.coalesce(1).write.parquet(
            str(tmp_path / "meetings.parquet"), mode="append"
        )
        mart_df = queries.stream_rolling_activity(
            spark,
            str(tmp_path),
            database=database,
            checkpoint=str(tmp_path / "progress"),
        )
        return [row[3:] for row in collect_sorted_rows(mart_df)]

    assert append_and_run_stream(2, 5) == [(5, 5)]
    assert append_and_run_stream(0, 1) == [(1, 1), (None, 1), (5, 6)]


def test_streams_from_single_file_table(spark, awkward_dir, database, tmp_path):
    checkpoint_dir = str(tmp_path)
    calls_df = queries.stream_last_call(
        spark, awkward_dir, database=database, checkpoint=checkpoint_dir
    )
    assert_same_table(
        calls_df.toArrow(), run_duckdb(awkward_dir, duckdb_sql.STREAM_LAST_CALL)
    )


def test_rejects_checkpoint_without_database(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="database"):
        queries.stream_last_call(spark, awkward_dir, checkpoint=str(tmp_path))


def test_deduplicates_within_each_task_without_shuffle(spark):
    deduplicated_df = deduplicate_within_arrow_batches(
        spark.range(0, 900, 1, 2).selectExpr("nullif(id % 3, 0) AS k"), "k"
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (None,),
        (None,),
        (1,),
        (1,),
        (2,),
        (2,),
    ]
    assert "Exchange" not in get_physical_plan(deduplicated_df)


def test_rejects_checkpoint_ahead_of_sink_table(spark, database):
    sink = BatchLog(
        f"{database}.numbers", Layout("Numbers", (Field("id", "bigint", "Number"),))
    )
    sink.append(spark.range(1), 0)
    with pytest.raises(RuntimeError, match="batch 5 cannot follow batch 0"):
        sink.append(spark.range(1), 5)


def test_publishes_only_due_expiry_notices(spark, awkward_dir, database):
    queries.stream_expired_pairs(spark, awkward_dir, database=database)
    published_df = spark.table(f"{database}.live_lapse_notices")
    assert_same_table(
        published_df.toArrow(), run_duckdb(awkward_dir, duckdb_sql.STREAM_LAPSED_PAIRS)
    )
    assert (
        spark.table(f"{database}.live_lapse_notices_scheduled").count()
        > published_df.count()
    )


def test_pushdown_filter_limits_sorted_table_scan_for_small_batch(spark, database):
    layout = Layout("Numbers", (Field("k", "bigint", "Key"),), sort_by=["k"])
    sink = LiveTable(f"{database}.numbers", layout, ["k"])
    sink.apply(spark.range(0, 400_000, 1, 1).selectExpr("id % 200 AS k"), 0)
    filtered_df = sink.before(spark, 1).where(
        build_pushdown_filter(spark.range(3, 5).toDF("k"), "k")
    )
    with recorded(spark) as metrics:
        assert filtered_df.count() == 4_000
    assert sum(metrics.per_task("Input Metrics", "Records Read")) <= 40_000
