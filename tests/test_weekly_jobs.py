"""Tests for full loads, incremental loads and restatements of the weekly marts."""

from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from martwright.plans.activity import queries, rolling
from martwright.plans.activity.meetings import aggregate_weekly_meetings
from martwright.plans.contacts import marts
from martwright.sources.inputs import read_input
from martwright.sources.tables import Table
from tests.events import recorded
from tests.support import (
    Stopped,
    describe_table,
    get_data_files,
    create_input_df,
    collect_sorted_rows,
    inject_failure_after,
    sunday_of_week,
)


def monday_after(week: int) -> date:
    return sunday_of_week(week) + timedelta(days=1)


def compute_full_rebuild(meetings_df):
    return collect_sorted_rows(
        rolling.MEETING_ACTIVITY.rows(aggregate_weekly_meetings(meetings_df))
    )


def test_rolling_mart_supports_custom_keys_measure_and_window(spark, database):
    rows = [
        ("a", sunday_of_week(0), 1.5),
        ("a", sunday_of_week(3), 2.0),
        (None, sunday_of_week(0), 9.0),
    ]
    hours_df = spark.createDataFrame(rows, "team string, report_dt date, hours double")
    for _ in range(2):
        mart_df = rolling.publish_rolling_activity(
            hours_df, f"{database}.hours", ["team"], "hours", 2
        )
    totals = [
        total for _, total in collect_sorted_rows(mart_df, "calend_dt", "sum_hours")
    ]
    assert totals == [1.5, 1.5, None, 2.0]
    assert describe_table(spark, f"{database}.hours", "sum_hours")["num_nulls"] == "1"


def test_rolling_mart_files_are_sorted_by_key(spark, sample_dir, as_if_large):
    files = sorted(get_data_files(queries.rolling_activity_mart(spark, sample_dir)))
    key_columns = ["user_id", "object_id", "calend_dt"]
    tables = [pq.read_table(path, columns=key_columns) for path in files]
    keys = [tuple(row.values()) for table in tables for row in table.to_pylist()]
    assert len(files) > 1
    assert keys == sorted(keys)


def test_gap_is_backfilled_by_run_in_which_pair_reappears(spark, database):
    rows = [
        (1, 2, sunday_of_week(week), count, sunday_of_week(0))
        for week, count in ((0, 5), (1, 1), (4, 2))
    ]
    meetings_df = create_input_df(spark, "meetings", rows)
    target = f"{database}.mart"
    for week in (1, 2, 4):
        mart_df = rolling.extend_rolling_activity(
            meetings_df, target, monday_after(week)
        )
    assert [row[2:] for row in collect_sorted_rows(mart_df)] == [
        (sunday_of_week(0), 5, 5, monday_after(1)),
        (sunday_of_week(1), 1, 6, monday_after(1)),
        (sunday_of_week(2), None, 6, monday_after(4)),
        (sunday_of_week(3), None, 6, monday_after(4)),
        (sunday_of_week(4), 2, 3, monday_after(4)),
    ]


def test_incremental_runs_are_append_only_and_match_full_rebuild(
    spark, awkward_dir, database, monkeypatch
):
    meetings_df = read_input(spark, awkward_dir, "meetings")
    target = f"{database}.mart"
    first_run_files = get_data_files(
        rolling.extend_rolling_activity(meetings_df, target, date(2025, 9, 22))
    )
    inject_failure_after(monkeypatch, Table, "drop_partitions")
    with pytest.raises(Stopped):
        rolling.extend_rolling_activity(meetings_df, target, date(2025, 12, 1))
    second_run_files = get_data_files(
        rolling.extend_rolling_activity(meetings_df, target, date(2025, 12, 1))
    )
    rerun_df = rolling.extend_rolling_activity(meetings_df, target, date(2025, 12, 1))
    assert first_run_files < second_run_files == get_data_files(rerun_df)
    assert collect_sorted_rows(rerun_df.drop("run_dt")) == compute_full_rebuild(
        meetings_df
    )


def test_restatement_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, database
):
    assert (
        queries.rolling_activity_restatement(
            spark, awkward_dir, database=database
        ).count()
        > 0
    )
    assert (
        queries.rolling_activity_restatement(
            spark, awkward_dir, database=database
        ).count()
        == 0
    )
    mart_df = spark.table(f"{database}.rolling_activity_by_week")
    columns = ("user_id", "object_id", "calend_dt", "num_meetings", "sum_num_meetings")
    assert collect_sorted_rows(mart_df, *columns) == compute_full_rebuild(
        read_input(spark, awkward_dir, "meetings")
    )


def test_interrupted_or_repeated_merge_does_not_double_count(
    spark, database, monkeypatch
):
    def make_interaction_row(interaction_id: int, day: int, load_month: int) -> tuple:
        return (
            interaction_id,
            1,
            2,
            "call",
            datetime(2025, 1, day),
            60,
            datetime(2025, load_month, 1),
        )

    initial_rows = [make_interaction_row(1, 2, 2), make_interaction_row(2, 8, 2)]
    late_rows = [
        make_interaction_row(3, 1, 3),
        make_interaction_row(3, 1, 3),
        make_interaction_row(4, 15, 3),
        initial_rows[0],
    ]
    table = Table(spark, f"{database}.totals", marts.WEEKLY_TOTALS)
    marts.build_weekly_totals(
        create_input_df(spark, "interactions", initial_rows), table
    )
    interactions_df = create_input_df(spark, "interactions", initial_rows + late_rows)

    inject_failure_after(monkeypatch, Table, "overwrite_partitions")
    with pytest.raises(Stopped):
        marts.merge_new_interactions(interactions_df, table)
    for _ in range(2):
        assert [
            row[2:]
            for row in collect_sorted_rows(
                marts.merge_new_interactions(interactions_df, table)
            )
        ] == [
            (sunday_of_week(0), 2, datetime(2025, 1, 2), 1, "updated"),
            (sunday_of_week(1), 1, datetime(2025, 1, 8), 0, "unchanged"),
            (sunday_of_week(2), 1, datetime(2025, 1, 15), 1, "inserted"),
        ]


def test_contact_refresh_applies_late_interactions_after_failure(
    spark, database, monkeypatch
):
    def make_call(
        interaction_id: int, user_id: int, event_week: int, load_week: int
    ) -> tuple:
        event_ts, load_ts = (
            datetime.fromisoformat(str(sunday_of_week(week)))
            for week in (event_week, load_week)
        )
        return interaction_id, user_id, 9, "call", event_ts, 60, load_ts

    # Pair 1 expired long ago, pair 2 gets a late call that predates its first, pair 3 is active.
    calls = [
        make_call(1, 1, 0, 0),
        make_call(2, 2, 12, 12),
        make_call(3, 2, 10, 21),
        make_call(4, 3, 20, 20),
    ]
    interactions_df = create_input_df(spark, "interactions", calls)
    target = f"{database}.contacts"
    initial_files = get_data_files(
        marts.refresh_contact_mart(interactions_df, target, monday_after(20))
    )
    inject_failure_after(monkeypatch, Table, "overwrite")
    with pytest.raises(Stopped):
        marts.refresh_contact_mart(interactions_df, target, monday_after(21))
    Table(spark, target, marts.CONTACT_MART).drop_partitions([sunday_of_week(12)])

    mart_df = marts.refresh_contact_mart(interactions_df, target, monday_after(21))
    assert collect_sorted_rows(mart_df.drop("run_dt")) == collect_sorted_rows(
        marts.contact_features(interactions_df, monday_after(21))
    )
    changed_keys = collect_sorted_rows(
        mart_df.where(mart_df.run_dt == monday_after(21)), "user_id", "report_dt"
    )
    assert changed_keys == [
        *((2, sunday_of_week(week)) for week in range(10, 17)),
        (3, sunday_of_week(21)),
    ]
    refreshed_files = get_data_files(mart_df)
    assert len(refreshed_files & initial_files) == 6
    assert (
        get_data_files(
            marts.refresh_contact_mart(interactions_df, target, monday_after(21))
        )
        == refreshed_files
    )
    assert describe_table(spark, target, "calls_4w")["max"] == "2"


def make_call_row(
    interaction_id: int, user_id: int | None, event_week: int, load_week: int
) -> tuple:
    event_ts, load_ts = (
        datetime.fromisoformat(str(sunday_of_week(week)))
        for week in (event_week, load_week)
    )
    return interaction_id, user_id, 9, "call", event_ts, 60, load_ts


def test_contact_refresh_scans_recent_interactions_once_and_ignores_duplicate_and_invalid_rows(
    spark, database
):
    high_volume_rows = [
        make_call_row(interaction_id, 1, 8, 8) for interaction_id in range(10, 510)
    ]
    reactivated_rows = [make_call_row(1, 2, 0, 0), make_call_row(2, 2, 9, 9)]
    null_timestamp_row = (4, 3, 9, None, None, None, datetime(2025, 3, 4))
    bad_rows = [
        reactivated_rows[1],
        make_call_row(10, 1, 8, 9),
        make_call_row(3, None, 9, 9),
        null_timestamp_row,
    ]
    interactions_df = create_input_df(
        spark, "interactions", high_volume_rows + reactivated_rows + bad_rows
    )
    target = f"{database}.contacts"
    marts.refresh_contact_mart(interactions_df, target, monday_after(8))
    with recorded(spark) as metrics:
        mart_df = marts.refresh_contact_mart(interactions_df, target, monday_after(9))
    assert collect_sorted_rows(mart_df.drop("run_dt")) == collect_sorted_rows(
        marts.contact_features(interactions_df, monday_after(9))
    )
    changed_keys = collect_sorted_rows(
        mart_df.where(mart_df.run_dt == monday_after(9)), "user_id", "report_dt"
    )
    assert changed_keys == [
        (1, sunday_of_week(9)),
        *((2, sunday_of_week(week)) for week in range(5, 10)),
    ]
    assert sum(metrics.per_task("Input Metrics", "Records Read")) < 2 * len(
        high_volume_rows
    )


def test_insert_only_partition_keeps_existing_files_after_failure(
    spark, database, monkeypatch
):
    # Pair 2 reappears in week 9, so its gap is backfilled into partitions that already hold pair 1.
    calls = [
        make_call_row(1, 1, 5, 5),
        make_call_row(2, 2, 0, 0),
        make_call_row(3, 2, 9, 9),
    ]
    interactions_df = create_input_df(spark, "interactions", calls)
    target = f"{database}.contacts"
    initial_files = get_data_files(
        marts.refresh_contact_mart(interactions_df, target, monday_after(8))
    )
    inject_failure_after(monkeypatch, Table, "insert")
    with pytest.raises(Stopped):
        marts.refresh_contact_mart(interactions_df, target, monday_after(9))

    # Simulate a write killed mid-commit, which leaves some of its files under _temporary.
    new_file = Path(
        urlparse(min(get_data_files(spark.table(target)) - initial_files)).path
    )
    temp_dir = (
        new_file.parents[1] / "_temporary/0/task_1_0001_m_000000" / new_file.parent.name
    )
    temp_dir.mkdir(parents=True)
    new_file.rename(temp_dir / new_file.name)
    spark.catalog.refreshTable(target)

    mart_df = marts.refresh_contact_mart(interactions_df, target, monday_after(9))
    assert collect_sorted_rows(mart_df.drop("run_dt")) == collect_sorted_rows(
        marts.contact_features(interactions_df, monday_after(9))
    )
    assert mart_df.where(mart_df.run_dt == monday_after(9)).count() == 1 + 5
    assert initial_files < get_data_files(mart_df)
