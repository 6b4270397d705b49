"""Tests for gap filling, rolling sums and forward fill."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, date_add, lit

from martwright.operators import calendar, running, series
from martwright.operators.asof import as_of_join
from martwright.plans.activity import calls
from tests.support import (
    create_input_df,
    get_physical_plan,
    collect_sorted_rows,
    sunday_of_week,
)

KEY = ["k"]


def create_sparse_series(spark, values: dict[tuple[int, int], int | None]):
    rows = [(key, sunday_of_week(week), value) for (key, week), value in values.items()]
    return spark.createDataFrame(rows, "k int, report_dt date, n bigint")


@pytest.fixture(scope="module")
def values():
    rng = random.Random(1)
    key_weeks = [(rng.randrange(25), rng.randrange(-8, 30)) for _ in range(120)]
    return {key_week: rng.choice([None, -4, 0, 1, 7]) for key_week in key_weeks}


def trailing_sum(values, key, end_week, window_weeks):
    window_values = [
        values.get((key, week))
        for week in range(end_week - window_weeks + 1, end_week + 1)
    ]
    non_null_values = [value for value in window_values if value is not None]
    return sum(non_null_values) if non_null_values else None


def test_rolling_sum_over_series_with_gaps(spark):
    facts_df = create_sparse_series(
        spark, {(1, 35): 3, (1, 36): 1, (1, 38): 2, (1, 41): 4, (1, 43): 3}
    )
    filled_df = series.fill_missing_weeks(facts_df, KEY, rolling={"total": "n"})
    dates, counts, totals = zip(
        *collect_sorted_rows(filled_df, "calend_dt", "n", "total"), strict=True
    )
    assert (dates[0], dates[-1]) == (date(2025, 9, 7), date(2025, 11, 2))
    assert counts == (3, 1, None, 2, None, None, 4, None, 3)
    assert totals == (3, 4, 4, 6, 3, 2, 6, 4, 7)


def test_four_empty_weeks_sum_to_null_not_zero(spark):
    filled_df = series.fill_missing_weeks(
        create_sparse_series(spark, {(1, 0): 2, (1, 6): 0}), KEY, rolling={"total": "n"}
    )
    totals = [
        total for _, total in collect_sorted_rows(filled_df, "calend_dt", "total")
    ]
    assert totals == [2, 2, 2, 2, None, None, 0]


@pytest.mark.parametrize(("weeks", "tail"), [(1, 0), (4, 0), (4, 4), (9, 2)])
def test_fill_missing_weeks_matches_python_reference(spark, values, weeks, tail):
    expected = []
    for key in sorted({key for key, _ in values}):
        observed_weeks = [week for row_key, week in values if row_key == key]
        for week in range(min(observed_weeks), min(max(observed_weeks) + tail, 26) + 1):
            total = trailing_sum(values, key, week, weeks)
            expected.append((key, sunday_of_week(week), values.get((key, week)), total))
    filled_df = series.fill_missing_weeks(
        create_sparse_series(spark, values),
        KEY,
        rolling={"total": "n"},
        weeks=weeks,
        tail=tail,
        until=sunday_of_week(26),
    )
    assert collect_sorted_rows(filled_df, "k", "calend_dt", "n", "total") == expected


@pytest.mark.parametrize(
    ("until", "count"),
    [(date(2025, 3, 1), 5), (date(2025, 1, 20), 3), (date(2025, 1, 1), 0)],
)
def test_trailing_weeks_stop_at_run_date(spark, until, count):
    assert (
        series.fill_missing_weeks(
            create_sparse_series(spark, {(1, 0): 1}), KEY, tail=4, until=until
        ).count()
        == count
    )


def test_balanced_panel_ignores_values_outside_date_range(spark, values):
    values_in_range = {
        (key, week): value for (key, week), value in values.items() if 0 <= week <= 9
    }
    expected = [
        (
            key,
            sunday_of_week(week),
            values_in_range.get((key, week)),
            trailing_sum(values_in_range, key, week, 4),
        )
        for key in sorted({key for key, _ in values})
        for week in range(10)
    ]
    panel_df = series.build_balanced_panel(
        create_sparse_series(spark, values),
        KEY,
        sunday_of_week(0),
        sunday_of_week(9),
        {"total": "n"},
    )
    assert collect_sorted_rows(panel_df) == expected


def test_carry_forward_is_limited_to_four_empty_weeks(spark):
    counts = [None, 2, 3, None, None, None, None, None, 1]
    rows = [
        (1, sunday_of_week(week), count and sunday_of_week(week), count)
        for week, count in enumerate(counts)
    ]
    dense_df = spark.createDataFrame(
        rows, "k int, calend_dt date, report_dt date, n bigint"
    )
    filled_df = running.carry_forward_dense(dense_df, KEY, "n").drop(
        "k", "report_dt", "n"
    )
    assert [row[1:] for row in collect_sorted_rows(filled_df)] == [
        (None, 0, 1, None, None, sunday_of_week(0)),
        (2, 1, 1, 2, sunday_of_week(1), sunday_of_week(1)),
        (5, 2, 1, 5, sunday_of_week(2), sunday_of_week(2)),
        (5, 2, 2, 5, sunday_of_week(2), sunday_of_week(3)),
        (5, 2, 3, 5, sunday_of_week(2), sunday_of_week(4)),
        (3, 2, 4, 5, sunday_of_week(2), sunday_of_week(5)),
        (None, 2, 5, 5, sunday_of_week(2), sunday_of_week(6)),
        (None, 2, 6, None, None, None),
        (1, 3, 1, 1, sunday_of_week(8), sunday_of_week(8)),
    ]


def test_carried_value_can_come_from_later_week(spark):
    filled_df = series.carry_forward(
        create_sparse_series(spark, {(1, 0): -2, (1, 1): 5}), KEY, "n"
    )
    assert (
        collect_sorted_rows(filled_df.where("island = 2"), "carried_value")
        == [(5,)] * 5
    )


def test_sparse_carry_forward_matches_dense_on_date_spine(spark, values):
    facts_df = create_sparse_series(spark, values)
    until = date(2025, 7, 2)
    spine_df = calendar.build_date_spine(
        calendar.get_activity_bounds(facts_df, KEY), KEY, tail=4, until=until
    )
    expected_df = running.carry_forward_dense(
        calendar.join_facts_to_spine(spine_df, facts_df, KEY), KEY, "n"
    )
    assert collect_sorted_rows(
        series.carry_forward(facts_df, KEY, "n", until=until)
    ) == collect_sorted_rows(expected_df)


def test_custom_calendar_restricts_date_spine(spark):
    bounds_df = spark.createDataFrame(
        [(1, sunday_of_week(0), sunday_of_week(3))], "k int, min_dt date, max_dt date"
    )
    weeks = [(sunday_of_week(week), week) for week in (-1, 0, 3, 4)]
    calendar_df = spark.createDataFrame(weeks, "calend_dt date, week_num int")
    spine_df = calendar.build_date_spine(bounds_df, KEY, calendar=calendar_df)
    assert collect_sorted_rows(spine_df) == [
        (1, sunday_of_week(0), 0),
        (1, sunday_of_week(3), 3),
    ]


def test_missing_weeks_are_generated_after_single_shuffle_and_sort(spark, values):
    plan = get_physical_plan(
        series.carry_forward(create_sparse_series(spark, values), KEY, "n")
    )
    assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Window ")) == (
        1,
        1,
        1,
    )
    assert plan.index("Generate") < plan.index("Window ")


def test_rejects_zero_week_window(spark):
    with pytest.raises(ValueError, match="at least one week"):
        series.fill_missing_weeks(
            create_sparse_series(spark, {}), KEY, rolling={"total": "n"}, weeks=0
        )


def test_latest_call_can_differ_from_last_reported_call(spark):
    newer = datetime(2025, 1, 10, 23, 30)
    older = datetime(2025, 1, 2, 8)
    rows = [
        (1, 2, sunday_of_week(week), call_ts)
        for week, call_ts in enumerate([None, newer, None, older])
    ]
    weekly_calls_df = create_input_df(spark, "weekly_calls", rows)
    recency = [
        row[-2:]
        for row in collect_sorted_rows(calls.compute_call_recency(weekly_calls_df))
    ]
    assert recency == [(None, None), (newer, 2), (newer, 9), (newer, 16)]
    assert [
        row[-2]
        for row in collect_sorted_rows(calls.forward_fill_calls(weekly_calls_df))
    ] == [None, newer, newer, older]


@pytest.mark.parametrize("max_age", [1, 10, 35])
def test_as_of_join_matches_python_reference(spark, values, max_age):
    events_df = spark.range(6000).select(
        "id",
        (col("id") % 30).cast("int").alias("k"),
        date_add(lit(sunday_of_week(-3)), (col("id") / 30).cast("int")).alias("day"),
    )
    expected = []
    for event_id, key, event_date in collect_sorted_rows(events_df):
        eligible_snapshots = [
            (sunday_of_week(week), value)
            for (snapshot_key, week), value in values.items()
            if snapshot_key == key
            and 1 <= (event_date - sunday_of_week(week)).days <= max_age
        ]
        expected.append(
            (event_id, key, event_date, *max(eligible_snapshots, default=(None, None)))
        )
    joined_df = as_of_join(
        events_df,
        create_sparse_series(spark, values),
        KEY,
        event_time="day",
        snapshot_date="report_dt",
        max_age_days=max_age,
        spread_by=["id"],
    )
    assert collect_sorted_rows(joined_df) == expected
