"""Recovery tests that inject a failure before each write of a load in turn, then restart it."""

from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from martwright.cli import jobs
from martwright.sources.schemas import FEATURE_GROUPS
from tests.support import Stopped, collect_sorted_rows, write_inputs

LAST_SUNDAY = date(2025, 11, 2)


@pytest.fixture(scope="module")
def few_rows(spark, tmp_path_factory):
    """Write small synthetic input tables so that every run of the three jobs changes data."""
    weeks = [LAST_SUNDAY - timedelta(weeks=weeks_ago) for weeks_ago in (6, 1, 0)]
    week_timestamps = [datetime.fromisoformat(str(week)) for week in weeks]
    features = [
        {"user_id": 1, "object_id": 2, "report_dt": timestamp}
        for timestamp in week_timestamps
    ]
    review_dates = ["2025-05-10", *["2025-09-01"] * 10, "2025-10-15"]
    tables = {
        "meetings": [(1, 2, week, 3, week) for week in weeks],
        "course_catalog": [{"object_id": 1}],
        "course_reviews": [
            {
                "response_id": review_id,
                "object_id": 1,
                "response_date": day,
                "comment": "x" * 50,
            }
            for review_id, day in enumerate(review_dates)
        ],
        **dict.fromkeys(FEATURE_GROUPS, features),
    }
    return write_inputs(spark, tmp_path_factory.mktemp("few"), tables)


def inject_failure_before_write(patch: pytest.MonkeyPatch, fail_at: int) -> None:
    """Raise ``Stopped`` instead of running write statement number ``fail_at`` (1-based)."""
    original_sql = SparkSession.sql
    original_insert = DataFrameWriter.insertInto
    write_counter = count(1)

    def failing_sql(spark, statement, *args, **kwargs):
        if not statement.startswith("SHOW") and next(write_counter) == fail_at:
            raise Stopped
        return original_sql(spark, statement, *args, **kwargs)

    def failing_insert(writer, *args, **kwargs):
        if next(write_counter) == fail_at:
            raise Stopped
        original_insert(writer, *args, **kwargs)

    patch.setattr(SparkSession, "sql", failing_sql)
    patch.setattr(DataFrameWriter, "insertInto", failing_insert)


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("rolling_activity_weekly_refresh", {"catch_up_weeks": 1}),
        ("course_review_monthly_refresh", {}),
        ("wide_mart_period_reload", {}),
    ],
)
def test_restart_after_failure_matches_uninterrupted_run(
    spark, few_rows, database, name, options
):
    def run_job(attempt: int):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}_{attempt}")
        return jobs()[name](
            spark, few_rows, database=f"{database}_{attempt}", **options
        )

    expected = collect_sorted_rows(run_job(0))
    for fail_at in count(2):
        with pytest.MonkeyPatch.context() as patch:
            inject_failure_before_write(patch, fail_at)
            try:
                run_job(fail_at)
            except Stopped:
                pass
            else:
                break
        assert (
            collect_sorted_rows(run_job(fail_at)) == expected
        ), f"stopped before statement {fail_at}"
    assert fail_at > 5
