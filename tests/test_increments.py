"""Tests that a small incremental load shuffles about as much data when the history grows tenfold."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, expr

from martwright.cli import jobs
from martwright.plans.activity.rolling import extend_rolling_activity
from martwright.session import scoped_settings
from martwright.sources.inputs import input_path, read_input
from martwright.sources.schemas import FEATURE_GROUPS, INPUT_SCHEMAS
from tests.events import recorded
from tests.support import sunday_of_week

SHORT_HISTORY_ROWS = 4_000

# SQL expressions that generate each table's synthetic rows from a sequential id.
PAIR_WEEK_EXPRS = {
    "user_id": "id div 8",
    "object_id": "1",
    "report_dt": f"DATE '{sunday_of_week(0)}' + int(id % 8) * 7",
}
COLUMN_EXPRS_BY_TABLE = {
    "meetings": PAIR_WEEK_EXPRS | {"num_meetings": "id % 5"},
    **dict.fromkeys(FEATURE_GROUPS, PAIR_WEEK_EXPRS),
    "course_catalog": {"object_id": "id"},
    "course_reviews": {
        "response_id": "id",
        "object_id": "id div 20",
        "comment": "repeat('x', 50)",
    },
    "search_hits": {
        "resume_id": "id",
        "owner_id": "1",
        "area_id": "1",
        "vacancy_code": "1004",
    },
    "resume_downloads": {
        "payload": "to_json(struct(string(id) AS id, 'Cook' AS title))"
    },
}


def append_input_rows(
    spark, data_dir, table_name: str, first_id: int, num_rows: int
) -> None:
    columns = (
        expr(COLUMN_EXPRS_BY_TABLE[table_name].get(field.name, "NULL"))
        .cast(field.type)
        .alias(field.name)
        for field in INPUT_SCHEMAS[table_name]
    )
    df = spark.range(first_id, first_id + num_rows, numPartitions=1).select(*columns)
    df.write.parquet(input_path(str(data_dir), table_name), mode="append")


@pytest.fixture(autouse=True)
def only_changes_are_broadcast(spark):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        yield


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_rolling_activity", ["meetings"]),
        ("stream_review_selection", ["course_reviews"]),
        ("stream_resume_filter", ["search_hits", "resume_downloads"]),
        ("stream_wide_features", FEATURE_GROUPS),
    ],
)
def test_micro_batch_shuffle_does_not_grow_with_history(
    spark, database, tmp_path, name, tables
):
    def measure_shuffle_bytes(history_rows: int) -> int:
        data_dir = tmp_path / str(history_rows)
        run_database = f"{database}_{history_rows}"
        spark.sql(f"CREATE DATABASE {run_database}")
        append_input_rows(spark, data_dir, "course_catalog", 0, 2_100)
        for first_id, num_rows in ((0, history_rows), (history_rows, 20)):
            for table in tables:
                append_input_rows(
                    spark,
                    data_dir,
                    table,
                    first_id,
                    num_rows // (1 + (table == "resume_downloads")),
                )
            with recorded(spark) as metrics:
                jobs()[name](
                    spark,
                    str(data_dir),
                    database=run_database,
                    checkpoint=str(data_dir / "progress"),
                )
        return metrics.shuffled_bytes

    assert (
        0
        < measure_shuffle_bytes(10 * SHORT_HISTORY_ROWS)
        < 1.5 * measure_shuffle_bytes(SHORT_HISTORY_ROWS)
    )


def test_weekly_run_shuffle_does_not_grow_with_history(spark, database, tmp_path):
    def measure_shuffle_bytes(history_rows: int) -> int:
        data_dir = tmp_path / str(history_rows)
        target = f"{database}.mart_{history_rows}"
        append_input_rows(spark, data_dir, "meetings", 0, history_rows)
        facts_df = read_input(spark, str(data_dir), "meetings")
        facts_df = facts_df.where(
            (col("report_dt") < sunday_of_week(7)) | (col("user_id") < 20)
        )
        for week in (6, 7):
            with recorded(spark) as metrics:
                extend_rolling_activity(
                    facts_df, target, sunday_of_week(week) + timedelta(days=1)
                )
        return metrics.shuffled_bytes

    assert measure_shuffle_bytes(10 * SHORT_HISTORY_ROWS) < 1.5 * measure_shuffle_bytes(
        SHORT_HISTORY_ROWS
    )
