"""Queries on the ``meetings`` and ``weekly_calls`` tables in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.functions.weeks import ReportingPeriod, last_completed_week_end
from martwright.operators import calendar, running, series
from martwright.plans.activity import calls, loads, meetings, rolling
from martwright.plans.defaults import FIRST_WEEK, RUN_DATE
from martwright.sources.compaction import TARGET_BYTES, compact
from martwright.sources.inputs import read_input, read_inputs
from martwright.sources.schemas import PAIR_KEY
from martwright.sources.scratch import table_name
from martwright.sources.tables import Table


def _read_weekly_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    return meetings.aggregate_weekly_meetings(read_input(spark, data_dir, "meetings"))


def rolling_activity_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    weeks: int = series.ROLLING_WEEKS,
) -> DataFrame:
    """Publish a gap-filled weekly series per pair, with a four-week rolling meeting count."""
    source_df = read_input(spark, data_dir, "meetings")
    target = table_name(spark, database, "rolling_activity")
    return rolling.publish_rolling_activity(source_df, target, weeks=weeks)


def rolling_activity_weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    run_date: date = RUN_DATE,
    catch_up_weeks: int = 2,
) -> DataFrame:
    """Backfill recently missed runs, then append the latest week to the rolling mart."""
    source_df = read_input(spark, data_dir, "meetings")
    target = table_name(spark, database, "rolling_activity_by_run")
    for weeks_ago in range(catch_up_weeks, 0, -1):
        rolling.extend_rolling_activity(
            source_df, target, run_date - timedelta(weeks=weeks_ago)
        )
    return rolling.extend_rolling_activity(source_df, target, run_date)


def rolling_activity_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Restate the rolling mart with facts loaded since the run date and return the changed rows.

    If the mart does not exist yet, it is first built from the facts loaded before the run date.
    """
    source_df = read_input(spark, data_dir, "meetings")
    is_late = col("loaded_dt") >= run_date
    target = table_name(spark, database, "rolling_activity_by_week")
    table = rolling.get_restatement_table(source_df, target)
    if not table.is_loaded():
        baseline_df = meetings.aggregate_weekly_meetings(source_df.where(~is_late))
        table.overwrite(rolling.MEETING_ACTIVITY.rows(baseline_df))
    return rolling.restate_rolling_activity(source_df, table, is_late)


def mart_load_history(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Publish row counts for each load and the size of the rolling mart after that load."""
    target = table_name(spark, database, "load_history")
    return loads.publish_load_history(read_input(spark, data_dir, "meetings"), target)


def weekly_partition_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    run_date: date = RUN_DATE,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Compact small files in the week-partitioned meetings table and report file counts per week.

    If the table does not exist yet, it is first populated in three appends: older loads, last
    week's load and this week's load.
    """
    table = Table(
        spark, table_name(spark, database, "meetings_by_week"), loads.MEETINGS_BY_WEEK
    )
    cutoffs = [run_date - timedelta(weeks=1), run_date]
    if not table.is_loaded():
        loads.write_in_append_batches(
            read_input(spark, data_dir, "meetings"), table, cutoffs
        )
    sizes_before = compact(table, target_bytes)
    return loads.build_compaction_report(table.read(), sizes_before, cutoffs)


def bounded_carry_forward(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    carry_weeks: int = series.CARRY_WEEKS,
) -> DataFrame:
    """Carry each pair's rolling meeting count forward for up to four inactive weeks."""
    weekly_df = _read_weekly_meetings(spark, data_dir)
    return series.carry_forward(
        weekly_df, PAIR_KEY, "num_meetings", carry=carry_weeks, until=run_date
    )


def calendar_carry_forward(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Join each pair's meetings to the shared calendar, with week numbers, and carry them forward."""
    source_df = read_input(spark, data_dir, "meetings")
    weekly_df = meetings.aggregate_weekly_meetings(source_df)
    spine = calendar.build_date_spine(
        calendar.get_activity_bounds(weekly_df, PAIR_KEY),
        PAIR_KEY,
        tail=series.CARRY_WEEKS,
        calendar=calendar.weekly_calendar(source_df, "report_dt", run_date),
    )
    return running.carry_forward_dense(
        calendar.join_facts_to_spine(spine, weekly_df, PAIR_KEY),
        PAIR_KEY,
        "num_meetings",
    )


def full_calendar_activity(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a balanced panel with one row per pair and completed week since the mart began."""
    return series.build_balanced_panel(
        _read_weekly_meetings(spark, data_dir),
        PAIR_KEY,
        FIRST_WEEK,
        last_completed_week_end(run_date),
        rolling={"sum_num_meetings": "num_meetings"},
    )


def weekly_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the calendar of week-ending Sundays from the earliest meeting to the run date."""
    target = table_name(spark, database, "weekly_calendar")
    return meetings.publish_calendar(
        read_input(spark, data_dir, "meetings"), target, run_date
    )


def reporting_period(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return weekly meeting counts for the last four completed weeks."""
    period = ReportingPeriod.before(run_date)
    return meetings.get_period_facts(read_input(spark, data_dir, "meetings"), period)


def pair_activity_bounds(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Publish each pair's first and last active week and the number of missing weeks in between."""
    target = table_name(spark, database, "pair_activity_bounds")
    return meetings.publish_pair_bounds(read_input(spark, data_dir, "meetings"), target)


def rolling_activity_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's meetings and active weeks over trailing 4-, 13- and 52-week windows."""
    return meetings.compute_rolling_horizons(read_input(spark, data_dir, "meetings"))


def pair_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each pair's history into activity spells, split at gaps over the carry limit."""
    weekly_df = _read_weekly_meetings(spark, data_dir)
    return series.sessionize(weekly_df, PAIR_KEY, num_meetings=F.sum("num_meetings"))


def weekly_pair_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning, carried and newly expired pairs per week."""
    return meetings.count_lifecycle_states(read_input(spark, data_dir, "meetings"))


def days_since_last_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's latest call as of each report date and the days since that call."""
    return calls.compute_call_recency(read_input(spark, data_dir, "weekly_calls"))


def last_call_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing call timestamps with the pair's most recently reported value."""
    return calls.forward_fill_calls(read_input(spark, data_dir, "weekly_calls"))


def meetings_and_calls_snapshot(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each pair's four-week meeting count and call recency as of the last completed week."""
    source_dfs = read_inputs(spark, data_dir, "meetings", "weekly_calls")
    return calls.build_pair_snapshot(*source_dfs, ReportingPeriod.before(run_date))
