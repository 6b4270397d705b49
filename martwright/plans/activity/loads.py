"""Load history and file compaction reports for the weekly meeting loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
)

from martwright.functions.columns import alias_columns
from martwright.functions.weeks import add_weeks, week_ending, weeks_between
from martwright.operators.series import ROLLING_WEEKS, aggregate_weekly
from martwright.sources.layout import Field, Layout
from martwright.sources.schemas import MEETINGS, PAIR_KEY, PAIR_WEEK_KEY
from martwright.sources.tables import Table

LOAD_HISTORY = Layout(
    "What each load of meetings brought, and the size of the mart after it",
    (
        Field("loaded_dt", "date", "Day of the load"),
        Field("loaded_rows", "bigint", "Rows that it brought"),
        Field("rejected_rows", "bigint", "Those without a pair or a date"),
        Field("late_rows", "bigint", "Those for a week before its reporting period"),
        Field("mart_pairs", "bigint", "Pairs in the mart after the load"),
        Field("mart_rows", "bigint", "Rows in the mart after the load"),
        Field("gap_rows", "bigint", "Those for which no fact has been loaded yet"),
        Field("added_rows", "bigint", "Rows by which the load made the mart grow"),
    ),
    sort_by=("loaded_dt",),
)

MEETINGS_BY_WEEK = Layout(
    "The meetings as they were loaded, by week",
    (
        *MEETINGS,
        Field("week_dt", "date", "Sunday on or after the report date, if there is one"),
    ),
    partition_by="week_dt",
)


def load_history(meetings: DataFrame, period_weeks: int = ROLLING_WEEKS) -> DataFrame:
    """Return row counts for each load and the size of the gap-filled mart after that load.

    The mart is never materialized: its size is the running sum of the rows each load adds. The
    unpartitioned window for that sum processes only one row per load.
    """
    is_rejected = greatest(*map(isnull, PAIR_WEEK_KEY))
    is_late = add_weeks(week_ending("report_dt"), period_weeks) < col("loaded_dt")
    load_stats = meetings.groupBy("loaded_dt").agg(
        *alias_columns(
            loaded_rows=count("*"),
            rejected_rows=count_if(is_rejected),
            late_rows=count_if(~is_rejected & is_late),
        )
    )
    cumulative_window = Window.orderBy("loaded_dt")
    running_totals = alias_columns(
        mart_pairs=F.sum("new_pairs").over(cumulative_window),
        mart_rows=F.sum("added_rows").over(cumulative_window),
        gap_rows=F.sum(col("added_rows") - col("new_weeks")).over(cumulative_window),
    )
    joined_df = load_stats.join(
        _compute_growth_per_load(meetings), "loaded_dt", "left"
    ).fillna(0)
    return joined_df.select(*load_stats.columns, *running_totals, "added_rows")


def _compute_growth_per_load(meetings: DataFrame) -> DataFrame:
    """Count the new pairs, new pair-weeks and mart rows added by each load."""
    first_seen = aggregate_weekly(
        meetings, PAIR_KEY, "report_dt", loaded_dt=F.min("loaded_dt")
    )
    new_weeks_df = first_seen.groupBy(*PAIR_KEY, "loaded_dt").agg(
        *alias_columns(
            first=F.min("report_dt"), last=F.max("report_dt"), weeks=count("*")
        )
    )

    def count_span_weeks(frame_end: int) -> Column:
        load_window = Window.partitionBy(*PAIR_KEY).orderBy("loaded_dt")
        frame = load_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return weeks_between(F.max("last").over(frame), F.min("first").over(frame)) + 1

    spans = new_weeks_df.withColumns(
        {"before": count_span_weeks(-1), "after": count_span_weeks(Window.currentRow)}
    )
    return spans.groupBy("loaded_dt").agg(
        *alias_columns(
            new_pairs=count_if(isnull("before")),
            new_weeks=F.sum("weeks"),
            added_rows=F.sum(col("after") - coalesce("before", lit(0))),
        )
    )


def publish_load_history(meetings: DataFrame, target: str) -> DataFrame:
    """Publish the full load history and return the stored rows."""
    return Table(meetings.sparkSession, target, LOAD_HISTORY).publish(
        load_history(meetings)
    )


def _append_batch_index(cutoffs: Sequence[date]) -> Column:
    """Return a row's batch index: the number of cutoffs on or before its load date."""
    return sum(((col("loaded_dt") >= cutoff).cast("int") for cutoff in cutoffs), lit(0))


def write_in_append_batches(
    meetings: DataFrame, table: Table, cutoffs: Sequence[date]
) -> None:
    """Recreate the table and append the rows in batches, split by load date at each cutoff."""
    df = meetings.withColumn("week_dt", week_ending("report_dt"))
    table.recreate()
    for batch_index in range(len(cutoffs) + 1):
        table.insert(df.where(_append_batch_index(cutoffs) == batch_index))
    table.mark_loaded()


def build_compaction_report(
    stored_df: DataFrame, sizes_before: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Join each week's current totals and file count to its pre-compaction ``partition_sizes``."""
    batch_index = _append_batch_index(cutoffs).alias("append")
    file_groups = stored_df.groupBy("week_dt", "_metadata.file_path", batch_index)
    file_stats = file_groups.agg(
        *alias_columns(rows=count("*"), meetings=F.sum("num_meetings"))
    )
    after_df = file_stats.groupBy("week_dt").agg(
        *alias_columns(
            appends=count_distinct("append").cast("int"),
            row_count=F.sum("rows"),
            num_meetings=F.sum("meetings"),
            files_after=count_distinct("file_path"),
        )
    )
    before_df = sizes_before.select("week_dt", "file_count", "size_bytes")
    before_df = before_df.toDF("week", "files_before", "bytes_before")
    return after_df.join(before_df, col("week_dt").eqNullSafe(col("week"))).select(
        *after_df.columns[:-1], "files_before", "bytes_before", "files_after"
    )
