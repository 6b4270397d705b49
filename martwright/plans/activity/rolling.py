"""The rolling activity mart: a gap-filled weekly series per key, with a rolling sum.

Supports full rebuilds, incremental weekly appends and restatement for late-arriving facts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lead

from martwright.functions.columns import is_true
from martwright.functions.weeks import add_weeks, last_completed_week_end
from martwright.operators.changes import get_changed_rows
from martwright.operators.series import (
    ROLLING_WEEKS,
    fill_missing_weeks,
    history_window,
    aggregate_weekly,
    trailing_weeks_window,
)
from martwright.sources.layout import Layout, infer_fields
from martwright.sources.schemas import PAIR_KEY
from martwright.sources.scratch import materialize
from martwright.sources.tables import Table


@dataclass(frozen=True)
class RollingActivityConfig:
    """Keys, measure and window length for a mart built from facts dated by ``report_dt``."""

    keys: Sequence[str] = PAIR_KEY
    measure: str = "num_meetings"
    weeks: int = ROLLING_WEEKS

    @property
    def total(self) -> str:
        """The name of the rolling sum column."""
        return f"sum_{self.measure}"

    @property
    def row_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a mart row."""
        return (*self.keys, "calend_dt")

    def weekly(self, facts: DataFrame, **extra_aggs: Column) -> DataFrame:
        """Sum the measure per key and observed week, along with any extra aggregations."""
        aggregations = {self.measure: F.sum(self.measure), **extra_aggs}
        return aggregate_weekly(facts, self.keys, "report_dt", **aggregations)

    def rows(self, weekly_df: DataFrame, **ffill_cols: Column) -> DataFrame:
        """Build mart rows from a weekly series, forward-filling any extra columns across gaps."""
        rolling = {self.total: self.measure}
        filled_df = fill_missing_weeks(
            weekly_df, self.keys, rolling=rolling, weeks=self.weeks, held=ffill_cols
        )
        return filled_df.select(*self.row_key, self.measure, self.total, *ffill_cols)

    def affected_rows(self, weekly_df: DataFrame, changed_col: str) -> DataFrame:
        """Return the mart rows that may be affected by the weeks flagged in ``changed_col``.

        A changed week affects the rolling sums of later weeks and may add gap rows before it.
        """
        changed_in_window = bool_or(changed_col).over(
            trailing_weeks_window(self.keys, self.weeks)
        )
        next_changed = lead(changed_col, 1, False).over(history_window(self.keys))
        return (
            self.rows(weekly_df, _stale=changed_in_window | next_changed)
            .where("_stale")
            .drop("_stale")
        )

    def layout(self, facts: DataFrame, partition_by: str | None = None) -> Layout:
        """Return the mart's table layout, inferring key and measure types from the facts."""
        column_comments = {
            "calend_dt": "Sunday that ends the week",
            self.measure: "The week's total; null in a week without facts",
            self.total: f"Total of the {self.weeks} weeks that end with this one",
        }
        fields = infer_fields(self.rows(self.weekly(facts)), column_comments)
        table_comment = (
            f"Weekly {self.measure} without gaps, and its {self.weeks}-week rolling sum"
        )
        return Layout(table_comment, fields, partition_by, sort_by=self.row_key)


MEETING_ACTIVITY = RollingActivityConfig()


def publish_rolling_activity(
    source_df: DataFrame,
    target: str,
    keys: Sequence[str] = PAIR_KEY,
    measure: str = "num_meetings",
    weeks: int = ROLLING_WEEKS,
) -> DataFrame:
    """Rebuild the mart from all facts, sorted by key and week, and return the stored rows."""
    config = RollingActivityConfig(keys, measure, weeks)
    # The windows need each key in one partition. Range partitioning does that as well as hashing and
    # also orders the files by key, so the much larger gap-filled series is sorted without a shuffle.
    weekly_df = config.weekly(source_df).repartitionByRange(*keys)
    return Table(source_df.sparkSession, target, config.layout(source_df)).publish(
        config.rows(weekly_df)
    )


def extend_rolling_activity(
    source_df: DataFrame,
    target: str,
    run_date: date,
    config: RollingActivityConfig = MEETING_ACTIVITY,
) -> DataFrame:
    """Append the weeks that ended before ``run_date`` and return all stored rows.

    Each key resumes from its own last stored week, so a key that becomes active again also gets
    rows for the gap. Only keys with new facts are aggregated: facts dated after the last run's
    final week or, if the source has ``loaded_dt``, loaded since that run. Reruns are idempotent.
    """
    table = Table(source_df.sparkSession, target, config.layout(source_df).by_run())
    keys = list(config.keys)
    report_date = col("report_dt").cast("date")
    completed_df = source_df.where(report_date <= last_completed_week_end(run_date))

    def build_increment(last_run: date | None) -> DataFrame:
        if last_run is None:
            return config.rows(config.weekly(completed_df))
        is_new = report_date > last_completed_week_end(last_run)
        if "loaded_dt" in source_df.columns:
            is_new |= col("loaded_dt") >= last_run
        affected_keys = materialize(
            completed_df.where(is_new).select(keys).distinct(), "new-keys"
        )
        stored_df, facts = (
            df.join(affected_keys, keys, "left_semi")
            for df in (table.read(), completed_df)
        )
        watermarks = stored_df.groupBy(keys).agg(
            F.max("calend_dt").alias("stored_until")
        )
        is_before_lookback = col("report_dt") <= add_weeks(
            "stored_until", -config.weeks
        )
        weekly_df = (
            config.weekly(facts)
            .join(watermarks, keys, "left")
            .where(~is_true(is_before_lookback))
        )
        mart_df = config.rows(weekly_df, _end=col("stored_until"))
        return mart_df.where(~is_true(mart_df.calend_dt <= mart_df["_end"]))

    table.append(run_date, build_increment)
    table.analyze()
    return table.read()


def get_restatement_table(
    source_df: DataFrame, target: str, config: RollingActivityConfig = MEETING_ACTIVITY
) -> Table:
    """Return the mart table partitioned by week, so restatements rewrite only affected partitions."""
    return Table(
        source_df.sparkSession,
        target,
        config.layout(source_df, partition_by="calend_dt"),
    )


def restate_rolling_activity(
    source_df: DataFrame,
    table: Table,
    is_late: Column,
    config: RollingActivityConfig = MEETING_ACTIVITY,
) -> DataFrame:
    """Upsert corrections for the facts matching ``is_late`` and return the changed rows.

    ``source_df`` must contain all facts. Only keys with a late-arriving fact are recomputed. The
    result is diffed against the stored rows, so reapplying the same facts is a no-op.
    """
    table.resume_merge()
    keys = list(config.keys)
    affected_keys = materialize(
        source_df.where(is_late).select(*keys).distinct(), "late-keys"
    )
    weekly_df = config.weekly(source_df, _late=bool_or(is_true(is_late))).join(
        affected_keys, keys, "left_semi"
    )
    stored_df = table.read().join(affected_keys, keys, "left_semi")
    changes_df = get_changed_rows(
        config.affected_rows(weekly_df, "_late"), stored_df, config.row_key
    ).select(
        *config.row_key,
        config.measure,
        config.total,
        col("old")[config.total].alias(f"old_{config.total}"),
        "action",
    )
    return table.merge(changes_df, config.row_key)
