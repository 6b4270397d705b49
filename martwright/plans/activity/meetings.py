"""Reports on weekly meetings per pair."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
)

from martwright.functions.weeks import (
    ReportingPeriod,
    add_weeks,
    sundays,
    week_ending,
    week_ordinal,
    week_start,
    weeks_between,
)
from martwright.operators import calendar
from martwright.operators.series import (
    CARRY_WEEKS,
    history_window,
    aggregate_weekly,
    trailing_weeks_window,
)
from martwright.plans.activity.rolling import MEETING_ACTIVITY
from martwright.sources.layout import Field, Layout
from martwright.sources.schemas import PAIR_KEY, PAIR_FIELDS, PAIR_WEEK_KEY
from martwright.sources.tables import Table

CALENDAR = Layout(
    "Report weeks since the mart began",
    (
        Field("calend_dt", "date", "Sunday that ends the week"),
        Field("week_start_dt", "date", "Monday that opens the week"),
        Field("week_num", "int", "ISO week of the year"),
        Field("week_year", "int", "Year that the ISO week belongs to"),
        Field("week_ordinal", "int", "Number of the week since the mart began, from 1"),
    ),
    sort_by=("calend_dt",),
)

PAIR_BOUNDS = Layout(
    "Span of activity of each pair",
    (
        *PAIR_FIELDS,
        Field("min_dt", "date", "First week with a fact"),
        Field("max_dt", "date", "Last week with a fact"),
        Field("observed_weeks", "bigint", "Weeks with a fact"),
        Field("missing_weeks", "bigint", "Weeks of the span without a fact"),
    ),
)


def aggregate_weekly_meetings(meetings: DataFrame) -> DataFrame:
    """Sum ``num_meetings`` per pair and observed week."""
    return MEETING_ACTIVITY.weekly(meetings)


def observed_weeks(meetings: DataFrame) -> DataFrame:
    """Return the distinct pair-weeks that have at least one fact."""
    return aggregate_weekly(meetings, PAIR_KEY, "report_dt")


def publish_calendar(meetings: DataFrame, target: str, run_date: date) -> DataFrame:
    """Publish a calendar of every Sunday from the earliest fact to the run date."""
    calendar_df = calendar.weekly_calendar(meetings, "report_dt", run_date)
    return Table(meetings.sparkSession, target, CALENDAR).publish(calendar_df)


def publish_pair_bounds(meetings: DataFrame, target: str) -> DataFrame:
    """Publish each pair's first and last active week."""
    bounds_df = calendar.get_activity_bounds(observed_weeks(meetings), PAIR_KEY)
    return Table(meetings.sparkSession, target, PAIR_BOUNDS).publish(bounds_df)


def get_period_facts(meetings: DataFrame, period: ReportingPeriod) -> DataFrame:
    """Return the weekly facts for a period, with weeks numbered in chronological order."""
    return aggregate_weekly_meetings(
        meetings.where(period.contains("report_dt"))
    ).select(
        *PAIR_WEEK_KEY,
        week_ordinal("report_dt", lit(period.first_sunday)).alias("period_week"),
        week_start("report_dt").alias("week_start_dt"),
        "num_meetings",
    )


def compute_rolling_horizons(
    meetings: DataFrame, horizons: Sequence[int] = (4, 13, 52)
) -> DataFrame:
    """Count meetings and active weeks over several trailing windows for each observed week."""
    windows = {weeks: trailing_weeks_window(PAIR_KEY, weeks) for weeks in horizons}
    sums = {
        f"sum_{weeks}w": F.sum("num_meetings").over(window)
        for weeks, window in windows.items()
    }
    week_counts = {
        f"weeks_{weeks}w": count("*").over(window) for weeks, window in windows.items()
    }
    return aggregate_weekly_meetings(meetings).withColumns(sums | week_counts)


def count_lifecycle_states(
    meetings: DataFrame, carry_weeks: int = CARRY_WEEKS
) -> DataFrame:
    """Count new, continuing, returning, carried and newly expired pairs per week.

    A pair is carried forward for ``carry_weeks`` inactive weeks and expires in the next one. If it
    is observed after that, it counts as returning. Each observed week is exploded only up to expiry.
    """
    expiry_weeks = carry_weeks + 1
    pair_window = history_window(PAIR_KEY)
    gaps_df = observed_weeks(meetings).select(
        "report_dt",
        weeks_between("report_dt", lag("report_dt").over(pair_window)).alias(
            "since_previous"
        ),
        weeks_between(lead("report_dt").over(pair_window), "report_dt").alias(
            "until_next"
        ),
    )
    max_idle_weeks = least(col("until_next") - 1, lit(expiry_weeks))
    idle_weeks = col("idle_weeks")
    since_previous = col("since_previous")
    state_counts = (
        gaps_df.withColumn("idle_weeks", explode(sequence(lit(0), max_idle_weeks)))
        .groupBy(add_weeks("report_dt", idle_weeks).alias("report_dt"))
        .agg(
            count_if((idle_weeks == 0) & since_previous.isNull()).alias("new_pairs"),
            count_if((idle_weeks == 0) & (since_previous <= expiry_weeks)).alias(
                "continuing_pairs"
            ),
            count_if((idle_weeks == 0) & (since_previous > expiry_weeks)).alias(
                "returning_pairs"
            ),
            count_if(idle_weeks.between(1, carry_weeks)).alias("carried_pairs"),
            count_if(idle_weeks == expiry_weeks).alias("expired_pairs"),
        )
    )
    week_range = sundays(
        week_ending(F.min("report_dt")), week_ending(F.max("report_dt"))
    )
    date_spine = (
        meetings.dropna(subset=list(PAIR_WEEK_KEY))
        .agg(week_range.alias("span"))
        .select(explode("span").alias("report_dt"))
    )
    return date_spine.join(state_counts, "report_dt", "left").fillna(0)
