"""Weekly calendars and per-key date spines.

Use these when a series' bounds or calendar are stored separately from the facts. When the bounds
come from the facts alone, ``series.fill_missing_weeks`` produces the same rows without a join.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, least, lit, weekofyear

from martwright.functions.weeks import (
    add_weeks,
    iso_year,
    sundays,
    week_ending,
    week_ordinal,
    week_start,
    weeks_between,
)


def weekly_calendar(df: DataFrame, time_col: str, until: date) -> DataFrame:
    """Return every Sunday from the week of the earliest row to ``until``, with week numbers."""
    first_week = df.agg(week_ending(F.min(time_col)).alias("first_dt"))
    weeks = first_week.withColumn("calend_dt", explode(sundays("first_dt", lit(until))))
    return weeks.select(
        "calend_dt",
        week_start("calend_dt").alias("week_start_dt"),
        weekofyear("calend_dt").alias("week_num"),
        iso_year("calend_dt").alias("week_year"),
        week_ordinal("calend_dt", "first_dt").alias("week_ordinal"),
    )


def get_activity_bounds(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's first and last week, with counts of observed and missing weeks."""
    bounds = series.groupBy(*keys).agg(
        F.min("report_dt").alias("min_dt"),
        F.max("report_dt").alias("max_dt"),
        count("*").alias("observed_weeks"),
    )
    total_weeks = weeks_between("max_dt", "min_dt") + 1
    return bounds.withColumn("missing_weeks", total_weeks - col("observed_weeks"))


def build_date_spine(
    bounds: DataFrame,
    keys: Sequence[str],
    *,
    tail: int = 0,
    until: date | None = None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Build one row per key and Sunday from ``min_dt`` to ``tail`` weeks after ``max_dt``.

    The Sundays (``calend_dt``) are generated to avoid a range join, which Spark would run as a
    nested loop join. An optional ``calendar`` with one row per ``calend_dt`` filters the weeks and
    adds its columns.
    """
    end_date = add_weeks("max_dt", tail)
    if until is not None:
        end_date = least(end_date, lit(until))
    spine = bounds.select(
        *keys, explode(sundays(week_ending("min_dt"), end_date)).alias("calend_dt")
    )
    if calendar is None:
        return spine
    # Safe to broadcast: a calendar has at most 53 rows per year, regardless of the number of keys.
    joined = spine.join(broadcast(calendar), "calend_dt")
    return joined.select(*keys, *calendar.columns)


def join_facts_to_spine(
    spine: DataFrame, series: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a sparse series to a spine. Missing weeks have null ``report_dt`` and measures."""
    facts = series.withColumn("calend_dt", col("report_dt"))
    joined = spine.join(facts, [*keys, "calend_dt"], "left")
    return joined.select(
        *spine.columns, *(name for name in series.columns if name not in keys)
    )
