"""Reporting week helpers. A week runs from Monday to Sunday and is identified by its Sunday."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    datediff,
    expr,
    extract,
    floor,
    lit,
    next_day,
    sequence,
    when,
)

from martwright.functions.columns import ColumnLike, as_column
from martwright.functions.times import in_range

DAYS_PER_WEEK = 7


def week_ending(ts: ColumnLike) -> Column:
    """Return the Sunday on or after a date or timestamp."""
    return next_day(date_sub(as_column(ts).cast("date"), 1), "SUN")


def week_start(week_end: ColumnLike) -> Column:
    """Return the Monday of the week ending on the given Sunday."""
    return date_sub(week_end, DAYS_PER_WEEK - 1)


def add_weeks(day: ColumnLike, weeks: Column | int) -> Column:
    """Add a whole number of weeks to a date. Negative values subtract weeks."""
    return date_add(day, weeks * DAYS_PER_WEEK)


def weeks_between(end: ColumnLike, start: ColumnLike) -> Column:
    """Return the whole weeks from ``start`` to ``end``, negative if ``end`` is earlier."""
    return floor(datediff(end, start) / DAYS_PER_WEEK).cast("int")


def week_ordinal(week_end: ColumnLike, first_week_end: ColumnLike) -> Column:
    """Return the 1-based week number, counting from ``first_week_end``."""
    return weeks_between(week_end, first_week_end) + 1


def iso_year(day: ColumnLike) -> Column:
    """Return the ISO week-numbering year of a date."""
    return extract(lit("YEAROFWEEK"), as_column(day))


def sundays(first_sunday: ColumnLike, last_day: ColumnLike) -> Column:
    """Return an array of the Sundays in an inclusive range, or null if the range is empty."""
    start = as_column(first_sunday)
    end = as_column(last_day)
    return when(start <= end, sequence(start, end, expr("INTERVAL 7 DAYS")))


def last_completed_week_end(run_date: date) -> date:
    """Return the last Sunday strictly before ``run_date``. A week is incomplete on its Sunday."""
    return run_date - timedelta(days=run_date.isoweekday())


@dataclass(frozen=True)
class ReportingPeriod:
    """A range of consecutive reporting weeks, defined by its first and last Sunday."""

    first_sunday: date
    last_sunday: date

    @classmethod
    def before(cls, run_date: date, weeks: int = 4) -> ReportingPeriod:
        """Create a period covering the last ``weeks`` completed weeks before ``run_date``."""
        if weeks < 1:
            raise ValueError(f"a period needs at least one week, not {weeks}")
        last_sunday = last_completed_week_end(run_date)
        return cls(last_sunday - timedelta(weeks=weeks - 1), last_sunday)

    @property
    def sundays(self) -> list[date]:
        """The period's report dates, oldest first."""
        num_weeks = (self.last_sunday - self.first_sunday).days // DAYS_PER_WEEK + 1
        return [
            self.first_sunday + timedelta(weeks=offset) for offset in range(num_weeks)
        ]

    def contains(self, ts: ColumnLike) -> Column:
        """Check whether a date or timestamp falls on any day of the period."""
        first_monday = self.first_sunday - timedelta(days=DAYS_PER_WEEK - 1)
        return in_range(ts, first_monday, self.last_sunday + timedelta(days=1))
