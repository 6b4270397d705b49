"""Column expressions for arrays of half-open date intervals, ``[start, end)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    date_add,
    date_sub,
    datediff,
    greatest,
    lit,
    sort_array,
    struct,
)

from martwright.functions.columns import alias_columns


def interval_coverage(intervals: Column) -> Column:
    """Summarize the union of intervals, which may be overlapping, duplicated or unsorted.

    Returns a struct with the number of covered ``days``, the ``first_day`` and ``last_day``
    covered, and the ``longest_gap`` between them. Empty and null intervals are ignored. If no days
    are covered, ``days`` is 0 and the other fields are null.
    """

    def merge_interval(acc: Column, interval: Column) -> Column:
        start = interval["start"]
        end = interval["end"]
        covered_end = date_add(acc.last_day, 1)
        new_days = greatest(datediff(end, greatest(start, covered_end)), lit(0))
        fields = alias_columns(
            days=acc.days + new_days,
            first_day=coalesce(acc.first_day, start),
            last_day=greatest(acc.last_day, date_sub(end, 1)),
            longest_gap=greatest(acc.longest_gap, datediff(start, covered_end), lit(0)),
        )
        return struct(*fields)

    null_date = lit(None).cast("date")
    null_int = lit(None).cast("int")
    empty_coverage = struct(
        *alias_columns(
            days=lit(0), first_day=null_date, last_day=null_date, longest_gap=null_int
        )
    )
    sorted_intervals = sort_array(F.filter(intervals, lambda x: x["start"] < x["end"]))
    return coalesce(
        aggregate(sorted_intervals, empty_coverage, merge_interval), empty_coverage
    )
