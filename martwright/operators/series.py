"""Gap filling, rolling sums and carry-forward for sparse weekly time series.

A sparse series has one row per key and observed week, dated by ``report_dt``. An *island* is one
observed week plus the missing weeks that follow it. All of an island's values can be derived from
its observed row and the neighbouring rows. Window functions therefore run on the sparse rows, and
the many missing weeks are generated last, without being shuffled or sorted.

A key has at most one row per calendar week, which bounds the size of every window partition
regardless of skew in the raw data.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from martwright.functions.columns import alias_columns
from martwright.functions.weeks import (
    DAYS_PER_WEEK,
    add_weeks,
    week_ending,
    weeks_between,
)

# Default rolling window length, and maximum number of missing weeks to carry a value forward.
ROLLING_WEEKS = 4
CARRY_WEEKS = 4


def aggregate_weekly(
    rows: DataFrame, keys: Sequence[str], time_col: str, /, **measures: Column
) -> DataFrame:
    """Aggregate raw rows into a sparse weekly series, dropping rows with a null key or date."""
    valid_rows = rows.dropna(subset=[*keys, time_col])
    week = week_ending(time_col).alias("report_dt")
    if not measures:
        return valid_rows.select(*keys, week).distinct()
    return valid_rows.groupBy(*keys, week).agg(*alias_columns(**measures))


def history_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each key's observed weeks in chronological order."""
    return Window.partitionBy(*keys).orderBy(unix_date("report_dt"))


def trailing_weeks_window(keys: Sequence[str], weeks: int) -> WindowSpec:
    """Return a range window over the last ``weeks`` calendar weeks, including the current one.

    Missing weeks count towards the window length.
    """
    if weeks < 1:
        raise ValueError(f"a rolling span needs at least one week, not {weeks}")
    return history_window(keys).rangeBetween(
        (1 - weeks) * DAYS_PER_WEEK, Window.currentRow
    )


def _future_rolling_sums(keys: Sequence[str], measure: str, weeks: int) -> Column:
    """Return an array of the rolling sums for each of an island's first ``weeks`` weeks."""
    spans = [weeks, *range(weeks - 1, 0, -1)]
    return array(
        *(F.sum(measure).over(trailing_weeks_window(keys, span)) for span in spans)
    )


def _count_idle_weeks(
    keys: Sequence[str], tail: int | None, until: date | None
) -> Column:
    """Count an island's missing weeks; negative if its observed week is after ``until``."""
    gap_to_next = (
        weeks_between(lead("report_dt").over(history_window(keys)), "report_dt") - 1
    )
    idle_weeks = coalesce(gap_to_next, lit(tail))
    return (
        idle_weeks
        if until is None
        else least(idle_weeks, weeks_between(lit(until), "report_dt"))
    )


def _explode_islands(islands: DataFrame, start: Column) -> DataFrame:
    """Explode each island into one row per week, with ``idle_weeks`` since its observed week."""
    end = col("_last_idle")
    return islands.withColumn(
        "idle_weeks", explode(when(start <= end, sequence(start, end)))
    ).withColumn("calend_dt", add_weeks("report_dt", col("idle_weeks")))


def _null_unless_observed(name: str) -> Column:
    return when(col("idle_weeks") == 0, col(name)).alias(name)


def fill_missing_weeks(
    series: DataFrame,
    keys: Sequence[str],
    *,
    rolling: Mapping[str, str] | None = None,
    weeks: int = ROLLING_WEEKS,
    held: Mapping[str, Column] | None = None,
    tail: int = 0,
    until: date | None = None,
) -> DataFrame:
    """Return one row per key and Sunday (``calend_dt``), from its first to its last observed week.

    ``report_dt`` and the other non-key input columns are null in the filled weeks, and
    ``idle_weeks`` counts the weeks since the latest observation.

    :param rolling: maps output column names to measures. Each measure is summed over ``weeks``
        calendar weeks, and the sum is null if the window contains no values.
    :param held: maps output column names to expressions on the observed row, which may use
        ``history_window`` or ``trailing_weeks_window``. Each value is forward-filled through the
        missing weeks that follow.
    :param tail: number of weeks to generate after a key's last observed week.
    :param until: inclusive upper bound on ``calend_dt``.
    """
    rolling, held = rolling or {}, held or {}
    islands = series.withColumns(
        {
            "_last_idle": _count_idle_weeks(keys, tail, until),
            **{
                name: _future_rolling_sums(keys, measure, weeks)
                for name, measure in rolling.items()
            },
            **held,
        }
    )
    return _explode_islands(islands, lit(0)).select(
        *keys,
        "calend_dt",
        *(_null_unless_observed(name) for name in series.columns if name not in keys),
        *(get(name, "idle_weeks").alias(name) for name in rolling),
        *held,
        "idle_weeks",
    )


def build_balanced_panel(
    series: DataFrame,
    keys: Sequence[str],
    first_sunday: date,
    last_sunday: date,
    rolling: Mapping[str, str],
    weeks: int = ROLLING_WEEKS,
) -> DataFrame:
    """Return one row per key for every Sunday in the date range, with rolling sums.

    Each key's first island is extended back to ``first_sunday`` and its last one forward to
    ``last_sunday``, which avoids a calendar join. Observations outside the range add their key to
    the panel but are excluded from the sums.
    """
    in_range = col("report_dt").between(first_sunday, last_sunday)
    measures = list(dict.fromkeys(rolling.values()))
    start_offset = weeks_between(lit(first_sunday), "report_dt")
    is_first = row_number().over(history_window(keys)) == 1
    islands = series.withColumns(
        {measure: when(in_range, col(measure)) for measure in measures}
    ).withColumns(
        {
            "_first_idle": when(is_first, start_offset).otherwise(
                greatest(start_offset, lit(0))
            ),
            "_last_idle": _count_idle_weeks(keys, None, last_sunday),
            **{
                name: _future_rolling_sums(keys, measure, weeks)
                for name, measure in rolling.items()
            },
        }
    )
    return _explode_islands(islands, col("_first_idle")).select(
        *keys,
        "calend_dt",
        *(_null_unless_observed(measure) for measure in measures),
        *(get(name, "idle_weeks").alias(name) for name in rolling),
    )


def carry_forward(
    series: DataFrame,
    keys: Sequence[str],
    measure: str,
    *,
    weeks: int = ROLLING_WEEKS,
    carry: int = CARRY_WEEKS,
    until: date | None = None,
) -> DataFrame:
    """Fill gaps and carry each island's rolling sum forward for at most ``carry`` missing weeks.

    The carried value is the island's maximum rolling sum. This equals the observed week's sum,
    unless a negative value later drops out of the window. The output extends ``carry`` weeks past
    each key's last observation.
    """
    islands = series.withColumns(
        {
            "island": row_number().over(history_window(keys)).cast("bigint"),
            "_last_idle": _count_idle_weeks(keys, carry, until),
            "_sums": _future_rolling_sums(keys, measure, weeks),
        }
    ).where(col("_last_idle") >= 0)
    max_rolling_sum = array_max(F.slice("_sums", 1, col("_last_idle") + 1))
    is_carried = col("idle_weeks") <= carry
    return _explode_islands(
        islands.withColumn("_level", max_rolling_sum), lit(0)
    ).select(
        *keys,
        "calend_dt",
        _null_unless_observed("report_dt"),
        _null_unless_observed(measure),
        get("_sums", "idle_weeks").alias("rolling_sum"),
        "island",
        (col("idle_weeks") + 1).cast("bigint").alias("island_pos"),
        when(is_carried, col("_level")).alias("carried_value"),
        when(is_carried, col("report_dt")).alias("carried_anchor_dt"),
        when(is_carried, col("calend_dt")).alias("new_report_dt"),
    )


def sessionize(
    series: DataFrame,
    keys: Sequence[str],
    max_gap: int = CARRY_WEEKS,
    **measures: Column,
) -> DataFrame:
    """Return one row per session, splitting on gaps of more than ``max_gap`` missing weeks."""
    gap = weeks_between("report_dt", lag("report_dt").over(history_window(keys))) - 1
    session_index = count("gap_weeks").over(
        history_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        series.withColumn("gap_weeks", when(gap > max_gap, gap))
        .withColumn("spell_no", (session_index + 1).cast("int"))
        .groupBy(*keys, "spell_no")
        .agg(
            F.min("report_dt").alias("start_dt"),
            F.max("report_dt").alias("end_dt"),
            count("*").alias("observed_weeks"),
            *alias_columns(**measures),
            F.max("gap_weeks").alias("gap_weeks"),
        )
    )
