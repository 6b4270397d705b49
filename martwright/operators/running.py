"""Rolling and cumulative windows over a series with one row per key and date (no gap filling)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, row_number, when

from martwright.functions.columns import ColumnLike
from martwright.operators.series import CARRY_WEEKS, ROLLING_WEEKS


def _cumulative_window(keys: Sequence[str], date_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def rolling_sum(
    keys: Sequence[str], date_col: str, value: ColumnLike, num_rows: int
) -> Column:
    """Sum the last ``num_rows`` rows. Rows correspond to weeks only if the series has no gaps."""
    if num_rows < 1:
        raise ValueError(f"a rolling sum needs at least one row, not {num_rows}")
    return F.sum(value).over(
        Window.partitionBy(*keys).orderBy(date_col).rowsBetween(1 - num_rows, 0)
    )


def running_max(keys: Sequence[str], date_col: str, value: ColumnLike) -> Column:
    """Return the cumulative maximum up to and including the current row."""
    return F.max(value).over(_cumulative_window(keys, date_col))


def forward_fill(keys: Sequence[str], date_col: str, value: ColumnLike) -> Column:
    """Return the most recent non-null value, even if an earlier one was greater."""
    return last(value, ignorenulls=True).over(_cumulative_window(keys, date_col))


def carry_forward_dense(
    dense_df: DataFrame,
    keys: Sequence[str],
    measure: str,
    *,
    weeks: int = ROLLING_WEEKS,
    carry: int = CARRY_WEEKS,
) -> DataFrame:
    """Carry values forward like ``series.carry_forward``, given a row for every ``calend_dt``.

    A non-null ``report_dt`` marks an observed week. Weeks before a key's first observation form
    island 0, which has no carried value or anchor date.
    """
    islands = dense_df.withColumns(
        {
            "rolling_sum": rolling_sum(keys, "calend_dt", measure, weeks),
            "island": count("report_dt").over(_cumulative_window(keys, "calend_dt")),
        }
    )
    island_window = Window.partitionBy(*keys, "island").orderBy("calend_dt")
    full_window = island_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = row_number().over(island_window).cast("bigint")
    anchor_date = when(col("island") > 0, F.min("calend_dt").over(full_window))
    is_carried = position <= carry + 1
    return islands.withColumns(
        {
            "island_pos": position,
            "carried_value": when(is_carried, F.max("rolling_sum").over(full_window)),
            "carried_anchor_dt": when(is_carried, anchor_date),
            "new_report_dt": when(is_carried, col("calend_dt")),
        }
    )
