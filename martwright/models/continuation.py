"""Predict whether a pair will meet again soon.

A pair's state in a given week is its recency (``silence``, the weeks since its last meeting) and
frequency (``habit``, the active weeks in a trailing window ending at that meeting). The model is
the historical rate at which each state was followed by a meeting. It is estimated from counts in
a single pass, so it is deterministic.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from martwright.functions.columns import is_true
from martwright.functions.weeks import weeks_between
from martwright.operators.series import (
    ROLLING_WEEKS,
    history_window,
    trailing_weeks_window,
)
from martwright.sources.schemas import PAIR_KEY

# Window for measuring meeting frequency, and the cap on inactivity, both in weeks.
FREQUENCY_WINDOW_WEEKS = 13
MAX_INACTIVE_WEEKS = 26

# Pseudo-count that smooths rare states towards the overall rate for the same recency.
_PRIOR_STRENGTH = 20


def _cap_inactive_weeks(weeks: Column) -> Column:
    return least(weeks, lit(MAX_INACTIVE_WEEKS))


def _estimate_continuation_rates(
    observed: DataFrame, label_cutoff: date, horizon: int
) -> DataFrame:
    """Estimate the meeting probability per ``silence`` and ``habit`` up to ``label_cutoff``.

    Each observed week represents itself and the inactive weeks that follow. Weeks at or beyond the
    inactivity cap share one bucket, so they are counted arithmetically instead of being exploded.
    """
    weeks_to_next = col("to_next")
    max_inactive = least(
        weeks_to_next - 1, weeks_between(lit(label_cutoff), "report_dt")
    )
    gap_counts = (
        observed.where(col("report_dt") <= label_cutoff)
        .groupBy("habit", "to_next", max_inactive.alias("last_silence"))
        .count()
        .withColumn(
            "silence",
            explode(sequence(lit(0), _cap_inactive_weeks(col("last_silence")))),
        )
    )
    bucket_start = col("silence")
    bucket_end = when(bucket_start < MAX_INACTIVE_WEEKS, bucket_start).otherwise(
        col("last_silence")
    )
    weeks_in_horizon = when(
        weeks_to_next.isNotNull(),
        bucket_end - greatest(bucket_start, weeks_to_next - horizon) + 1,
    )
    state_counts = gap_counts.groupBy("silence", "habit").agg(
        F.sum(col("count") * (bucket_end - bucket_start + 1)).alias("cases"),
        F.sum(col("count") * greatest(weeks_in_horizon, lit(0))).alias("met"),
    )
    recency_window = Window.partitionBy("silence")
    prior = (F.sum("met").over(recency_window) + 0.5) / (
        F.sum("cases").over(recency_window) + 1
    )
    rate = (col("met") + _PRIOR_STRENGTH * col("prior")) / (
        col("cases") + _PRIOR_STRENGTH
    )
    return (
        state_counts.withColumn("prior", prior)
        .groupBy("silence", "prior")
        .agg(map_from_entries(collect_list(struct("habit", rate))).alias("by_habit"))
    )


def predict_continuation(
    weekly: DataFrame, cutoff: date, horizon: int = ROLLING_WEEKS
) -> DataFrame:
    """Predict the ``probability`` of meeting again for each pair observed by the Sunday ``cutoff``.

    ``met_again`` is the actual outcome over the next ``horizon`` weeks. Those weeks are held out
    and do not affect the probability. ``weekly`` must have one row per pair and observed week.
    """
    observed = weekly.where(
        col("report_dt") <= cutoff + timedelta(weeks=horizon)
    ).withColumns(
        {
            "habit": count("*").over(
                trailing_weeks_window(PAIR_KEY, FREQUENCY_WINDOW_WEEKS)
            ),
            "next_dt": lead("report_dt").over(history_window(PAIR_KEY)),
        }
    )
    has_next_by_cutoff = is_true(col("next_dt") <= cutoff)
    weeks_to_next = when(has_next_by_cutoff, weeks_between("next_dt", "report_dt"))
    label_cutoff = cutoff - timedelta(weeks=horizon)
    rates = _estimate_continuation_rates(
        observed.withColumn("to_next", weeks_to_next), label_cutoff, horizon
    )

    latest = observed.where(
        (col("report_dt") <= cutoff) & ~has_next_by_cutoff
    ).withColumn(
        "silence", _cap_inactive_weeks(weeks_between(lit(cutoff), "report_dt"))
    )
    fallback_rate = 1 / (col("silence") + 2)
    # Safe to broadcast: one row per ``silence`` value, so at most MAX_INACTIVE_WEEKS + 1 rows.
    return latest.join(broadcast(rates), "silence", "left").select(
        *PAIR_KEY,
        col("next_dt").isNotNull().alias("met_again"),
        coalesce(col("by_habit")[col("habit")], "prior", fallback_rate).alias(
            "probability"
        ),
    )
