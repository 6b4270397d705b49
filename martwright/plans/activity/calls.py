"""Call recency per pair, computed from weekly reports whose call timestamp is often null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from martwright.functions.weeks import ReportingPeriod, week_ending
from martwright.operators.running import forward_fill, running_max
from martwright.sources.schemas import PAIR_KEY, PAIR_WEEK_KEY


def _aggregate_calls_by_report_date(calls: DataFrame) -> DataFrame:
    """Aggregate to one row per pair and report date, without aligning dates to Sundays."""
    valid_df = calls.dropna(subset=list(PAIR_WEEK_KEY))
    return valid_df.groupBy(*PAIR_WEEK_KEY).agg(
        F.max("max_call_dttm").alias("max_call_dttm")
    )


def compute_call_recency(calls: DataFrame) -> DataFrame:
    """Compute the running maximum call timestamp at each report date and the days since that call."""
    latest_call = running_max(PAIR_KEY, "report_dt", "max_call_dttm")
    return (
        _aggregate_calls_by_report_date(calls)
        .withColumn("last_max_call_dttm", latest_call)
        .withColumn("days_after_last_call", datediff("report_dt", "last_max_call_dttm"))
    )


def forward_fill_calls(calls: DataFrame) -> DataFrame:
    """Forward-fill each pair's call timestamp and record the report date it came from."""
    source_report_date = when(col("max_call_dttm").isNotNull(), col("report_dt"))
    return _aggregate_calls_by_report_date(calls).withColumns(
        {
            "filled_call_dttm": forward_fill(PAIR_KEY, "report_dt", "max_call_dttm"),
            "source_report_dt": forward_fill(PAIR_KEY, "report_dt", source_report_date),
        }
    )


def build_pair_snapshot(
    meetings: DataFrame, calls: DataFrame, period: ReportingPeriod
) -> DataFrame:
    """Return each pair's meeting count for the period and its call recency at period end.

    Aggregating the union of both tables avoids two separate aggregations and a full outer join.
    """
    report_dt = col("report_dt")
    period_end = lit(period.last_sunday)
    facts = meetings.select(
        *PAIR_WEEK_KEY, "num_meetings", report_dt.alias("meeting_dt")
    ).unionByName(
        calls.select(*PAIR_WEEK_KEY, "max_call_dttm"), allowMissingColumns=True
    )
    return (
        facts.dropna(subset=list(PAIR_KEY))
        .where(report_dt <= period_end)
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum(when(period.contains(report_dt), col("num_meetings"))).alias(
                "meetings_4w"
            ),
            week_ending(F.max("meeting_dt")).alias("last_meeting_week"),
            F.max("max_call_dttm").alias("last_call_dttm"),
        )
        .withColumn("days_after_last_call", datediff(period_end, "last_call_dttm"))
    )
