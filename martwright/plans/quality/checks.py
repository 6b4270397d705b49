"""Checks for source rows that the marts would drop, duplicate or misinterpret."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    count_if,
    least,
    lit,
    sha2,
    when,
)

from martwright.functions.columns import alias_columns, sum_or_zero
from martwright.functions.times import month_start, parse_time
from martwright.functions.weeks import week_ending
from martwright.operators.series import aggregate_weekly
from martwright.operators.skew import salted_join
from martwright.plans.reviews.selection import DEFAULT_POLICY, SelectionPolicy
from martwright.sources.layout import Field, Layout
from martwright.sources.schemas import MEETINGS, PAIR_KEY

MEETINGS_QUARANTINE = Layout(
    "Weekly facts that fail a check",
    (*MEETINGS, Field("reason", "string", "The first check that the row fails")),
)


def find_invalid_meetings(meetings: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with the first failed check in a ``reason`` column."""
    duplicate_weeks_df = (
        aggregate_weekly(meetings, PAIR_KEY, "report_dt", rows=count("*"))
        .where(col("rows") > 1)
        .withColumnRenamed("report_dt", "week")
    )
    joined_df = salted_join(
        meetings.withColumn("week", week_ending("report_dt")),
        duplicate_weeks_df,
        [*PAIR_KEY, "week"],
        "left",
        spread_by=meetings.columns,
    )
    user_id = col("user_id")
    colleague_id = col("object_id")
    report_dt = col("report_dt")
    reason = (
        when(user_id.isNull() | colleague_id.isNull() | report_dt.isNull(), "null_key")
        .when(report_dt != col("week"), "not_sunday")
        .when(col("rows").isNotNull(), "repeated_week")
        .when(col("num_meetings").isNull(), "null_count")
        .when(col("num_meetings") < 0, "negative_count")
    )
    return joined_df.select(*meetings.columns, reason.alias("reason")).dropna(
        subset=["reason"]
    )


def audit_reviews(
    reviews: DataFrame, catalog: DataFrame, policy: SelectionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count invalid timestamps, unmatched courses, unusable comments and duplicates per month.

    Counts are rolled up from submission to course to review month, so the catalog is joined to only
    one row per course and month. Comments are compared by hash to avoid shuffling their text.
    """
    is_start_invalid, is_finish_invalid = (
        col(name).isNotNull() & parse_time(name).isNull()
        for name in ("event_start_date", "event_finish_date")
    )
    error_conditions = {
        "no_comment": col("comment").isNull(),
        "too_short": char_length("comment") < policy.min_chars,
        "bad_event_time": is_start_invalid | is_finish_invalid,
    }
    submission_key = ["object_id", "person_id", "response_date", "digest"]
    submissions_df = (
        reviews.withColumn("digest", sha2("comment", 256))
        .groupBy(submission_key)
        .agg(
            count("*").alias("reviews"),
            *(
                count_if(condition).alias(name)
                for name, condition in error_conditions.items()
            ),
        )
    )
    has_complete_key = least(*(col(name).isNotNull() for name in submission_key))
    totals = {name: F.sum(name) for name in (*error_conditions, "resent")}
    course_counts_df = (
        submissions_df.withColumn(
            "resent", when(has_complete_key, col("reviews") - 1).otherwise(0)
        )
        .groupBy(
            "object_id", month_start(parse_time("response_date")).alias("review_month")
        )
        .agg(*alias_columns(reviews=F.sum("reviews"), **totals))
    )
    has_course = col("object_id").isNotNull()
    return (
        course_counts_df.join(
            catalog.select("object_id", lit(True).alias("listed")), "object_id", "left"
        )
        .groupBy("review_month")
        .agg(
            *alias_columns(
                reviews=F.sum("reviews"),
                no_course=sum_or_zero("reviews", where=~has_course),
                unknown_course=sum_or_zero(
                    "reviews", where=has_course & col("listed").isNull()
                ),
                **totals,
            )
        )
    )
