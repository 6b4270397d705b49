"""Streaming job that updates the review selection incrementally instead of a monthly rebuild."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.changes import get_membership_changes
from martwright.operators.skew import HotKeys, salted_join
from martwright.plans.reviews.selection import (
    COURSE_KEY,
    DEFAULT_POLICY,
    SelectionPolicy,
    select_from_usable,
    usable_reviews,
)
from martwright.sources.layout import Field, Layout, names
from martwright.streaming.runner import StreamRun
from martwright.streaming.sinks import BatchLog, LiveTable, build_pushdown_filter

_REVIEW_DTTM = Field("review_dttm", "timestamp_ntz", "When the review was written")

_USABLE_REVIEWS = Layout(
    "What the selection needs to know of each usable review",
    (
        Field("response_id", "bigint", "Review"),
        Field("object_id", "bigint", "Course"),
        _REVIEW_DTTM,
        Field(
            "is_meaningful", "boolean", "Whether the comment is long enough to count"
        ),
    ),
    sort_by=COURSE_KEY,
)

SELECTED_REVIEWS = Layout(
    "The reviews that represent each course",
    (
        Field("review_id", "bigint", "Review"),
        Field("course_id", "bigint", "Course"),
        _REVIEW_DTTM,
    ),
    sort_by=["course_id"],
)


def start_review_selection(
    reviews: DataFrame,
    catalog: DataFrame,
    run: StreamRun,
    run_date: date,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain each course's selected reviews, adding and retracting rows as reviews arrive.

    A new review can make a course eligible, end its fallback or take it to its review limit.
    Each comment is read once to check its length, and the result is appended to a log table. The
    selection is then recomputed from the log for courses with new reviews, and only the changes
    are written.
    """
    log_table = BatchLog(f"{run.target}_usable", _USABLE_REVIEWS)
    sink = LiveTable(run.target, SELECTED_REVIEWS, ("course_id", "review_id"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_keys_df = (
            log_table.append(batch_df, batch_id).select(COURSE_KEY).distinct()
        )
        log_df = log_table.through(spark, batch_id).where(
            build_pushdown_filter(batch_keys_df, *COURSE_KEY)
        )
        hot_keys = HotKeys.of(log_df, COURSE_KEY)
        history_df = salted_join(
            log_df,
            batch_keys_df,
            COURSE_KEY,
            "left_semi",
            spread_by=["response_id"],
            hot=hot_keys,
        )
        new_selection_df = (
            select_from_usable(
                history_df, catalog.select(COURSE_KEY), run_date, policy, hot_keys
            )
            .select("response_id", *COURSE_KEY, "review_dttm")
            .toDF(*names(SELECTED_REVIEWS.fields))
        )
        affected_courses_df = batch_keys_df.toDF("course_id")
        existing_df = sink.before(spark, batch_id).where(
            build_pushdown_filter(affected_courses_df, "course_id")
        )
        old_selection_df = salted_join(
            existing_df.where(~col("is_withdrawn")),
            affected_courses_df,
            ["course_id"],
            "left_semi",
            spread_by=["review_id"],
            hot=hot_keys.renamed("course_id"),
        )
        changes_df = get_membership_changes(
            old_selection_df, new_selection_df, sink.keys
        ).where(col("change") != "kept")
        sink.apply(
            changes_df.withColumn("is_withdrawn", col("change") == "removed"), batch_id
        )

    return run.start(
        _USABLE_REVIEWS.conform(usable_reviews(reviews, policy)), process_batch
    )
