"""Intermediate tables that let analysts trace a review through each selection step.

The mart does not depend on these tables. Ranks and counts are computed on ids and timestamps only.
The text is then joined back on review id, which is evenly distributed regardless of course skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import char_length, col, lit, when

from martwright.functions.columns import as_flag
from martwright.operators.ranking import with_group_counts
from martwright.plans.reviews.selection import (
    COURSE_KEY,
    DEFAULT_POLICY,
    SelectionPolicy,
    newest_first,
    usable_reviews,
)
from martwright.sources.layout import Field, Layout, names
from martwright.sources.schemas import COURSE_REVIEWS

PROFILE = Layout(
    "Usable course reviews, measured and numbered within their course",
    (
        *COURSE_REVIEWS,
        Field("rn", "bigint", "Place among the course's usable reviews, newest first"),
        Field(
            "rn_2",
            "bigint",
            "Place among the course's meaningful reviews; 0 for short ones",
        ),
        Field("total_responses", "bigint", "Usable reviews of the course"),
        Field(
            "is_meaningful_review",
            "tinyint",
            "1 if the comment is long enough to count",
        ),
        Field("comment_length", "int", "Code points in the comment"),
    ),
)

FLAGS = Layout(
    "Reviews of large enough courses, flagged by age, cap and fallback",
    (
        *PROFILE.fields,
        Field("include_flag", "tinyint", "1 if the review is recent and under the cap"),
        Field("total_meaningful_review", "bigint", "Meaningful reviews of the course"),
        Field(
            "final_include_flag",
            "tinyint",
            "1 if included, or if the course falls back",
        ),
    ),
)


def _rank_reviews(
    reviews: DataFrame, policy: SelectionPolicy, **extra_totals: Column
) -> DataFrame:
    is_meaningful = col("is_meaningful")
    all_rows = lit(True)
    counts_df = with_group_counts(
        usable_reviews(reviews, policy).select(
            *COURSE_KEY, "response_id", "review_dttm", is_meaningful
        ),
        COURSE_KEY,
        newest_first(),
        running={"rn": all_rows, "rn_2": is_meaningful},
        totals={"total_responses": all_rows, **extra_totals},
    )
    return counts_df.withColumns(
        {
            "rn_2": when(is_meaningful, col("rn_2")).otherwise(0),
            "is_meaningful_review": as_flag(is_meaningful),
        }
    )


def _join_review_text(
    ranks: DataFrame, reviews: DataFrame, layout: Layout
) -> DataFrame:
    enriched_df = reviews.withColumn("comment_length", char_length("comment"))
    return enriched_df.join(ranks.drop(*COURSE_KEY), "response_id").select(
        names(layout.fields)
    )


def profile_reviews(
    reviews: DataFrame, policy: SelectionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Filter to usable reviews and add the comment length and per-course ranks and counts."""
    return _join_review_text(_rank_reviews(reviews, policy), reviews, PROFILE)


def flag_reviews(
    reviews: DataFrame, run_date: date, policy: SelectionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Profile reviews, drop courses with too few, and flag inclusion by age, cap and fallback."""
    is_meaningful = col("is_meaningful")
    is_recent = policy.is_recent(run_date)
    ranks = _rank_reviews(
        reviews,
        policy,
        total_meaningful_review=is_meaningful,
        recent_meaningful=is_meaningful & is_recent,
    )
    is_included = is_recent & (col("rn_2") <= policy.cap)
    is_fallback = col("recent_meaningful") < policy.min_reviews
    flagged_df = ranks.where(col("total_responses") >= policy.min_reviews).withColumns(
        {
            "include_flag": as_flag(is_included),
            "final_include_flag": as_flag(is_included | is_fallback),
        }
    )
    return _join_review_text(flagged_df, reviews, FLAGS)
