"""Queries over the ``course_reviews`` and ``course_catalog`` tables in a data directory."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.defaults import RUN_DATE
from martwright.plans.reviews import courses, coverage, mart, selection, stages
from martwright.plans.reviews.selection import DEFAULT_POLICY, SelectionPolicy
from martwright.sources.inputs import (
    read_input_parallelized,
    read_input,
    read_inputs,
    require_inputs,
)
from martwright.sources.scratch import table_name
from martwright.sources.tables import Table

SOURCES = ("course_reviews", "course_catalog")


def course_review_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    run_date: date = RUN_DATE,
    policy: SelectionPolicy = DEFAULT_POLICY,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Publish each course's recent, meaningful reviews with its catalog details."""
    reviews, catalog = read_inputs(spark, data_dir, *SOURCES)
    target = table_name(spark, database, "course_review_mart")
    return mart.publish_review_mart(
        reviews, catalog, target, run_date, policy, loaded_at
    )


def course_review_monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    run_date: date = RUN_DATE,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Replace the review mart with a new snapshot and report added, kept and removed reviews.

    If no snapshot has completed, the mart is bootstrapped as of the first of the previous month.
    """
    reviews, catalog = require_inputs(spark, data_dir, *SOURCES)
    target = table_name(spark, database, "course_review_mart")
    if not mart.has_completed_snapshot(spark, target):
        prev_month_start = (run_date.replace(day=1) - timedelta(days=1)).replace(day=1)
        reviews_as_of = selection.filter_written_before(reviews, prev_month_start)
        mart.publish_review_mart(
            reviews_as_of, catalog, target, prev_month_start, policy
        )
    return mart.refresh_review_mart(reviews, catalog, target, run_date, policy)


def review_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Stage the usable reviews with their comment length and per-course row numbers and counts."""
    profile = stages.profile_reviews(
        read_input(spark, data_dir, "course_reviews"), policy
    )
    staging_table = Table(
        spark, table_name(spark, database, "review_profile"), stages.PROFILE
    )
    return staging_table.reload(profile)


def review_selection_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    run_date: date = RUN_DATE,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Stage the reviews with their lookback and fallback inclusion flags, and return the flags."""
    flagged = stages.flag_reviews(
        read_input(spark, data_dir, "course_reviews"), run_date, policy
    )
    staging_table = Table(
        spark, table_name(spark, database, "review_selection_flags"), stages.FLAGS
    )
    return staging_table.reload(flagged).select(
        "response_id",
        "object_id",
        "is_meaningful_review",
        "rn_2",
        "include_flag",
        "total_meaningful_review",
        "final_include_flag",
    )


def latest_reviews_per_course(
    spark: SparkSession, data_dir: str, *, policy: SelectionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each course's latest meaningful reviews (500 by default) and all its short ones."""
    latest = selection.cap_reviews_per_course(
        read_input(spark, data_dir, "course_reviews"), policy
    )
    return latest.select("response_id", "object_id", "review_dttm", "comment", "rn_2")


def review_exclusion_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Report whether each source review is selected for the mart, or which rule excluded it."""
    outcomes = selection.with_outcome(
        *read_inputs(spark, data_dir, *SOURCES), run_date, policy
    )
    return outcomes.select("response_id", "object_id", "outcome")


def course_selection_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Report which selection rule applies to each course and how many reviews are selected."""
    return coverage.summarize_selection(
        *read_inputs(spark, data_dir, *SOURCES), run_date, policy
    )


def review_selection_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    first_run: date = date(2020, 3, 1),
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Backfill per-course review counts for every past monthly snapshot."""
    return coverage.backfill_course_counts(
        *read_inputs(spark, data_dir, *SOURCES), first_run, run_date, policy
    )


def review_policy_comparison(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare mart coverage across lookback windows, caps and minimum review counts."""
    return coverage.compare_policies(*read_inputs(spark, data_dir, *SOURCES), run_date)


def course_model_input(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Group the selected reviews into one record per course."""
    reviews, catalog = read_inputs(spark, data_dir, *SOURCES)
    selected = selection.select_reviews(reviews, catalog, run_date, policy)
    return courses.build_course_records(selected, catalog)


def course_model_input_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Group each course's selected reviews into pages of bounded size, one record per page."""
    reviews, catalog = read_inputs(spark, data_dir, *SOURCES)
    selected = selection.select_reviews(reviews, catalog, run_date, policy)
    return courses.paginate_course_records(selected, catalog)


def course_score_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare each course's average scores for selected reviews with those for all reviews."""
    outcomes = selection.with_outcome(
        *read_inputs(spark, data_dir, *SOURCES), run_date, policy
    )
    return courses.summarize_scores(outcomes)


def course_tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the positive and negative tags for each course."""
    return courses.rank_tags(read_input_parallelized(spark, data_dir, "course_reviews"))
