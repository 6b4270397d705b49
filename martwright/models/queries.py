"""Model entry points that train on older input data and hold out the rest for evaluation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.weeks import last_completed_week_end
from martwright.models import (
    continuation,
    descriptions,
    language_detector,
    recommender,
    review_scores,
)
from martwright.operators.series import ROLLING_WEEKS
from martwright.plans.activity.meetings import observed_weeks
from martwright.plans.defaults import RUN_DATE
from martwright.plans.reviews.selection import (
    DEFAULT_POLICY,
    SelectionPolicy,
    select_reviews,
)
from martwright.sources.inputs import read_input_parallelized, read_input, read_inputs


def foreign_resume_detector(
    spark: SparkSession, data_dir: str, *, trained_before: date = date(2025, 5, 1)
) -> DataFrame:
    """Train a language classifier on labelled resumes and flag every non-Russian resume."""
    resumes = read_input_parallelized(spark, data_dir, "resumes")
    return language_detector.flag_foreign_resumes(resumes, trained_before)


def meeting_continuation_model(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Backtest meeting predictions on the last four weeks, returning them with actual outcomes."""
    weekly = observed_weeks(read_input(spark, data_dir, "meetings"))
    cutoff = last_completed_week_end(run_date) - timedelta(weeks=ROLLING_WEEKS)
    return continuation.predict_continuation(weekly, cutoff)


def colleague_recommender(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    held_out_weeks: int = 13,
) -> DataFrame:
    """Recommend ten new colleagues to each employee, holding out the most recent weeks."""
    trained_before = run_date - timedelta(weeks=held_out_weeks)
    interactions = read_input(spark, data_dir, "interactions")
    return recommender.recommend_colleagues(interactions, trained_before)


def review_impression_model(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Train on the text of older reviews and predict an overall score for every usable comment."""
    trained_before = run_date - timedelta(days=DEFAULT_POLICY.lookback_days)
    reviews = read_input_parallelized(spark, data_dir, "course_reviews")
    return review_scores.predict_impressions(reviews, trained_before)


def course_description_writer(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Generate a short description of each course from its selected reviews."""
    reviews, catalog = read_inputs(spark, data_dir, "course_reviews", "course_catalog")
    selected_reviews = select_reviews(reviews, catalog, run_date, policy)
    return descriptions.generate_descriptions(selected_reviews, catalog)
