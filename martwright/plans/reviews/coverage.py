"""Count selected reviews for the current run, past months and alternative policies.

The totals derive from four counts per course, so individual reviews are never ranked or joined.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from martwright.functions.columns import is_true, alias_columns, sum_or_zero
from martwright.functions.times import month_start
from martwright.plans.reviews.selection import (
    COURSE_KEY,
    DEFAULT_POLICY,
    SelectionPolicy,
    usable_reviews,
)


@dataclass(frozen=True)
class _ReviewCounts:
    """A course's review counts by length and recency, and the selection results under a policy."""

    policy: SelectionPolicy
    meaningful: Column
    short: Column
    recent_meaningful: Column
    recent_short: Column

    @property
    def has_enough(self) -> Column:
        return self.meaningful >= self.policy.min_reviews

    @property
    def is_fallback(self) -> Column:
        return self.recent_meaningful < self.policy.min_reviews

    @property
    def selected(self) -> Column:
        cap = lit(self.policy.cap)
        return (
            when(~self.has_enough, 0)
            .when(self.is_fallback, least(self.meaningful, cap) + self.short)
            .otherwise(least(self.recent_meaningful, cap) + self.recent_short)
        )


def _count_column_names(policy: SelectionPolicy) -> tuple[str, str, str, str]:
    days = policy.lookback_days
    return "meaningful", "short", f"meaningful_{days}d", f"short_{days}d"


def _get_review_counts(policy: SelectionPolicy) -> _ReviewCounts:
    return _ReviewCounts(policy, *map(col, _count_column_names(policy)))


def _count_reviews_per_course(
    usable: DataFrame, run_date: date, policies: Sequence[SelectionPolicy]
) -> DataFrame:
    """Return one row per course with the columns that ``_ReviewCounts`` needs for each policy."""
    is_meaningful = col("is_meaningful")
    count_exprs = {}
    for policy in policies:
        is_recent = policy.is_recent(run_date)
        conditions = (
            is_meaningful,
            ~is_meaningful,
            is_meaningful & is_recent,
            ~is_meaningful & is_recent,
        )
        count_exprs |= dict(
            zip(_count_column_names(policy), map(count_if, conditions), strict=True)
        )
    return usable.groupBy(*COURSE_KEY).agg(*alias_columns(**count_exprs))


def summarize_selection(
    reviews: DataFrame,
    catalog: DataFrame,
    run_date: date,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the selection outcome and review counts for every course in either table."""
    course_counts = _count_reviews_per_course(
        usable_reviews(reviews, policy), run_date, [policy]
    )
    reviewed = (
        reviews.select(*COURSE_KEY)
        .dropna()
        .distinct()
        .join(course_counts, COURSE_KEY, "left")
    )
    courses = reviewed.join(
        catalog.select(*COURSE_KEY, lit(True).alias("listed")), COURSE_KEY, "full"
    )
    counts = _get_review_counts(policy)
    in_catalog = is_true(col("listed"))
    outcome = (
        when(~in_catalog, "not_in_catalog")
        .when(~counts.has_enough, "too_few")
        .when(counts.is_fallback, "fallback")
        .otherwise("recent")
    )
    return courses.fillna(0).select(
        col("object_id").alias("course_id"),
        (counts.meaningful + counts.short).alias("usable_reviews"),
        counts.meaningful.alias("meaningful_reviews"),
        counts.recent_meaningful.alias("recent_meaningful_reviews"),
        when(in_catalog, counts.selected).otherwise(0).alias("selected_reviews"),
        outcome.alias("outcome"),
    )


def compare_policies(
    reviews: DataFrame,
    catalog: DataFrame,
    run_date: date,
    lookbacks: Sequence[int] = (90, 150, 365),
    caps: Sequence[int] = (100, 500, 1000),
    minimums: Sequence[int] = (5, 10, 20),
    base_policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the mart size for every combination of limits in a single pass over the reviews."""
    policies = [
        replace(base_policy, lookback_days=lookback, cap=cap, min_reviews=minimum)
        for lookback, cap, minimum in product(lookbacks, caps, minimums)
    ]

    def aggregate_totals(policy: SelectionPolicy) -> Column:
        counts = _get_review_counts(policy)
        return struct(
            lit(policy.lookback_days).alias("lookback_days"),
            lit(policy.cap).alias("cap"),
            lit(policy.min_reviews).alias("min_reviews"),
            count_if(counts.has_enough).alias("courses"),
            count_if(counts.has_enough & counts.is_fallback).alias("fallback_courses"),
            sum_or_zero(counts.selected).alias("selected_reviews"),
        )

    lookback_policies = [
        replace(base_policy, lookback_days=lookback) for lookback in lookbacks
    ]
    return (
        _count_reviews_per_course(
            usable_reviews(reviews, base_policy), run_date, lookback_policies
        )
        .join(catalog, COURSE_KEY, "left_semi")
        .agg(array(*map(aggregate_totals, policies)).alias("policies"))
        .select(inline("policies"))
    )


def backfill_course_counts(
    reviews: DataFrame,
    catalog: DataFrame,
    first_run: date,
    last_run: date,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute per-course review counts for each first-of-month snapshot between two run dates.

    A review changes its course's counts twice: at the first run after it is written, and at the
    first run where it falls outside the lookback window. Cumulative sums of these deltas produce
    every snapshot in a single pass.
    """
    first_month, last_month = (lit(run.replace(day=1)) for run in (first_run, last_run))
    count_cols = _count_column_names(policy)

    def first_run_after(day: Column) -> Column:
        return greatest(add_months(month_start(day), 1), first_month)

    def build_delta(date_col: str, *amounts: Column) -> Column:
        return struct(
            *alias_columns(
                run_dt=col(date_col), **dict(zip(count_cols, amounts, strict=True))
            )
        )

    review_date = col("review_dttm").cast("date")
    is_meaningful = col("is_meaningful")
    cohorts = (
        usable_reviews(reviews, policy)
        .where(review_date < last_month)
        .groupBy(
            *COURSE_KEY,
            first_run_after(review_date).alias("enters"),
            first_run_after(date_add(review_date, policy.lookback_days)).alias("ages"),
        )
        .agg(
            count_if(is_meaningful).alias("long"),
            count_if(~is_meaningful).alias("brief"),
        )
        .join(catalog, COURSE_KEY, "left_semi")
    )
    n_meaningful = col("long")
    n_short = col("brief")
    zero = lit(0).cast("bigint")
    entry_delta = build_delta("enters", n_meaningful, n_short, n_meaningful, n_short)
    expiry_delta = build_delta("ages", zero, zero, -n_meaningful, -n_short)
    deltas = cohorts.select(*COURSE_KEY, inline(array(entry_delta, expiry_delta)))

    # The default window frame includes ties, so rows with the same run_dt share their totals.
    # Only the last tied row gets a non-empty validity range, which avoids duplicates.
    window = Window.partitionBy(*COURSE_KEY).orderBy("run_dt")
    valid_until = least(add_months(lead("run_dt").over(window), -1), last_month)
    running_totals = deltas.withColumns(
        {
            "until": valid_until,
            **{name: F.sum(name).over(window) for name in count_cols},
        }
    )
    counts = _get_review_counts(policy)
    return running_totals.where(
        counts.has_enough & (col("run_dt") <= col("until"))
    ).select(
        explode(sequence("run_dt", "until", expr("INTERVAL 1 MONTH"))).alias("run_dt"),
        col("object_id").alias("course_id"),
        counts.meaningful.alias("meaningful_reviews"),
        counts.recent_meaningful.alias("recent_meaningful_reviews"),
        counts.is_fallback.alias("is_fallback"),
        counts.selected.alias("selected_reviews"),
    )
