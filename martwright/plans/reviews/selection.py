"""Rules for selecting the reviews that represent each course.

A review is *usable* if it has a course id and at least ``min_chars`` characters, and *meaningful*
if it has at least ``meaningful_chars``. A course needs ``min_reviews`` meaningful reviews. Only its
recent reviews are selected, unless too few meaningful ones are recent, in which case the *fallback*
lifts the date limit. The *cap* keeps only the latest meaningful reviews; short ones are exempt.

Reviews can be heavily skewed by course, so no step shuffles a whole course into a single task.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from martwright.functions.columns import is_true
from martwright.functions.times import parse_time, time_literal
from martwright.operators.ranking import top_k
from martwright.operators.skew import HotKeys, salted_join

COURSE_KEY = ["object_id"]


@dataclass(frozen=True)
class SelectionPolicy:
    """Thresholds for review selection. Lengths are in code points, including whitespace."""

    min_chars: int = 7
    meaningful_chars: int = 50
    lookback_days: int = 150
    cap: int = 500
    min_reviews: int = 10

    def __post_init__(self) -> None:
        if min(self.cap, self.min_reviews) < 1 or self.lookback_days < 0:
            raise ValueError(
                f"the cap, the minimum and the lookback are out of range: {self}"
            )
        if self.meaningful_chars < self.min_chars:
            raise ValueError(
                f"a meaningful review must also be long enough to be usable: {self}"
            )

    def is_usable(self) -> Column:
        """Return whether a source row has a course id and a comment of at least ``min_chars``."""
        return col("object_id").isNotNull() & (char_length("comment") >= self.min_chars)

    def is_recent(self, run_date: date) -> Column:
        """Return whether ``review_dttm`` is within the lookback window; false if it is null."""
        cutoff = time_literal(run_date - timedelta(days=self.lookback_days))
        return is_true(col("review_dttm") >= cutoff)


DEFAULT_POLICY = SelectionPolicy()


def newest_first() -> list[Column]:
    """Return the review sort order: timestamp descending with nulls last, then id descending."""
    return [desc_nulls_last("review_dttm"), desc("response_id")]


def _recency_sort_key() -> Column:
    """Return a comparable key that is greater for reviews ranked earlier by ``newest_first``."""
    return struct("review_dttm", "response_id")


def with_review_attributes(reviews: DataFrame, policy: SelectionPolicy) -> DataFrame:
    """Add the ``review_dttm`` and ``is_meaningful`` columns."""
    return reviews.withColumns(
        {
            "review_dttm": parse_time("response_date"),
            "is_meaningful": char_length("comment") >= policy.meaningful_chars,
        }
    )


def usable_reviews(reviews: DataFrame, policy: SelectionPolicy) -> DataFrame:
    """Filter to usable reviews and add ``review_dttm`` and ``is_meaningful``."""
    return with_review_attributes(reviews.where(policy.is_usable()), policy)


def filter_written_before(reviews: DataFrame, run_date: date) -> DataFrame:
    """Return the reviews visible as of ``run_date``: those written before it, and undated ones."""
    return reviews.where(
        ~is_true(parse_time("response_date") >= time_literal(run_date))
    )


def get_latest_meaningful_reviews(usable_df: DataFrame, limit: int) -> DataFrame:
    """Return ids and timestamps of each course's latest meaningful reviews, ranked in ``rn_2``."""
    keys_df = usable_df.where("is_meaningful").select(
        *COURSE_KEY, "response_id", "review_dttm"
    )
    return top_k(keys_df, COURSE_KEY, newest_first(), limit, rank="rn_2")


def compute_course_rules(
    usable_df: DataFrame, run_date: date, policy: SelectionPolicy
) -> DataFrame:
    """Compute ``is_fallback`` and ``last_under_cap`` per course with enough meaningful reviews.

    Recent reviews rank first, so the minimum count, fallback and cap can all be evaluated from
    each course's top-k rows. Only ids and timestamps are shuffled.
    """
    return (
        get_latest_meaningful_reviews(usable_df, max(policy.cap, policy.min_reviews))
        .groupBy(*COURSE_KEY)
        .agg(
            count("*").alias("seen"),
            (count_if(policy.is_recent(run_date)) < policy.min_reviews).alias(
                "is_fallback"
            ),
            F.min(when(col("rn_2") <= policy.cap, _recency_sort_key())).alias(
                "last_under_cap"
            ),
        )
        .where(col("seen") >= policy.min_reviews)
        .drop("seen")
    )


def _is_too_old(run_date: date, policy: SelectionPolicy) -> Column:
    return ~col("is_fallback") & ~policy.is_recent(run_date)


def _is_over_cap() -> Column:
    return col("is_meaningful") & (_recency_sort_key() < col("last_under_cap"))


def select_from_usable(
    usable_df: DataFrame,
    catalog: DataFrame,
    run_date: date,
    policy: SelectionPolicy,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Apply the selection rules to usable reviews and join the course catalog columns."""
    courses = compute_course_rules(usable_df, run_date, policy).join(
        catalog, COURSE_KEY
    )
    return (
        salted_join(
            usable_df, courses, COURSE_KEY, spread_by=["response_id"], hot=hot_keys
        )
        .where(~_is_too_old(run_date, policy) & ~_is_over_cap())
        .drop("is_fallback", "last_under_cap")
    )


def select_reviews(
    reviews: DataFrame,
    catalog: DataFrame,
    run_date: date,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the selected reviews with their derived attributes and course catalog columns."""
    usable_df = usable_reviews(reviews, policy)
    return select_from_usable(
        usable_df, catalog, run_date, policy, HotKeys.of(reviews, COURSE_KEY)
    )


def with_outcome(
    reviews: DataFrame,
    catalog: DataFrame,
    run_date: date,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Add an ``outcome`` column: the first rule that rejects the review, or ``selected``."""
    rules = compute_course_rules(usable_reviews(reviews, policy), run_date, policy)
    courses = catalog.select(*COURSE_KEY, lit(True).alias("in_catalog")).join(
        rules, COURSE_KEY, "left"
    )
    outcome = (
        when(col("object_id").isNull(), "no_course")
        .when(col("comment").isNull(), "no_comment")
        .when(~policy.is_usable(), "too_short")
        .when(col("in_catalog").isNull(), "not_in_catalog")
        .when(col("is_fallback").isNull(), "small_course")
        .when(_is_too_old(run_date, policy), "too_old")
        .when(_is_over_cap(), "over_cap")
        .otherwise("selected")
    )
    enriched_df = with_review_attributes(reviews, policy)
    joined_df = salted_join(
        enriched_df, courses, COURSE_KEY, "left", spread_by=["response_id"]
    )
    return joined_df.select(*reviews.columns, outcome.alias("outcome"))


def cap_reviews_per_course(
    reviews: DataFrame, policy: SelectionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Apply only the cap to usable reviews. Short reviews are all kept, with ``rn_2`` set to 0."""
    usable_df = usable_reviews(reviews, policy)
    short_df = usable_df.where(~col("is_meaningful")).withColumn(
        "rn_2", lit(0).cast("bigint")
    )
    ranks = get_latest_meaningful_reviews(usable_df, policy.cap).select(
        "response_id", "rn_2"
    )
    return (
        usable_df.where("is_meaningful")
        .join(ranks, "response_id")
        .unionByName(short_df)
    )
