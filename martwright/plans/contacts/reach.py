"""Whom employees reach: distinct contacts over time, closest colleagues, features at contact."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    row_number,
    xxhash64,
)

from martwright.functions.columns import is_true
from martwright.functions.weeks import (
    DAYS_PER_WEEK,
    ReportingPeriod,
    add_weeks,
    sundays,
)
from martwright.operators.asof import as_of_join
from martwright.operators.profiling import HLL_LOG_BUCKETS, task_shard
from martwright.operators.ranking import top_k
from martwright.operators.series import (
    CARRY_WEEKS,
    ROLLING_WEEKS,
    history_window,
    aggregate_weekly,
)
from martwright.operators.skew import HotKeys
from martwright.plans.contacts.log import (
    drop_incomplete_rows,
    deduplicate_interactions,
    is_not_self_interaction,
)
from martwright.sources.schemas import PAIR_KEY


def _explode_rolling_windows(until: date) -> Column:
    """One row per Sunday, up to ``until``, whose rolling span contains this row's week."""
    last = least(add_weeks("report_dt", ROLLING_WEEKS - 1), lit(until))
    return explode(sundays("report_dt", last))


def count_rolling_contacts(interactions: DataFrame, run_date: date) -> DataFrame:
    """Each employee's interactions, distinct contacts and new contacts per rolling span, exactly.

    A colleague is counted by the last of their weeks in the span, and is new by their first week
    ever. That turns both distinct counts into plain sums, which combine before the shuffle.
    """
    weekly = aggregate_weekly(
        deduplicate_interactions(interactions.where(is_not_self_interaction())),
        PAIR_KEY,
        "interaction_dttm",
        interactions=count("*"),
    )
    neighbours = {
        "is_first": row_number().over(history_window(PAIR_KEY)) == 1,
        "next_dt": lead("report_dt").over(history_window(PAIR_KEY)),
    }
    return (
        weekly.withColumns(neighbours)
        .withColumn("report_dt", _explode_rolling_windows(run_date))
        .groupBy("user_id", "report_dt")
        .agg(
            F.sum("interactions").alias("interactions_4w"),
            count_if(~is_true(col("next_dt") <= col("report_dt"))).alias("contacts_4w"),
            count_if("is_first").alias("new_contacts_4w"),
        )
    )


def estimate_rolling_reach(interactions: DataFrame, run_date: date) -> DataFrame:
    """Estimate the distinct employees on each side, and the pairs, in every rolling span.

    The log is sketched once by week and only sketches are shuffled. A sketch ignores repeats, so
    the log need not be deduplicated.
    """
    counted = {
        "users_4w": "user_id",
        "objects_4w": "object_id",
        "pairs_4w": xxhash64(*PAIR_KEY),
    }
    sketches = {
        name: hll_sketch_agg(value, HLL_LOG_BUCKETS) for name, value in counted.items()
    }
    sharded = drop_incomplete_rows(interactions).withColumn("shard", task_shard())
    return (
        aggregate_weekly(sharded, ["shard"], "interaction_dttm", **sketches)
        .withColumn("report_dt", _explode_rolling_windows(run_date))
        .groupBy("report_dt")
        .agg(
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in counted)
        )
    )


def rank_top_contacts(
    interactions: DataFrame, period: ReportingPeriod, k: int = 10
) -> DataFrame:
    """Each employee's ``k`` most frequent contacts, their share, and the contacts returned."""
    used = interactions.where(
        period.contains("interaction_dttm") & is_not_self_interaction()
    )
    pairs = (
        deduplicate_interactions(used)
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("num_interactions"),
            F.max("interaction_dttm").alias("latest"),
        )
    )
    order = [desc("num_interactions"), desc("latest"), asc("object_id")]
    totals = pairs.groupBy("user_id").agg(F.sum("num_interactions").alias("total"))
    returned = pairs.select("object_id", "user_id", "num_interactions").toDF(
        *PAIR_KEY, "returned"
    )
    return (
        top_k(pairs, ["user_id"], order, k, rank="contact_rank")
        .join(totals, "user_id")
        .join(returned, list(PAIR_KEY), "left")
        .select(
            *PAIR_KEY,
            "contact_rank",
            "num_interactions",
            (col("num_interactions") / col("total")).alias("share"),
            coalesce("returned", lit(0)).alias("reverse_interactions"),
        )
    )


def join_point_in_time_features(
    interactions: DataFrame, features: DataFrame, *attributes: str
) -> DataFrame:
    """Each interaction with its pair's attributes of the newest week that was over by then.

    A week's values serve the next week and are carried through at most ``CARRY_WEEKS`` more.
    """
    feature_dt = col("report_dt").cast("date").alias("feature_dt")
    return as_of_join(
        deduplicate_interactions(interactions),
        features.select(*PAIR_KEY, feature_dt, *attributes),
        PAIR_KEY,
        event_time="interaction_dttm",
        snapshot_date="feature_dt",
        max_age_days=(CARRY_WEEKS + 1) * DAYS_PER_WEEK,
        spread_by=["interaction_id"],
        hot=HotKeys.of(interactions, PAIR_KEY),
    )
