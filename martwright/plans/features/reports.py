"""Reports derived from the feature groups and the wide mart."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, lit, struct, when

from martwright.functions.columns import sum_or_zero
from martwright.operators.series import CARRY_WEEKS, fill_missing_weeks
from martwright.plans.features.marts import cast_report_date
from martwright.sources.schemas import (
    FEATURE_ATTRIBUTES,
    FEATURE_MEASURES,
    PAIR_KEY,
    PAIR_WEEK_KEY,
)


def attribute_vectors() -> list[Column]:
    """Return one array column per measure (e.g. ``cnt_values``) with an element per channel."""
    attributes = [
        field.name for group in FEATURE_ATTRIBUTES.values() for field in group
    ]
    return [
        array(
            *(name for name in attributes if name.partition("_")[2] == measure.name)
        ).alias(f"{measure.name}_values")
        for measure in FEATURE_MEASURES
    ]


def extend_history(
    features_df: DataFrame,
    attributes: Sequence[str],
    run_date: date,
    extra_weeks: int = CARRY_WEEKS,
) -> DataFrame:
    """Add each pair's missing weeks and extend its history past the last row, up to the run date.

    The extra weeks allow even a single-row history to be forward-filled.
    """
    series_df = cast_report_date(features_df).select(*PAIR_WEEK_KEY, *attributes)
    return fill_missing_weeks(
        series_df, PAIR_KEY, tail=extra_weeks, until=run_date
    ).drop("idle_weeks")


def forward_fill_attributes(
    features_df: DataFrame,
    attributes: Sequence[str],
    run_date: date,
    max_weeks: int = CARRY_WEEKS,
) -> DataFrame:
    """Extend the history and forward-fill attributes for up to ``max_weeks`` missing weeks.

    ``source_dt`` is the week the values come from. Beyond the limit, it and all attributes are
    null. A null in a source row is forward-filled like any other value.
    """
    series_df = cast_report_date(features_df).select(*PAIR_WEEK_KEY, *attributes)
    fill_cols = {"_values": struct(col("report_dt").alias("source_dt"), *attributes)}
    filled_df = fill_missing_weeks(
        series_df, PAIR_KEY, held=fill_cols, tail=max_weeks, until=run_date
    )
    capped_df = filled_df.withColumn(
        "_values", when(col("idle_weeks") <= max_weeks, col("_values"))
    )
    return capped_df.select(*PAIR_KEY, "calend_dt", "_values.*")


def compute_staged_join_losses(
    base_df: DataFrame,
    bridge_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str] = PAIR_WEEK_KEY,
) -> DataFrame:
    """Count keys and values lost per week by joining ``right_df`` to the base via ``bridge_df``.

    A key is lost if it is in ``base_df`` and ``right_df`` but not in ``bridge_df``. Non-null
    attributes are counted before the joins, so the attribute columns are not shuffled.
    """
    keys = list(keys)
    non_null_flags = [
        col(name).isNotNull().cast("int")
        for name in right_df.columns
        if name not in keys
    ]
    unmatched_df = right_df.select(
        *keys, reduce(add, non_null_flags, lit(0)).alias("value_count")
    ).join(bridge_df.select(*keys), keys, "left_anti")
    return (
        cast_report_date(base_df.select(*keys).join(unmatched_df, keys, "left"))
        .groupBy("report_dt")
        .agg(
            count("*").alias("base_rows"),
            count("value_count").alias("lost_keys"),
            sum_or_zero("value_count").alias("lost_values"),
        )
        .withColumn("builds_agree", col("lost_values") == 0)
    )
