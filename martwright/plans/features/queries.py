"""Queries on the four feature tables in a data directory."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.wide import wide_join
from martwright.plans.defaults import RUN_DATE
from martwright.plans.features import marts, reports
from martwright.session import get_fixed_partition_count
from martwright.sources.inputs import compute_input_fingerprint, read_input, read_inputs
from martwright.sources.layout import names
from martwright.sources.schemas import (
    FEATURE_ATTRIBUTES,
    FEATURE_GROUPS,
    PAIR_KEY,
    PAIR_WEEK_KEY,
)
from martwright.sources.scratch import table_name
from martwright.sources.tables import partition_stats

# The first attribute of each feature group.
HEADLINE_ATTRIBUTES = ("meet_cnt", "like_cnt", "dept_cnt", "task_cnt")


def _write_base_partitioned_by_date(
    spark: SparkSession, data_dir: str, database: str | None
) -> DataFrame:
    base_df = read_input(spark, data_dir, "features_p12")
    target = table_name(spark, database, "features_p12_by_date")
    return marts.write_partitioned_by_date(
        base_df, target, "Base attributes of employee pairs, by week"
    )


def wide_feature_mart(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Publish the four feature groups as one wide table and return its attributes as arrays."""
    base_df, *group_dfs = read_inputs(spark, data_dir, *FEATURE_GROUPS)
    target = table_name(spark, database, "wide_features")
    mart_df = marts.publish_wide_mart(base_df, group_dfs, PAIR_WEEK_KEY, target)
    return mart_df.select(*PAIR_WEEK_KEY, "week_num", *reports.attribute_vectors())


def wide_feature_mart_staged(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Publish the wide mart in stages: write two staging tables, then join them year by year.

    Pass the ``loaded_at`` of an interrupted run to resume after its last completed step.
    """
    group_dfs = read_inputs(spark, data_dir, *FEATURE_GROUPS)
    target = table_name(spark, database, "wide_features_staged")
    mart_df = marts.publish_wide_mart_in_stages(
        [group_dfs[:2], group_dfs[2:]], target, loaded_at=loaded_at
    )
    vector_cols = reports.attribute_vectors()
    return mart_df.select(
        *PAIR_KEY, "week_num", *vector_cols, "t_changed_dttm", "report_dt"
    )


def bucketed_feature_join(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write each feature group bucketed by the join key, then join them without a shuffle."""
    base_df, *group_dfs = (
        marts.write_bucketed(
            read_input(spark, data_dir, name),
            PAIR_WEEK_KEY,
            table_name(spark, database, f"{name}_bucketed"),
            buckets or get_fixed_partition_count(spark),
            compute_input_fingerprint(spark, data_dir, name),
        )
        for name in FEATURE_GROUPS
    )
    wide_df = wide_join(base_df, group_dfs, PAIR_WEEK_KEY)
    return wide_df.select(*PAIR_WEEK_KEY, "week_num", *reports.attribute_vectors())


def wide_mart_period_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Reload the last four weeks of the wide mart, leaving older weeks unchanged.

    If the initial load has not completed, the mart is first loaded as of the previous week.
    """
    base_df, *group_dfs = read_inputs(spark, data_dir, *FEATURE_GROUPS)
    target = table_name(spark, database, "wide_features_by_date")
    if not marts.get_period_table(base_df, group_dfs, target).is_loaded():
        marts.reload_period(base_df, group_dfs, target, run_date - timedelta(weeks=1))
    mart_df = marts.reload_period(base_df, group_dfs, target, run_date)
    return mart_df.select(*PAIR_WEEK_KEY, *HEADLINE_ATTRIBUTES, "t_changed_dttm")


def extended_history(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Extend each pair's history of monthly meeting counts four weeks past its last row."""
    base_df = read_input(spark, data_dir, "features_p12")
    return reports.extend_history(base_df, ["meet_cnt_lm"], run_date)


def carried_attributes(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Forward-fill each pair's monthly counts for up to four missing weeks."""
    base_df = read_input(spark, data_dir, "features_p12")
    monthly_count_cols = [name for name in base_df.columns if name.endswith("_cnt_lm")]
    return reports.forward_fill_attributes(base_df, monthly_count_cols, run_date)


def feature_carry_forward(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Forward-fill all base attributes of each pair for up to four missing weeks."""
    base_df = read_input(spark, data_dir, "features_p12")
    filled_df = reports.forward_fill_attributes(
        base_df, names(FEATURE_ATTRIBUTES["features_p12"]), run_date
    )
    return filled_df.withColumnRenamed("source_dt", "carried_anchor_dt")


def staged_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per week whether the staged build would lose values that the direct build keeps."""
    group_dfs = read_inputs(
        spark, data_dir, "features_p12", "features_p4", "features_p5"
    )
    return reports.compute_staged_join_losses(*group_dfs)


def feature_year_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    start: date = date(2024, 1, 1),
    end: date = date(2025, 1, 1),
) -> DataFrame:
    """Write the base features partitioned by date and read a date range with partition pruning."""
    return marts.read_date_range(
        _write_base_partitioned_by_date(spark, data_dir, database), start, end
    )


def feature_partition_stats(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Write the base features partitioned by date; report rows, files and bytes per partition."""
    return partition_stats(
        _write_base_partitioned_by_date(spark, data_dir, database), "report_dt"
    )
