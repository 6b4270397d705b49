"""Queries that validate and profile the tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from martwright.operators import profiling
from martwright.plans.features.marts import cast_report_date
from martwright.plans.quality import checks
from martwright.sources.inputs import read_input, read_inputs
from martwright.sources.layout import names
from martwright.sources.schemas import FEATURE_ATTRIBUTES, FEATURE_GROUPS, PAIR_WEEK_KEY
from martwright.sources.scratch import table_name
from martwright.sources.tables import Table

# The (table, column) pairs that the marts use as join, grouping or ranking keys.
_KEY_COLUMNS = (
    ("interactions", "user_id"),
    ("interactions", "object_id"),
    ("course_reviews", "object_id"),
    ("search_hits", "vacancy_code"),
)


def meetings_validation(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Quarantine weekly facts with a null or duplicate key, non-Sunday date or invalid count."""
    target = table_name(spark, database, "meetings_quarantine")
    invalid_df = checks.find_invalid_meetings(read_input(spark, data_dir, "meetings"))
    return Table(spark, target, checks.MEETINGS_QUARANTINE).quarantine(invalid_df)


def review_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid timestamps, unmatched courses, unusable comments and duplicates per month."""
    return checks.audit_reviews(
        *read_inputs(spark, data_dir, "course_reviews", "course_catalog")
    )


def weekly_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each weekly table's rows and its null, duplicate, missing and extra keys."""
    weekly_tables = (*FEATURE_GROUPS, "meetings", "weekly_calls")
    dfs_by_table = {
        name: cast_report_date(read_input(spark, data_dir, name))
        for name in weekly_tables
    }
    return profiling.audit_keys(dfs_by_table, PAIR_WEEK_KEY, base=FEATURE_GROUPS[0])


def review_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and distinct counts and text lengths for each column of the reviews."""
    return profiling.compute_column_stats(read_input(spark, data_dir, "course_reviews"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of every feature attribute by year, to detect drift."""
    profile_dfs = []
    for group, attributes in FEATURE_ATTRIBUTES.items():
        group_df = read_input(spark, data_dir, group).withColumn(
            "report_year", year("report_dt")
        )
        profile_dfs.append(
            profiling.profile_quantiles(group_df, names(attributes), by="report_year")
        )
    return reduce(DataFrame.unionByName, profile_dfs)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the employee, course and vacancy keys that occur in at least 1% of a table's rows."""
    hot_key_dfs = [
        profiling.find_heavy_hitters(read_input(spark, data_dir, table), column).select(
            lit(f"{table}.{column}").alias("key_column"), "*"
        )
        for table, column in _KEY_COLUMNS
    ]
    return reduce(DataFrame.unionByName, hot_key_dfs)
