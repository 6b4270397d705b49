"""Queries on the ``interactions`` table in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.times import time_literal
from martwright.functions.weeks import ReportingPeriod
from martwright.plans.contacts import log, marts, network, reach
from martwright.plans.defaults import RUN_DATE
from martwright.sources.inputs import read_input
from martwright.sources.scratch import table_name
from martwright.sources.tables import Table


def _read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "interactions")


def weekly_interaction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw interaction log into weekly facts per pair."""
    return log.build_weekly_rollup(_read_interactions(spark, data_dir))


def weekly_facts_late_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert newly loaded interactions, including late-arriving ones, into the weekly totals.

    If the table does not exist, it is first built from data loaded up to a week before the run.
    """
    interactions = _read_interactions(spark, data_dir)
    table = Table(
        spark, table_name(spark, database, "weekly_totals"), marts.WEEKLY_TOTALS
    )
    if not table.is_loaded():
        load_cutoff = time_literal(run_date - timedelta(weeks=1))
        marts.build_weekly_totals(
            interactions.where(col("loaded_dttm") < load_cutoff), table
        )
    return marts.merge_new_interactions(interactions, table)


def contact_feature_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish a gap-free weekly mart of four-week counts, forward-filled total and call recency."""
    target = table_name(spark, database, "contact_features")
    return marts.publish_contact_features(
        _read_interactions(spark, data_dir), target, run_date
    )


def contact_feature_weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    run_date: date = RUN_DATE,
    catch_up_weeks: int = 2,
) -> DataFrame:
    """Append a week to the contact mart, after backfilling missed runs from previous weeks."""
    interactions = _read_interactions(spark, data_dir)
    target = table_name(spark, database, "contact_features_by_run")
    for weeks_ago in range(catch_up_weeks, 0, -1):
        marts.extend_contact_features(
            interactions, target, run_date - timedelta(weeks=weeks_ago)
        )
    return marts.extend_contact_features(interactions, target, run_date).drop("run_dt")


def contact_mart_weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    run_date: date = RUN_DATE,
    catch_up_weeks: int = 2,
) -> DataFrame:
    """Add a week to the contact mart and update rows affected by late-arriving interactions.

    Missed runs from previous weeks are backfilled first.
    """
    interactions = _read_interactions(spark, data_dir)
    target = table_name(spark, database, "contact_mart")
    for weeks_ago in range(catch_up_weeks, 0, -1):
        marts.refresh_contact_mart(
            interactions, target, run_date - timedelta(weeks=weeks_ago)
        )
    return marts.refresh_contact_mart(interactions, target, run_date)


def features_at_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each interaction to its pair's weekly features as of the interaction time."""
    features = read_input(spark, data_dir, "features_p12")
    interactions = _read_interactions(spark, data_dir)
    return reach.join_point_in_time_features(
        interactions, features, "meet_cnt_lm", "call_cnt_lm"
    )


def employee_rolling_contacts(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each employee's distinct and new contacts over rolling four-week windows."""
    return reach.count_rolling_contacts(_read_interactions(spark, data_dir), run_date)


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate distinct counts of active employees and pairs over rolling four-week windows."""
    return reach.estimate_rolling_reach(_read_interactions(spark, data_dir), run_date)


def top_contacts_per_employee(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank each employee's ten most frequent contacts in the last four completed weeks."""
    return reach.rank_top_contacts(
        _read_interactions(spark, data_dir), ReportingPeriod.before(run_date)
    )


def shared_contact_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten new contacts for each employee, ranked by number of shared contacts."""
    return network.suggest_contacts(_read_interactions(spark, data_dir))


def contact_groups(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find connected components of the mutual-contact graph for the last four completed weeks."""
    return network.groups(
        _read_interactions(spark, data_dir), ReportingPeriod.before(run_date)
    )


def contact_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's PageRank centrality in the contact network."""
    return network.compute_influence_scores(_read_interactions(spark, data_dir))


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the contact network, weighting edges by interaction count."""
    return network.circles(_read_interactions(spark, data_dir))
