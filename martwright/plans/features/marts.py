"""Build the wide mart in a single statement, in stages, or incrementally for the latest weeks."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.functions.times import in_range, load_timestamp
from martwright.functions.weeks import ReportingPeriod
from martwright.operators.wide import (
    SHARDED_JOIN_SETTINGS,
    DateShards,
    wide_join,
    build_year_filters,
)
from martwright.session import scoped_settings
from martwright.sources.layout import Layout, infer_fields
from martwright.sources.schemas import PAIR_WEEK_KEY, REPORT_DT
from martwright.sources.tables import Table

_COLUMN_COMMENTS = {"t_changed_dttm": "Load that wrote the row"}
_MART_COMMENT = "Weekly attributes of employee pairs, all groups side by side"


def cast_report_date(df: DataFrame) -> DataFrame:
    """Cast ``report_dt`` to a date."""
    return df.withColumn("report_dt", col("report_dt").cast("date"))


def _date_partitioned_layout(df: DataFrame, comment: str) -> Layout:
    fields = [*infer_fields(df.drop("report_dt"), _COLUMN_COMMENTS), REPORT_DT]
    return Layout(comment, fields, partition_by="report_dt")


def _sharded_table(df: DataFrame, name: str, comment: str) -> Table:
    """Return a date-partitioned table for data already repartitioned by ``DateShards.join``."""
    return Table(
        df.sparkSession, name, _date_partitioned_layout(df, comment), rebalance=False
    )


def write_partitioned_by_date(df: DataFrame, target: str, comment: str) -> DataFrame:
    """Overwrite the target table, partitioned by report date, and return its contents."""
    table = Table(df.sparkSession, target, _date_partitioned_layout(df, comment))
    table.overwrite(df)
    return table.read()


def read_date_range(df: DataFrame, start: date, end: date) -> DataFrame:
    """Filter a date-partitioned table from ``start`` (inclusive) to ``end`` (exclusive)."""
    return df.where(in_range("report_dt", start, end))


def publish_wide_mart(
    base: DataFrame, groups: Sequence[DataFrame], keys: Sequence[str], target: str
) -> DataFrame:
    """Join all feature groups to the base in one statement, then publish and return the result."""
    wide_df = wide_join(base, groups, keys)
    return Table(
        base.sparkSession, target, Layout(_MART_COMMENT, infer_fields(wide_df))
    ).publish(wide_df)


def write_bucketed(
    group: DataFrame, keys: Sequence[str], target: str, buckets: int, version: str
) -> DataFrame:
    """Write a feature group bucketed and sorted by key, unless this ``version`` is already stored.

    ``wide_join`` needs no shuffle for groups with the same bucket count, so each group is shuffled
    only when it changes, rather than whenever any group changes.
    """
    layout = Layout(
        "A group of attributes", infer_fields(group), sort_by=keys, buckets=buckets
    )
    table = Table(group.sparkSession, target, layout)

    def load() -> None:
        table.drop()
        table.overwrite(group)

    table.once(
        sha256(f"{version} {layout.definition()}".encode()).hexdigest(), "source", load
    )
    return table.read()


def publish_wide_mart_in_stages(
    halves: Sequence[Sequence[DataFrame]],
    target: str,
    keys: Sequence[str] = PAIR_WEEK_KEY,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Join each half into a date-partitioned staging table, then join the halves year by year.

    Each statement processes at most one half's columns or one calendar year of rows. The first
    table in a half is its base, so the half's other features are lost for keys missing from that
    table; ``reports.compute_staged_join_losses`` reports such losses.

    The staging tables are bucketed identically, so every feature is shuffled only once: each year
    is joined and written without a shuffle.

    Each year overwrites its own partitions, so a restart neither loses nor duplicates data. A
    restart with the same ``loaded_at`` also skips completed halves and years; with any other
    value, the run starts from empty tables.
    """
    loaded_at = loaded_at or datetime.now()
    run_id = loaded_at.isoformat()
    audit_columns = {"t_changed_dttm": load_timestamp(loaded_at)}
    # Each half has the same keys as its base, so the bases alone determine dates and file sizes.
    shards = DateShards.as_buckets([base for base, *_ in halves], "report_dt")
    bucket_spec = {"sort_by": shards.hashed_keys(keys), "buckets": shards.most}

    def stage_half(index: int, base: DataFrame, *groups: DataFrame) -> DataFrame:
        joined_df = shards.join(base, groups, keys)
        layout = replace(
            _date_partitioned_layout(joined_df, "Some groups, joined in advance"),
            **bucket_spec,
        )
        staging_table = Table(
            joined_df.sparkSession, f"{target}_half_{index}", layout, rebalance=False
        )
        staging_table.once(run_id, "joined", partial(staging_table.publish, joined_df))
        return staging_table.read()

    with scoped_settings(halves[0][0].sparkSession, SHARDED_JOIN_SETTINGS):
        first, *others = (
            stage_half(index, *half) for index, half in enumerate(halves, start=1)
        )
        schema_df = wide_join(first, others, keys).withColumns(audit_columns)
        mart = _sharded_table(schema_df, target, _MART_COMMENT)
        mart.once(run_id, "created", mart.recreate)
        for year, in_year in build_year_filters("report_dt", shards.counts).items():
            year_df = wide_join(
                first.where(in_year), [half.where(in_year) for half in others], keys
            )
            load = partial(
                mart.overwrite_partitions, year_df.withColumns(audit_columns)
            )
            mart.once(run_id, f"year_{year}", load)
        mart.mark_loaded()
        mart.analyze()
    return mart.read()


def get_period_table(
    base: DataFrame,
    groups: Sequence[DataFrame],
    target: str,
    keys: Sequence[str] = PAIR_WEEK_KEY,
) -> Table:
    """Return the table maintained by ``reload_period``."""
    schema_df = wide_join(base, groups, keys).withColumn(
        "t_changed_dttm", load_timestamp(None)
    )
    return _sharded_table(schema_df, target, _MART_COMMENT)


def reload_period(
    base: DataFrame,
    groups: Sequence[DataFrame],
    target: str,
    run_date: date,
    weeks: int = 4,
    keys: Sequence[str] = PAIR_WEEK_KEY,
) -> DataFrame:
    """Rebuild the mart's latest completed weeks and return its full contents.

    Rebuilt rows get the run date as their load timestamp. Older partitions are left unchanged. If
    the mart has not been fully loaded yet, all completed weeks are loaded instead.
    """
    period = ReportingPeriod.before(run_date, weeks)
    audit_columns = {"t_changed_dttm": load_timestamp(run_date)}
    mart = get_period_table(base, groups, target, keys)
    is_reload = mart.is_loaded()
    is_completed_week = col("report_dt") < period.last_sunday + timedelta(days=1)
    load_filter = period.contains("report_dt") if is_reload else is_completed_week

    base, *groups = (df.where(load_filter) for df in (base, *groups))
    wide_df = (
        DateShards.of([base, *groups], "report_dt")
        .join(base, groups, keys)
        .withColumns(audit_columns)
    )
    with scoped_settings(mart.spark, SHARDED_JOIN_SETTINGS):
        if is_reload:
            mart.overwrite_partitions(wide_df)
            mart.drop_partitions(
                set(period.sundays) - mart.partitions_of(cast_report_date(base))
            )
        else:
            mart.overwrite(wide_df)
    return mart.read()
