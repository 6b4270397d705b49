"""Tables built from the interaction log."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    least,
    lit,
    max_by,
    when,
)

from martwright.functions.columns import is_true, alias_columns
from martwright.functions.times import time_literal
from martwright.functions.weeks import (
    last_completed_week_end,
    week_ending,
    week_ordinal,
)
from martwright.operators.changes import get_changed_rows
from martwright.operators.series import (
    CARRY_WEEKS,
    ROLLING_WEEKS,
    fill_missing_weeks,
    history_window,
    aggregate_weekly,
    trailing_weeks_window,
)
from martwright.plans.contacts.log import (
    COUNTED_TYPES,
    deduplicate_interactions,
    build_weekly_rollup,
)
from martwright.plans.defaults import FIRST_WEEK
from martwright.sources.layout import Field, Layout
from martwright.sources.schemas import (
    PAIR_KEY,
    PAIR_FIELDS,
    PAIR_WEEK_KEY,
    REPORT_DT,
    WEEK_NUM,
)
from martwright.sources.scratch import materialize, materialize_with_metrics
from martwright.sources.tables import Table

CONTACT_FEATURES = Layout(
    "Weekly contact features of each pair, without gaps",
    (
        *PAIR_FIELDS,
        REPORT_DT,
        WEEK_NUM,
        *(
            Field(
                f"{label}_4w",
                "bigint",
                f"Interactions of type {type_name} in the last four weeks",
            )
            for type_name, label in COUNTED_TYPES.items()
        ),
        Field("total_4w", "bigint", "Interactions of any type in the last four weeks"),
        Field(
            "carried_total_4w",
            "bigint",
            "The total of the latest active week, if not too old",
        ),
        Field(
            "last_call_dttm", "timestamp_ntz", "Latest call up to the end of the week"
        ),
        Field("days_after_last_call", "int", "Days from that call to the report date"),
    ),
    partition_by="report_dt",
)

CONTACT_MART = replace(
    CONTACT_FEATURES,
    fields=(
        *CONTACT_FEATURES.fields,
        Field("run_dt", "date", "Run that last changed the row"),
    ),
)

WEEKLY_TOTALS = Layout(
    "Interactions of each pair and week, merged load by load",
    (
        *PAIR_FIELDS,
        REPORT_DT,
        Field("num_interactions", "bigint", "Interactions in the week"),
        Field(
            "last_interaction_dttm", "timestamp_ntz", "Latest interaction in the week"
        ),
        Field(
            "last_loaded_dttm",
            "timestamp_ntz",
            "Latest load that is counted in the row",
        ),
        Field(
            "merge_no", "int", "Merge that last changed the row; 0 for the first build"
        ),
        Field("added_interactions", "bigint", "Interactions that this merge added"),
    ),
    partition_by="report_dt",
)


def contact_features(
    interactions: DataFrame, run_date: date, first_week: date = FIRST_WEEK
) -> DataFrame:
    """Compute rolling counts, a forward-filled total and call recency per pair and week.

    Each pair's weekly series is gap-filled and continues until its values expire.
    """
    rolling = {f"{label}_4w": f"num_{label}" for label in COUNTED_TYPES.values()}
    rolling["total_4w"] = "num_interactions"
    cumulative_window = history_window(PAIR_KEY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = {
        "level": F.sum("num_interactions").over(
            trailing_weeks_window(PAIR_KEY, ROLLING_WEEKS)
        ),
        "last_call_dttm": F.max("max_call_dttm").over(cumulative_window),
    }
    weekly_df = build_weekly_rollup(interactions)
    dense_df = fill_missing_weeks(
        weekly_df,
        PAIR_KEY,
        rolling=rolling,
        held=forward_filled,
        tail=CARRY_WEEKS,
        until=run_date,
    )
    return dense_df.select(
        *PAIR_KEY,
        col("calend_dt").alias("report_dt"),
        week_ordinal("calend_dt", lit(first_week)).alias("week_num"),
        *(coalesce(name, lit(0)).alias(name) for name in rolling),
        when(col("idle_weeks") <= CARRY_WEEKS, col("level")).alias("carried_total_4w"),
        "last_call_dttm",
        datediff("calend_dt", "last_call_dttm").alias("days_after_last_call"),
    )


def publish_contact_features(
    interactions: DataFrame, target: str, run_date: date
) -> DataFrame:
    """Overwrite the contact feature mart, partitioned by week, and return its contents."""
    table = Table(interactions.sparkSession, target, CONTACT_FEATURES)
    table.overwrite(contact_features(interactions, run_date))
    return table.read()


def _get_active_pairs(
    interactions: DataFrame, last_run: date, **aggregates: Column
) -> DataFrame:
    """Return pairs that were unexpired at the last run or have had activity or loads since.

    ``aggregates`` are computed over the interactions that qualify a pair as active.
    """
    expiry_cutoff = last_completed_week_end(last_run) - timedelta(weeks=CARRY_WEEKS)
    is_unexpired = col("interaction_dttm") >= time_literal(
        expiry_cutoff + timedelta(days=1)
    )
    recent_df = interactions.where(
        is_unexpired | (col("loaded_dttm") >= time_literal(last_run))
    )
    if aggregates:
        return materialize(
            recent_df.groupBy(*PAIR_KEY).agg(*alias_columns(**aggregates)), "live-pairs"
        )
    return materialize(recent_df.select(*PAIR_KEY).distinct(), "live-pairs")


def extend_contact_features(
    interactions: DataFrame, target: str, run_date: date
) -> DataFrame:
    """Append the weeks that ended before ``run_date`` to the contact mart and return its contents.

    Only pairs that were unexpired at the last run, or have had activity or loads since, are
    computed. Each pair resumes after its own last stored week; existing rows are never updated.
    """
    table = Table(interactions.sparkSession, target, CONTACT_FEATURES.by_run())
    keys = list(PAIR_KEY)
    last_sunday = last_completed_week_end(run_date)

    def build_increment(last_run: date | None) -> DataFrame:
        if last_run is None:
            return contact_features(interactions, last_sunday)
        active_pairs = _get_active_pairs(interactions, last_run)
        existing_df, log_df = (
            df.join(active_pairs, keys, "left_semi")
            for df in (table.read(), interactions)
        )
        watermarks = existing_df.groupBy(keys).agg(
            F.max("report_dt").alias("stored_until")
        )
        features_df = contact_features(log_df, last_sunday).join(
            watermarks, keys, "left"
        )
        return features_df.where(~is_true(col("report_dt") <= col("stored_until")))

    table.append(run_date, build_increment)
    return table.read()


def _is_known_as_of(as_of_date: date) -> Column:
    """Return whether an interaction occurred and was loaded before the start of ``as_of_date``."""
    cutoff = time_literal(as_of_date)
    return (col("interaction_dttm") < cutoff) & (col("loaded_dttm") < cutoff)


def _compute_changed_rows(
    interactions: DataFrame, existing_df: DataFrame, last_run: date, run_date: date
) -> DataFrame:
    """Return the mart rows to insert or update since the last run.

    Only active pairs can change, and only from the week of their earliest new interaction or their
    latest previously known one, whichever is earlier. Older weeks are skipped in the comparison,
    unless the pair had expired: finding its latest known interaction would need another log scan.
    """
    keys = list(PAIR_KEY)
    event_time = col("interaction_dttm")
    is_known = _is_known_as_of(last_run)
    first_new = F.min(when(~is_known, event_time))
    last_known = F.max(when(is_known, event_time))
    first_affected_week = when(
        last_known.isNotNull(), week_ending(least(first_new, last_known))
    )
    active_pairs = _get_active_pairs(interactions, last_run, since=first_affected_week)
    log_df = materialize(interactions.join(active_pairs, keys, "left_semi"), "live-log")
    is_unaffected = is_true(col("report_dt") < col("since"))
    new_df, old_df = (
        df.join(active_pairs, keys).where(~is_unaffected).drop("since")
        for df in (contact_features(log_df, run_date), existing_df)
    )
    return get_changed_rows(new_df, old_df, PAIR_WEEK_KEY).select(
        *new_df.columns, "action"
    )


def refresh_contact_mart(
    interactions: DataFrame, target: str, run_date: date
) -> DataFrame:
    """Refresh the contact mart to match a full rebuild as of ``run_date`` and return its contents.

    The first run is a full load. Later runs insert new weeks and update those affected by
    late-arriving interactions, rewriting only partitions with updates and never deleting rows.
    A run is marked complete only after its rows and statistics are written; rerunning it, or an
    earlier run, is then a no-op.
    """
    table = Table(interactions.sparkSession, target, CONTACT_MART)
    known_df = interactions.where(_is_known_as_of(run_date))
    last_run = table.note("last_run") or ""
    if run_date.isoformat() > last_run:
        if last_run:
            table.resume_merge()
            changes_df = _compute_changed_rows(
                known_df, table.read(), date.fromisoformat(last_run), run_date
            )
            is_new = col("action") == "inserted"
            table.merge(
                changes_df.withColumn("run_dt", lit(run_date)), PAIR_WEEK_KEY, is_new
            )
        else:
            table.overwrite(
                contact_features(known_df, run_date).withColumn("run_dt", lit(run_date))
            )
        table.analyze()
        table.set_note("last_run", run_date.isoformat())
    return table.read()


def _aggregate_weekly_totals(interactions: DataFrame, merge_no: int) -> DataFrame:
    return aggregate_weekly(
        deduplicate_interactions(interactions, "loaded_dttm"),
        PAIR_KEY,
        "interaction_dttm",
        num_interactions=count("*"),
        added_interactions=count("*"),
        last_interaction_dttm=F.max("interaction_dttm"),
        last_loaded_dttm=F.max("loaded_dttm"),
    ).withColumn("merge_no", lit(merge_no))


def _combine_totals(totals: DataFrame) -> DataFrame:
    """Combine the totals from multiple merges into one row per pair and week."""
    max_columns = ("last_interaction_dttm", "last_loaded_dttm", "merge_no")
    return totals.groupBy(*PAIR_WEEK_KEY).agg(
        F.sum("num_interactions").alias("num_interactions"),
        max_by("added_interactions", "merge_no").alias("added_interactions"),
        *(F.max(name).alias(name) for name in max_columns),
    )


def build_weekly_totals(interactions: DataFrame, table: Table) -> None:
    """Build the weekly totals table from scratch."""
    table.overwrite(_aggregate_weekly_totals(interactions, merge_no=0))


def merge_new_interactions(interactions: DataFrame, table: Table) -> DataFrame:
    """Upsert newly loaded interactions, including late-arriving ones, into the weekly totals.

    The high-water mark comes from the table itself, so a repeated or restarted merge never
    double-counts, provided each load lands atomically. Returns every row with the count added by
    the latest merge and the resulting ``action``: inserted, updated or unchanged.
    """
    table.resume_merge()
    watermark, last_merge_no = (
        table.read().agg(F.max("last_loaded_dttm"), F.max("merge_no")).first()
    )
    if watermark is not None:
        interactions = interactions.where(col("loaded_dttm") > time_literal(watermark))
    merge_no = (last_merge_no or 0) + 1

    new_df, metrics = materialize_with_metrics(
        _aggregate_weekly_totals(interactions, merge_no), "new-totals", rows=count("*")
    )
    if metrics["rows"]:
        table.rewrite_partitions(
            _combine_totals(table.read_partitions_of(new_df).unionByName(new_df))
        )
    elif last_merge_no:
        merge_no = last_merge_no

    added = when(col("merge_no") == merge_no, col("added_interactions")).otherwise(0)
    action = (
        when(added == 0, "unchanged")
        .when(added == col("num_interactions"), "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        *PAIR_WEEK_KEY,
        "num_interactions",
        "last_interaction_dttm",
        added.alias("added_interactions"),
        action.alias("action"),
    )
