"""Streaming jobs for interactions and weekly meetings. Late-arriving rows are never dropped."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    inline,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.columns import is_true
from martwright.functions.weeks import add_weeks, week_ending
from martwright.operators.series import CARRY_WEEKS
from martwright.plans.activity.rolling import MEETING_ACTIVITY, RollingActivityConfig
from martwright.plans.contacts.log import (
    drop_incomplete_rows,
    deduplicate_interactions,
    is_call,
    build_weekly_rollup,
)
from martwright.sources.layout import Field, Layout, infer_fields, sql_string
from martwright.sources.schemas import PAIR_KEY, PAIR_FIELDS, PAIR_WEEK_KEY, REPORT_DT
from martwright.streaming.runner import StreamRun, deduplicate_within_arrow_batches
from martwright.streaming.sinks import (
    BatchLog,
    LiveTable,
    AggregateTable,
    build_pushdown_filter,
)

WEEKLY_FACTS = Layout(
    "Interactions of each pair and week",
    (
        *PAIR_FIELDS,
        REPORT_DT,
        Field("num_interactions", "bigint", "Interactions of any type"),
        Field("num_meetings", "bigint", "Meetings"),
        Field("num_calls", "bigint", "Calls"),
        Field("max_call_dttm", "timestamp_ntz", "Latest call of the week"),
    ),
)

LAST_CALLS = Layout(
    "The latest call of each pair",
    (
        *PAIR_FIELDS,
        Field("last_call_id", "bigint", "The call's interaction id"),
        Field("last_call_dttm", "timestamp_ntz", "When the call took place"),
        Field("last_duration_sec", "int", "Length of the call in seconds"),
    ),
)

INACTIVITY_GAPS = Layout(
    "Silences of a pair that outlast its carried values",
    (
        *PAIR_FIELDS,
        Field("last_active_dt", "date", "Last observed week before the silence"),
        Field("lapsed_dt", "date", "First week into which no value is carried"),
        Field("returned_dt", "date", "Next observed week, if there is one yet"),
    ),
)


def start_weekly_rollup(interactions: DataFrame, run: StreamRun) -> StreamingQuery:
    """Maintain weekly facts per pair, deduplicating interactions regardless of arrival time.

    The only state is the set of IDs seen so far. Each micro-batch aggregates its new interactions
    and merges the results into the table.
    """
    merge_functions = {
        "num_interactions": "sum",
        "num_meetings": "sum",
        "num_calls": "sum",
        "max_call_dttm": "max",
    }
    sink = AggregateTable(
        run.target, WEEKLY_FACTS, PAIR_WEEK_KEY, combine=merge_functions
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.apply(
            build_weekly_rollup(batch_df, only=merge_functions, has_repeats=False),
            batch_id,
        )

    pre_deduplicated_df = deduplicate_within_arrow_batches(
        interactions.drop("loaded_dttm", "duration_sec"), "interaction_id"
    )
    return run.start(
        deduplicate_interactions(pre_deduplicated_df, "interaction_type"), process_batch
    )


def start_last_calls(interactions: DataFrame, run: StreamRun) -> StreamingQuery:
    """Maintain the latest call per pair. State is one row per pair; duplicates have no effect."""
    call_struct = struct(
        col("interaction_dttm").alias("last_call_dttm"),
        col("interaction_id").alias("last_call_id"),
        col("duration_sec").alias("last_duration_sec"),
    )
    calls_df = drop_incomplete_rows(interactions).where(is_call())
    latest_df = calls_df.groupBy(*PAIR_KEY).agg(F.max(call_struct).alias("call"))
    return run.start(
        latest_df.select(*PAIR_KEY, "call.*"),
        LiveTable(run.target, LAST_CALLS, PAIR_KEY).apply,
    )


def start_rolling_activity(
    facts: DataFrame, run: StreamRun, mart: RollingActivityConfig = MEETING_ACTIVITY
) -> StreamingQuery:
    """Maintain the gap-filled rolling mart, recomputing the weeks affected by late-arriving facts.

    Each micro-batch appends its weekly sums to a log table. Its keys are then re-aggregated from
    the log, and only the affected mart rows are upserted.
    """
    keys = list(mart.keys)
    log_layout = Layout(
        "Weekly sums of each batch", infer_fields(mart.weekly(facts)), sort_by=keys
    )
    log_table = BatchLog(f"{run.target}_facts", log_layout)
    sink = LiveTable(run.target, mart.layout(facts), mart.row_key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys_df = log_table.append(mart.weekly(batch_df), batch_id).select(keys)
        log_df = log_table.through(batch_df.sparkSession, batch_id).where(
            build_pushdown_filter(batch_keys_df, keys[0])
        )
        history_df = log_df.join(batch_keys_df, keys, "left_semi")
        weekly_df = mart.weekly(history_df, _new=F.max("batch_id") == batch_id)
        sink.apply(mart.affected_rows(weekly_df, "_new"), batch_id)

    return run.start(facts.select(*keys, "report_dt", mart.measure), process_batch)


def start_lapse_notices(
    meetings: DataFrame,
    run: StreamRun,
    run_date: date | None = None,
    carry: int = CARRY_WEEKS,
) -> StreamingQuery:
    """Maintain a notice for each inactivity gap longer than ``carry`` weeks.

    Late-arriving rows update or retract notices. The state is each pair's set of observed weeks.
    No input row will trigger the notice for an ongoing gap, so notices are written in advance to
    ``<target>_scheduled``. The target is a view of those whose week ended before ``run_date``,
    which defaults to the current date at query time.
    """
    weeks = col("weeks")
    gaps = transform(
        weeks,
        lambda week, index: struct(
            week.alias("last_active_dt"),
            add_weeks(week, carry + 1).alias("lapsed_dt"),
            get(weeks, index + 1).alias("returned_dt"),
        ),
    )
    notices_df = (
        meetings.dropna(subset=list(PAIR_WEEK_KEY))
        .groupBy(*PAIR_KEY)
        .agg(sort_array(collect_set(week_ending("report_dt"))).alias("weeks"))
        .select(*PAIR_KEY, inline(gaps))
        .where(~is_true(col("returned_dt") <= col("lapsed_dt")))
    )
    scheduled_table = LiveTable(f"{run.target}_scheduled", INACTIVITY_GAPS, PAIR_KEY)
    as_of_date_sql = f"DATE '{run_date}'" if run_date else "current_date()"

    def create_view(spark: SparkSession) -> None:
        spark.sql(
            f"CREATE OR REPLACE VIEW {run.target} COMMENT {sql_string(INACTIVITY_GAPS.comment)} AS "
            f"SELECT * FROM {scheduled_table.name} WHERE lapsed_dt < {as_of_date_sql}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scheduled_table.apply(batch_df, batch_id)
        create_view(batch_df.sparkSession)

    # Recreate the view at startup: a later run date can make notices due even with no new batch.
    if meetings.sparkSession.catalog.tableExists(scheduled_table.name):
        create_view(meetings.sparkSession)
    return run.start(notices_df, process_batch)
