"""Run each streaming job over all available input in a data directory and return its output.

Without a ``checkpoint``, a job replays its input tables from the beginning. With one, it resumes
from its last position and reads only new files. The checkpoint must be a shared directory dedicated
to that job and ``database``. To run a job continuously, call its ``start_`` function with a
``StreamRun`` instead.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, datediff, lit
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.alphabet import ENGLISH_SHARE_THRESHOLD
from martwright.plans.defaults import RUN_DATE
from martwright.plans.features.queries import HEADLINE_ATTRIBUTES
from martwright.plans.resumes.search import DEFAULT_LANGUAGE_RULE, LanguageRule
from martwright.plans.reviews.selection import DEFAULT_POLICY, SelectionPolicy
from martwright.sources.feeds import follow, replay
from martwright.sources.inputs import read_input
from martwright.sources.schemas import FEATURE_GROUPS, PAIR_WEEK_KEY
from martwright.sources.scratch import new_scratch_path, table_name
from martwright.streaming import activity, features, resumes, reviews
from martwright.streaming.runner import StreamRun


@dataclass(frozen=True)
class _StreamJob:
    """A streaming job definition: its target table, start function and input tables."""

    table: str
    start: Callable[..., StreamingQuery]
    inputs: Sequence[str]

    def catch_up(
        self,
        spark: SparkSession,
        data_dir: str,
        database: str | None,
        checkpoint: str | None,
    ) -> DataFrame:
        if checkpoint and not database:
            raise ValueError(
                "a job can go on from a checkpoint only in a database that you name"
            )
        checkpoint_path = checkpoint or new_scratch_path(
            spark, f"progress-{self.table}"
        )
        run = StreamRun(table_name(spark, database, self.table), checkpoint_path)
        read_stream = partial(follow if checkpoint else replay, spark, data_dir)
        with ThreadPoolExecutor() as pool:
            streams = list(
                pool.map(inheritable_thread_target(spark)(read_stream), self.inputs)
            )
        query = self.start(*streams, run=run)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        spark.catalog.refreshTable(run.target)
        return spark.table(run.target)


def stream_weekly_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Update weekly pair facts from the interaction stream, handling duplicate and late rows."""
    job = _StreamJob(
        "live_weekly_facts", activity.start_weekly_rollup, ["interactions"]
    )
    return job.catch_up(spark, data_dir, database, checkpoint)


def stream_rolling_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Update the gap-filled rolling meetings mart as weekly facts arrive."""
    job = _StreamJob(
        "live_rolling_activity", activity.start_rolling_activity, ["meetings"]
    )
    return job.catch_up(spark, data_dir, database, checkpoint)


def stream_last_call(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    checkpoint: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Update each pair's latest call and return it with its age in days as of ``run_date``."""
    job = _StreamJob("live_last_calls", activity.start_last_calls, ["interactions"])
    calls_df = job.catch_up(spark, data_dir, database, checkpoint)
    return calls_df.withColumn(
        "days_after_last_call", datediff(lit(run_date), "last_call_dttm")
    )


def stream_expired_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    checkpoint: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Emit a notice whenever a pair is inactive for longer than the forward-fill limit."""
    start = partial(activity.start_lapse_notices, run_date=run_date)
    job = _StreamJob("live_lapse_notices", start, ["meetings"])
    return job.catch_up(spark, data_dir, database, checkpoint)


def stream_wide_features(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Build the wide mart from four independent streams and return one attribute from each."""
    job = _StreamJob("live_wide_features", features.start_wide_features, FEATURE_GROUPS)
    mart_df = job.catch_up(spark, data_dir, database, checkpoint)
    groups_present = bit_count("feeds_seen").alias("groups_present")
    return mart_df.select(*PAIR_WEEK_KEY, *HEADLINE_ATTRIBUTES, groups_present)


def stream_review_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    checkpoint: str | None = None,
    run_date: date = RUN_DATE,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Update each course's selected reviews as new reviews arrive."""
    catalog_df = read_input(spark, data_dir, "course_catalog")
    start = partial(
        reviews.start_review_selection,
        catalog=catalog_df,
        run_date=run_date,
        policy=policy,
    )
    job = _StreamJob("live_review_selection", start, ["course_reviews"])
    return job.catch_up(spark, data_dir, database, checkpoint)


def stream_resume_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    checkpoint: str | None = None,
    latin_share: float = ENGLISH_SHARE_THRESHOLD,
) -> DataFrame:
    """Ingest resumes as they are downloaded and return hourly counts by status."""
    start = partial(resumes.start_resume_intake, threshold=latin_share)
    job = _StreamJob("live_resume_intake", start, ["resume_downloads"])
    return job.catch_up(spark, data_dir, database, checkpoint)


def stream_resume_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    checkpoint: str | None = None,
    rule: LanguageRule = DEFAULT_LANGUAGE_RULE,
) -> DataFrame:
    """Update the filtered search table from separate streams of search hits and full resumes."""
    start = partial(resumes.start_resume_filter, rule=rule)
    job = _StreamJob("live_search_results", start, ["search_hits", "resume_downloads"])
    return job.catch_up(spark, data_dir, database, checkpoint).drop("hit_id")
