"""Streaming jobs for downloaded resumes and search hits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.alphabet import ENGLISH_SHARE_THRESHOLD
from martwright.functions.columns import alias_columns
from martwright.functions.times import hour_start
from martwright.operators.skew import HotKeys
from martwright.plans.resumes.language import with_status
from martwright.plans.resumes.payloads import TEXT_FIELDS, is_readable, parse_downloads
from martwright.plans.resumes.search import (
    HIT_COLUMNS,
    SEARCH_TABLE,
    DEFAULT_LANGUAGE_RULE,
    LanguageRule,
    failed_columns,
    get_allowed_hits,
    get_rejected_by_rule,
)
from martwright.plans.resumes.store import DOWNLOADED_RESUMES, UNREADABLE_DOWNLOADS
from martwright.sources.layout import Field, Layout, names
from martwright.streaming.runner import StreamRun, cached, tagged_union
from martwright.streaming.sinks import BatchLog, LiveTable, build_pushdown_filter

HOURLY_INTAKE = Layout(
    "Downloads per hour, by outcome",
    (
        Field("hour_start", "timestamp_ntz", "Beginning of the hour"),
        Field("downloads", "bigint", "All downloads"),
        Field("accepted", "bigint", "Readable resumes that are not English"),
        Field("english", "bigint", "Readable English resumes"),
        Field("errors", "bigint", "Unreadable payloads"),
    ),
)

LIVE_SEARCH_TABLE = Layout(
    SEARCH_TABLE.comment,
    (
        *SEARCH_TABLE.fields,
        Field("hit_id", "binary", "Digest of the hit as it was delivered"),
    ),
    # Cluster by vacancy for data skipping: batches only re-read hits for restricted vacancies.
    sort_by=["vacancy_code"],
)

_ENGLISH_RESUME_IDS = Layout(
    "Resumes seen in English",
    (Field("resume_id", "string", "Resume"),),
    sort_by=["resume_id"],
)
_STATUS_BY_COUNT_COLUMN = {
    "accepted": "accepted",
    "english": "english",
    "errors": "error",
}


def start_resume_intake(
    downloads: DataFrame, run: StreamRun, threshold: float = ENGLISH_SHARE_THRESHOLD
) -> StreamingQuery:
    """Ingest downloads as they arrive and maintain hourly counts by status.

    Parsed resumes in any language are appended to ``<target>_resumes``, and all other payloads to
    ``<target>_unreadable``.
    """
    resumes_table = BatchLog(f"{run.target}_resumes", DOWNLOADED_RESUMES)
    unreadable_table = BatchLog(f"{run.target}_unreadable", UNREADABLE_DOWNLOADS)
    hourly_table = LiveTable(run.target, HOURLY_INTAKE, ["hour_start"])
    count_exprs = {
        name: count_if(col("status") == status)
        for name, status in _STATUS_BY_COUNT_COLUMN.items()
    }
    count_exprs["downloads"] = count("*")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            resumes_table.append(batch_df.where(is_readable()), batch_id)
            unreadable_table.append(batch_df.where(~is_readable()), batch_id)
            batch_counts_df = batch_df.groupBy(
                hour_start("fetched_dttm").alias("hour_start")
            ).agg(struct(*alias_columns(**count_exprs)).alias("added"))
            total_exprs = {
                name: col("added")[name] + coalesce(name, lit(0))
                for name in count_exprs
            }
            existing_df = hourly_table.before(batch_df.sparkSession, batch_id).drop(
                "is_withdrawn"
            )
            hourly_table.apply(
                batch_counts_df.join(existing_df, "hour_start", "left").withColumns(
                    total_exprs
                ),
                batch_id,
            )

    return run.start(with_status(parse_downloads(downloads), threshold), process_batch)


def start_resume_filter(
    hits: DataFrame,
    downloads: DataFrame,
    run: StreamRun,
    rule: LanguageRule = DEFAULT_LANGUAGE_RULE,
) -> StreamingQuery:
    """Maintain the filtered search table, whether a hit arrives before or after its resume.

    New hits are checked against all English resumes seen so far. New English resumes retract any
    existing hits that now violate ``rule``. Duplicate hits share a ``hit_id``, so the upsert
    deduplicates them.
    """
    resume_key = names(_ENGLISH_RESUME_IDS.fields)
    english_table = BatchLog(f"{run.target}_english", _ENGLISH_RESUME_IDS)
    sink = LiveTable(
        run.target, LIVE_SEARCH_TABLE, ["hit_id", "vacancy_code", "resume_id"]
    )
    hit_id = unhex(sha2(to_json(struct(HIT_COLUMNS)), 256))
    valid_hits_df = hits.where(failed_columns() == "").withColumn("hit_id", hit_id)
    classified_df = with_status(
        parse_downloads(downloads, TEXT_FIELDS), rule.latin_share
    )
    english_ids_df = classified_df.where(col("status") == "english").select(
        col("id").alias("resume_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        is_hit = col("feed") == 0
        with cached(batch_df):
            new_english_df = english_table.append(
                batch_df.where(~is_hit).select(resume_key).distinct(), batch_id
            )
            resume_id_filter = build_pushdown_filter(
                batch_df.where(is_hit & rule.is_barred()), "resume_id"
            )
            known_english_df = (
                english_table.through(spark, batch_id)
                .where(resume_id_filter)
                .select(resume_key)
            )
            restricted_hits_df = sink.since_snapshot(spark, batch_id).where(
                rule.is_barred()
            )
            hot_keys = HotKeys.of(
                batch_df.select(resume_key).union(
                    restricted_hits_df.select(resume_key)
                ),
                resume_key,
            )
            allowed_df = get_allowed_hits(
                batch_df.where(is_hit).drop("feed").distinct(),
                known_english_df,
                rule,
                hot_keys,
            )
            existing_df = sink.before(spark, batch_id).where(
                build_pushdown_filter(new_english_df, "resume_id")
            )
            retracted_df = get_rejected_by_rule(
                existing_df, new_english_df.select(resume_key), rule, hot_keys
            )
            changes_df = allowed_df.withColumn("is_withdrawn", lit(False)).unionByName(
                retracted_df.withColumn("is_withdrawn", lit(True))
            )
            sink.apply(changes_df, batch_id)

    return run.start(
        tagged_union([LIVE_SEARCH_TABLE.conform(valid_hits_df), english_ids_df]),
        process_batch,
    )
