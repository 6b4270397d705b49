"""Full resume tables: all readable downloads, and the latest version of each resume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, struct, when

from martwright.operators.ranking import top_k
from martwright.plans.resumes.payloads import (
    is_readable,
    parse_downloads,
    parse_readable_resumes,
)
from martwright.sources.layout import Field, Layout
from martwright.sources.schemas import RESUME_DOWNLOADS, RESUME_FIELDS
from martwright.sources.scratch import materialize
from martwright.sources.tables import Table

_DOWNLOAD_ID, _FETCHED_DTTM, _ = RESUME_DOWNLOADS

DOWNLOADED_RESUMES = Layout(
    "Every readable download, in any language",
    (_DOWNLOAD_ID, _FETCHED_DTTM, *RESUME_FIELDS),
)

UNREADABLE_DOWNLOADS = Layout(
    "Downloads that hold no resume",
    (
        *RESUME_DOWNLOADS,
        Field("problem", "string", "Why the payload could not be read"),
    ),
)

# A merge rewrites only shards containing a changed resume. Existing stores depend on this value.
STORE_SHARDS = 64

RESUME_STORE = Layout(
    "The newest version of each resume",
    (
        *RESUME_FIELDS,
        Field(
            "version_dttm", "timestamp_ntz", "When this version was saved or downloaded"
        ),
        Field(
            "action",
            "string",
            "What downloads did to the row: inserted, updated or unchanged",
        ),
        _DOWNLOAD_ID._replace(comment="Download that brought this version, if any"),
        Field("shard", "int", "Part of the store that the id belongs to"),
    ),
    partition_by="shard",
)


def load_resumes(downloads: DataFrame, target: str) -> DataFrame:
    """Write the readable downloads to ``target`` as nested rows and return the stored rows.

    Unreadable downloads are quarantined in ``<target>_unreadable``. ``downloads`` is the downloads
    table or the result of ``read_landed_downloads``.
    """
    spark = downloads.sparkSession
    unreadable_payload = when(~is_readable(), col("payload"))
    parsed = materialize(
        parse_downloads(downloads).withColumn("payload", unreadable_payload), "parsed"
    )
    unreadable_table = Table(spark, f"{target}_unreadable", UNREADABLE_DOWNLOADS)
    unreadable_table.quarantine(parsed.where(~is_readable()))
    resumes_table = Table(spark, target, DOWNLOADED_RESUMES)
    resumes_table.overwrite(parsed.where(is_readable()))
    return resumes_table.read()


def get_latest_downloads(resumes: DataFrame) -> DataFrame:
    """Return each resume's latest parsed download, breaking ties by highest ``download_id``."""
    return top_k(resumes, ["id"], [desc("fetched_dttm"), desc("download_id")], 1).drop(
        "rank"
    )


def _shard() -> Column:
    return pmod(F.hash("id"), lit(STORE_SHARDS))


def seed_store(saved_resumes: DataFrame, store: Table) -> None:
    """Overwrite the store with the latest saved version of each resume."""
    latest = top_k(saved_resumes, ["id"], [desc("saved_dttm")], 1)
    metadata_cols = {
        "version_dttm": col("saved_dttm"),
        "action": lit("unchanged"),
        "download_id": lit(None),
        "shard": _shard(),
    }
    store.overwrite(latest.withColumns(metadata_cols))


def upsert_downloads(downloads: DataFrame, store: Table) -> DataFrame:
    """Upsert readable downloads, inserting new resumes and replacing outdated rows in full.

    On equal timestamps, a download takes precedence over a seeded version. Only a strictly newer
    version replaces a row, so the upsert is idempotent. Returns all stored rows.
    """
    store.resume_merge()
    version = struct("version_dttm", "download_id")
    stored_version = col("held_version")
    incoming = get_latest_downloads(parse_readable_resumes(downloads))
    upserts = (
        incoming.withColumnRenamed("fetched_dttm", "version_dttm")
        .join(store.read().select("id", version.alias("held_version")), "id", "left")
        .where(stored_version.isNull() | (version > stored_version))
        .withColumn(
            "action", when(stored_version.isNull(), "inserted").otherwise("updated")
        )
    )
    store.merge(upserts.withColumn("shard", _shard()), ["id", "shard"])
    return store.read()
