"""The review mart: a monthly snapshot of the selected reviews, enriched with course details."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, year

from martwright.functions.times import load_timestamp, parse_time
from martwright.operators.changes import get_membership_changes
from martwright.plans.reviews.selection import (
    DEFAULT_POLICY,
    SelectionPolicy,
    select_reviews,
    filter_written_before,
)
from martwright.sources.layout import Field, Layout
from martwright.sources.tables import Table

# Maps each source column to its mart field, in published column order.
_SOURCE_COLUMNS = {
    "response_id": Field("review_id", "bigint", "Review"),
    "response_date": Field(
        "review_dttm", "timestamp_ntz", "When the review was written"
    ),
    "object_id": Field("course_id", "bigint", "Course"),
    "catalog": Field("course_type", "string", "Kind of course"),
    "learning_status": Field(
        "course_status", "string", "Whether the course is open or retired"
    ),
    "object_name": Field("course_nm", "string", "Name of the course"),
    "category": Field("course_category_nm", "string", "Category of the course"),
    "competence": Field(
        "course_competence_info", "string", "Skills that the course teaches"
    ),
    "description_block": Field("course_desc", "string", "Description on the portal"),
    "plus_tag": Field(
        "course_sum_positive_tags_info", "string", "Counts of positive tags"
    ),
    "minus_tag": Field(
        "course_sum_negative_tags_info", "string", "Counts of negative tags"
    ),
    "rating": Field("course_rating_nval", "decimal(28,6)", "Rating on the portal"),
    "event_form": Field("event_form_nm", "string", "Format of the session attended"),
    "event_id": Field("event_id", "bigint", "Session attended"),
    "event_name": Field("event_nm", "string", "Name of the session"),
    "event_start_date": Field(
        "event_start_dttm", "timestamp_ntz", "Start of the session"
    ),
    "event_finish_date": Field(
        "event_finish_dttm", "timestamp_ntz", "End of the session"
    ),
    "person_fullname": Field("employee_full_name", "string", "Author's name"),
    "person_id": Field("employee_id", "bigint", "Author's id on the learning portal"),
    "comment": Field("course_review_info", "string", "Text of the review"),
    "general_impression": Field("course_impression_nval", "int", "Overall score"),
    "practical_applicability": Field(
        "course_applicability_nval", "int", "Score for practical use"
    ),
    "negative_tags": Field(
        "review_negative_tags_info", "string", "The author's negative tags"
    ),
    "positive_tags": Field(
        "review_positive_tags_info", "string", "The author's positive tags"
    ),
    "recomend": Field(
        "recommend_info", "string", "Recommendation, sometimes with words"
    ),
    "likes": Field("review_like_cnt", "int", "Votes for the review"),
    "dislikes": Field("review_dislike_cnt", "int", "Votes against the review"),
}
_REVIEW_YEAR = Field("review_year", "int", "Year of the review; null if it is undated")

REVIEW_MART = Layout(
    "The reviews that represent each course, as input for writing its description",
    (
        *_SOURCE_COLUMNS.values(),
        Field("c_changed_dttm", "timestamp_ntz", "Load that wrote the row"),
        _REVIEW_YEAR,
    ),
    partition_by=_REVIEW_YEAR.name,
    sort_by=("course_id",),
)

_PREVIOUS_SNAPSHOT = Layout(
    "The reviews that the mart held before its latest refresh",
    (_SOURCE_COLUMNS["response_id"], _SOURCE_COLUMNS["object_id"], _REVIEW_YEAR),
)


def mart_rows(selected: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Map the selected reviews to the mart schema. Values that cannot be cast become null."""

    def cast_column(source_col: str, field: Field) -> Column:
        is_timestamp = field.type == "timestamp_ntz"
        return (
            parse_time(source_col)
            if is_timestamp
            else col(source_col).try_cast(field.type)
        )

    columns = [
        cast_column(name, field).alias(field.name)
        for name, field in _SOURCE_COLUMNS.items()
    ]
    return selected.select(columns).withColumns(
        {
            "c_changed_dttm": load_timestamp(loaded_at),
            "review_year": year("review_dttm"),
        }
    )


def publish_review_mart(
    reviews: DataFrame,
    catalog: DataFrame,
    target: str,
    run_date: date,
    policy: SelectionPolicy = DEFAULT_POLICY,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Truncate the mart, load the reviews selected for ``run_date`` and return the stored rows."""
    mart_df = mart_rows(select_reviews(reviews, catalog, run_date, policy), loaded_at)
    # With few year partitions, one file per task and year is cheaper than shuffling the text.
    mart = Table(reviews.sparkSession, target, REVIEW_MART, rebalance=False)
    mart.reload(mart_df)
    mart.set_note("snapshot", run_date.isoformat())
    return mart.read()


def has_completed_snapshot(spark: SparkSession, target: str) -> bool:
    """Return whether any snapshot has completed, even if a later one was interrupted."""
    return Table(spark, target, REVIEW_MART).note("snapshot") is not None


def refresh_review_mart(
    reviews: DataFrame,
    catalog: DataFrame,
    target: str,
    run_date: date,
    policy: SelectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Replace the mart with the ``run_date`` snapshot and report added, kept and removed reviews.

    The previous snapshot's IDs are saved once per run date, before the mart is modified, so a
    rerun or restart produces the same report and the same mart.
    """
    spark = reviews.sparkSession
    mart = Table(spark, target, REVIEW_MART)
    previous = Table(spark, f"{target}_previous", _PREVIOUS_SNAPSHOT)
    mart.create()
    previous.once(
        run_date.isoformat(), "set_aside", lambda: previous.overwrite(mart.read())
    )
    reviews_as_of = filter_written_before(reviews, run_date)
    current = publish_review_mart(reviews_as_of, catalog, target, run_date, policy)
    return get_membership_changes(
        previous.read(), _PREVIOUS_SNAPSHOT.conform(current), ["review_id"]
    )
