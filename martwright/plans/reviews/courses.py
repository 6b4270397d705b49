"""Aggregate reviews into per-course records, scores and tag counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from martwright.functions.text import split_tags
from martwright.operators.ranking import with_row_number
from martwright.plans.reviews.selection import COURSE_KEY, newest_first

# Valid score range, inclusive. Any other value means the question was skipped.
LOWEST_SCORE, HIGHEST_SCORE = 1, 5


def valid_score(col_name: str) -> Column:
    """Return the score, or null if the question was skipped."""
    return when(col(col_name).between(LOWEST_SCORE, HIGHEST_SCORE), col(col_name))


def _aggregate_records(
    selected: DataFrame, catalog: DataFrame, *extra_keys: str
) -> DataFrame:
    entry = struct("review_dttm", "response_id", "comment")
    grouped = selected.groupBy(*COURSE_KEY, *extra_keys).agg(
        sort_array(collect_list(entry), asc=False).alias("entries")
    )
    return grouped.join(catalog, COURSE_KEY).select(
        col("object_id").alias("course_id"),
        *extra_keys,
        col("object_name").alias("course_nm"),
        col("description_block").alias("course_desc"),
        size("entries").cast("bigint").alias("review_count"),
        col("entries")[0]["review_dttm"].alias("newest_review_dttm"),
        col("entries.response_id").alias("review_ids"),
        col("entries.comment").alias("comments"),
    )


def build_course_records(selected: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one record per course listing all its selected reviews, newest first.

    The cap applies only to meaningful reviews, so the number of short ones is unbounded. Use
    ``paginate_course_records`` if a course may have more than fit in a single row.
    """
    return _aggregate_records(selected, catalog)


def paginate_course_records(
    selected: DataFrame, catalog: DataFrame, page_size: int = 200
) -> DataFrame:
    """Like ``build_course_records``, but in numbered pages of at most ``page_size`` reviews."""
    entries = selected.select(*COURSE_KEY, "response_id", "review_dttm", "comment")
    page_no = ceil(col("rank") / page_size).cast("int")
    paged = with_row_number(entries, COURSE_KEY, newest_first()).withColumn(
        "page_no", page_no
    )
    return _aggregate_records(paged, catalog, "page_no")


def summarize_scores(review_outcomes: DataFrame) -> DataFrame:
    """Average scores over all and over selected reviews, for each course with a selected review."""
    is_selected = col("outcome") == "selected"
    score_cols = {
        "impression": "general_impression",
        "applicability": "practical_applicability",
    }
    avg_exprs = []
    for label, col_name in score_cols.items():
        avg_exprs.append(avg(valid_score(col_name)).alias(f"all_{label}"))
        avg_exprs.append(
            avg(when(is_selected, valid_score(col_name))).alias(f"selected_{label}")
        )
    return (
        review_outcomes.groupBy(col("object_id").alias("course_id"))
        .agg(
            count("*").alias("all_reviews"),
            count_if(is_selected).alias("selected_reviews"),
            *avg_exprs,
        )
        .where(col("selected_reviews") > 0)
    )


def count_tags(reviews: DataFrame) -> DataFrame:
    """Count reviews per course, polarity (positive or negative) and tag."""
    tags_by_polarity = create_map(
        lit("positive"), "positive_tags", lit("negative"), "negative_tags"
    )
    return (
        reviews.dropna(subset=COURSE_KEY)
        .select(
            col("object_id").alias("course_id"),
            explode(tags_by_polarity).alias("polarity", "tags"),
        )
        .withColumn("tag", explode(split_tags("tags")))
        .groupBy("course_id", "polarity", "tag")
        .agg(count("*").alias("reviews"))
    )


def rank_tags(reviews: DataFrame) -> DataFrame:
    """Rank tags by descending review count within each course and polarity."""
    order = [desc("reviews"), asc("tag")]
    ranked = with_row_number(
        count_tags(reviews), ["course_id", "polarity"], order, rank="tag_rank"
    )
    return ranked.withColumn("tag_rank", col("tag_rank").cast("int"))
