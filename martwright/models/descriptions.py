"""Generate a short description of each course from its selected reviews.

The summarization is extractive, so it adds no claims beyond the reviews. A description contains
the course name, mean score, most frequent tags, and most representative review sentences.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    char_length,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    format_number,
    format_string,
    log,
    posexplode,
    regexp_extract,
    rtrim,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from martwright.functions.columns import alias_columns
from martwright.functions.text import join_non_empty, split_sentences, words
from martwright.operators.ranking import top_k
from martwright.operators.skew import salted_join
from martwright.plans.reviews.courses import count_tags, valid_score
from martwright.plans.reviews.selection import COURSE_KEY
from martwright.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class DescriptionStyle:
    """Length limits and text templates for a description."""

    quotes: int = 3
    tags: int = 3
    quote_chars: int = 200
    score_phrase: str = "Средняя оценка: %s из 5."
    praise_phrase: str = "Хвалят: %s."
    criticism_phrase: str = "Критикуют: %s."
    quote_phrase: str = "«%s»."


DEFAULT_STYLE = DescriptionStyle()


def _collect_by_rank(value_col: str, where: Column | None = None) -> Column:
    entry = struct("rank", value_col)
    return sort_array(collect_list(entry if where is None else when(where, entry)))[
        value_col
    ]


def _compute_word_weights(reviews: DataFrame, review_count: int) -> DataFrame:
    """Compute a TF-IDF ``weight`` per course and word, counting each word once per review."""
    review_words = reviews.select(
        *COURSE_KEY, explode(array_distinct(words("comment"))).alias("word")
    )
    course_counts = materialize(
        review_words.groupBy(*COURSE_KEY, "word").count(), "course-words"
    )
    doc_freqs = course_counts.groupBy("word").agg(F.sum("count").alias("overall"))
    weight = col("count") * log((review_count + 1) / col("overall"))
    # Cast to decimal so that sums are order-independent and ties are deterministic.
    return salted_join(course_counts, doc_freqs, ["word"], spread_by=COURSE_KEY).select(
        *COURSE_KEY, "word", weight.cast("decimal(18,4)").alias("weight")
    )


def _select_quotes(
    reviews: DataFrame, weights: DataFrame, style: DescriptionStyle
) -> DataFrame:
    """Select each course's top distinct sentences by length-normalized word weight.

    Each review contributes at most one sentence. Sentences are scored in full; only the resulting
    quote is truncated, at a word boundary where possible.
    """
    sentence_key = ["response_id", "number"]
    exploded = posexplode(split_sentences("comment")).alias("number", "sentence")
    sentences = reviews.select(*COURSE_KEY, "response_id", exploded)
    sentence_words = sentences.withColumn("chars", char_length("sentence")).select(
        *COURSE_KEY,
        *sentence_key,
        "chars",
        explode(array_distinct(words("sentence"))).alias("word"),
    )
    scored = (
        salted_join(
            sentence_words, weights, [*COURSE_KEY, "word"], spread_by=sentence_key
        )
        .groupBy(*sentence_key, "chars")
        .agg((F.sum("weight") / sqrt("chars")).alias("density"))
    )
    top_per_review = top_k(scored, ["response_id"], [desc("density"), "number"], 1)
    max_chars = style.quote_chars
    quote = regexp_extract(
        "sentence", rf"(?s)\A(.{{1,{max_chars}}}(?!\S)|.{{{max_chars}}})", 1
    )
    candidates = (
        sentences.join(top_per_review, sentence_key)
        .groupBy(*COURSE_KEY, rtrim(quote).alias("quote"))
        .agg(
            F.max("density").alias("density"), F.max("response_id").alias("response_id")
        )
    )
    return (
        top_k(
            candidates, COURSE_KEY, [desc("density"), desc("response_id")], style.quotes
        )
        .groupBy(COURSE_KEY)
        .agg(
            *alias_columns(
                quotes=_collect_by_rank("quote"),
                sources=_collect_by_rank("response_id"),
            )
        )
    )


def _get_top_tags(reviews: DataFrame, style: DescriptionStyle) -> DataFrame:
    order_by = [desc("reviews"), "tag"]
    top_tags = top_k(
        count_tags(reviews), ["course_id", "polarity"], order_by, style.tags
    )
    return top_tags.groupBy(col("course_id").alias("object_id")).agg(
        _collect_by_rank("tag", where=col("polarity") == "positive").alias("praised"),
        _collect_by_rank("tag", where=col("polarity") == "negative").alias(
            "criticised"
        ),
    )


def _format_if_non_empty(template: str, text: Column) -> Column:
    return when(text != "", format_string(template, text))


def generate_descriptions(
    selected_reviews: DataFrame,
    catalog: DataFrame,
    style: DescriptionStyle = DEFAULT_STYLE,
) -> DataFrame:
    """Return one ``description`` per reviewed course, with the ids of the quoted reviews."""
    required_cols = (
        "response_id",
        "comment",
        "general_impression",
        "positive_tags",
        "negative_tags",
    )
    reviews, metrics = materialize_with_metrics(
        selected_reviews.select(*COURSE_KEY, *required_cols),
        "selected-reviews",
        rows=count("*"),
    )
    scores = reviews.groupBy(COURSE_KEY).agg(
        count("*").alias("review_count"),
        avg(valid_score("general_impression")).alias("mean_impression"),
    )
    quotes = _select_quotes(
        reviews, _compute_word_weights(reviews, metrics["rows"]), style
    )
    parts = array(
        _format_if_non_empty("%s.", col("object_name")),
        _format_if_non_empty(style.score_phrase, format_number("mean_impression", 1)),
        _format_if_non_empty(style.praise_phrase, array_join("praised", ", ")),
        _format_if_non_empty(style.criticism_phrase, array_join("criticised", ", ")),
        join_non_empty(
            transform(
                "quotes", lambda quote: _format_if_non_empty(style.quote_phrase, quote)
            )
        ),
    )
    return (
        scores.join(catalog, COURSE_KEY)
        .join(_get_top_tags(reviews, style), COURSE_KEY, "left")
        .join(quotes, COURSE_KEY, "left")
        .select(
            col("object_id").alias("course_id"),
            col("object_name").alias("course_nm"),
            "review_count",
            "mean_impression",
            join_non_empty(parts).alias("description"),
            coalesce("sources", array()).alias("quoted_review_ids"),
        )
    )
