"""Resume language detection based on Latin and Cyrillic letter counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    flatten,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zip_with,
)

from martwright.functions.alphabet import (
    ENGLISH_SHARE_THRESHOLD,
    is_english,
    detect_language_by_majority,
    detect_language_by_threshold,
    count_letters,
    letter_share,
)
from martwright.functions.columns import with_struct_fields
from martwright.functions.text import is_blank, join_non_empty
from martwright.functions.times import parse_date
from martwright.plans.resumes.payloads import TEXT_FIELDS, is_readable, parse_downloads

VERSION_KEY = ("id", "saved_dttm")

# Select individual fields instead of whole job structs to enable nested column pruning.
_JOB_TEXT_COLUMNS = ("experience.position", "experience.description")


def full_text() -> Column:
    """Concatenate a resume's title with each job's position and description. Never returns null."""
    job_texts = zip_with(
        *_JOB_TEXT_COLUMNS, lambda position, description: array(position, description)
    )
    return join_non_empty(concat(array("title"), coalesce(flatten(job_texts), array())))


def latin_share() -> Column:
    """Return the Latin share of the letters counted by ``with_letter_counts``, or null if none."""
    return letter_share("latin_letters", "cyrillic_letters")


def with_letter_counts(resumes: DataFrame) -> DataFrame:
    """Add ``cyrillic_letters`` and ``latin_letters`` counts for each resume's full text."""
    text_df = resumes.withColumn("_text", concat_ws(" ", "title", *_JOB_TEXT_COLUMNS))
    return with_struct_fields(text_df, count_letters("_text")).drop("_text")


def _count_letters_per_version(resumes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per resume version, counting letters first to avoid shuffling the text."""
    counts_df = with_letter_counts(resumes)
    return counts_df.select(
        *VERSION_KEY, *extra_cols, "cyrillic_letters", "latin_letters"
    ).distinct()


def extract_resume_texts(resumes: DataFrame) -> DataFrame:
    """Return the full text of every resume row, with an ``is_blank`` flag."""
    text_df = resumes.select(*VERSION_KEY, full_text().alias("full_text"))
    return text_df.withColumn("is_blank", is_blank("full_text"))


def build_alphabet_profile(
    resumes: DataFrame, threshold: float = ENGLISH_SHARE_THRESHOLD
) -> DataFrame:
    """Return letter counts, letter shares and the threshold-based language per resume version."""
    return _count_letters_per_version(resumes).withColumns(
        {
            "total_letters": col("cyrillic_letters") + col("latin_letters"),
            "cyrillic_share": letter_share("cyrillic_letters", "latin_letters"),
            "latin_share": latin_share(),
            "lang": detect_language_by_threshold(latin_share(), threshold),
        }
    )


def detect_majority_language(
    resumes: DataFrame, threshold: float = ENGLISH_SHARE_THRESHOLD
) -> DataFrame:
    """Detect each version's language by majority alphabet; flag English below the threshold."""
    lang = detect_language_by_majority("latin_letters", "cyrillic_letters")
    return _count_letters_per_version(resumes).select(
        *VERSION_KEY,
        lang.alias("lang"),
        (lang == "eng").alias("is_english"),
        ((lang == "eng") & ~is_english(latin_share(), threshold)).alias(
            "english_by_majority_only"
        ),
    )


def get_english_resume_ids(
    resumes: DataFrame, threshold: float = ENGLISH_SHARE_THRESHOLD
) -> DataFrame:
    """Return each ``id`` that has an English version, with its maximum ``latin_share``."""
    english_df = with_letter_counts(resumes).where(is_english(latin_share(), threshold))
    return english_df.groupBy("id").agg(F.max(latin_share()).alias("latin_share"))


def with_status(
    parsed_df: DataFrame, threshold: float = ENGLISH_SHARE_THRESHOLD
) -> DataFrame:
    """Add a ``status`` column to parsed downloads: ``error``, ``english`` or ``accepted``."""
    status = (
        when(~is_readable(), "error")
        .when(is_english(latin_share(), threshold), "english")
        .otherwise("accepted")
    )
    return with_letter_counts(parsed_df).select(
        *parsed_df.columns, status.alias("status")
    )


def classify_downloads(
    downloads: DataFrame, threshold: float = ENGLISH_SHARE_THRESHOLD
) -> DataFrame:
    """Return the status of each download, independent of other downloads of the same resume."""
    classified_df = with_status(parse_downloads(downloads, TEXT_FIELDS), threshold)
    return classified_df.select("download_id", col("id").alias("resume_id"), "status")


def explode_job_entries(
    resumes: DataFrame, threshold: float = ENGLISH_SHARE_THRESHOLD
) -> DataFrame:
    """Explode each resume version into one row per job and detect each job entry's language."""
    field_paths = ("company", "employer.id", "position", "description", "start", "end")
    fields = [
        col(f"experience.{path}").alias(path.replace(".", "_")) for path in field_paths
    ]
    jobs_df = resumes.select(
        *VERSION_KEY, posexplode(arrays_zip(*fields)).alias("index", "job")
    )
    counts_df = with_struct_fields(
        jobs_df, count_letters(concat_ws(" ", "job.position", "job.description"))
    )
    return counts_df.select(
        *VERSION_KEY,
        (col("index") + 1).alias("job_no"),
        "job.company",
        "job.employer_id",
        "job.position",
        parse_date("job.start").alias("start_dt"),
        parse_date("job.end").alias("end_dt"),
        detect_language_by_threshold(latin_share(), threshold).alias("lang"),
    ).distinct()


def evaluate_thresholds(
    resumes: DataFrame, threshold_pcts: Sequence[int] = range(50, 101, 5)
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each Latin-share threshold.

    The positive class is the resumes that recruiters labelled English.
    """
    latin_count = col("latin_letters")
    total_count = col("latin_letters") + col("cyrillic_letters")
    labelled_english = col("checked_lang") == "en"

    def build_confusion_matrix(threshold_pct: int) -> Column:
        predicted_english = (total_count > 0) & (
            latin_count * 100 >= total_count * threshold_pct
        )
        return struct(
            lit(threshold_pct).alias("threshold_pct"),
            count_if(predicted_english & labelled_english).alias("true_positives"),
            count_if(predicted_english & ~labelled_english).alias("false_positives"),
            count_if(~predicted_english & labelled_english).alias("false_negatives"),
            count_if(~predicted_english & ~labelled_english).alias("true_negatives"),
        )

    true_positives = col("true_positives")
    return (
        _count_letters_per_version(
            resumes.dropna(subset=["checked_lang"]), "checked_lang"
        )
        .agg(array(*map(build_confusion_matrix, threshold_pcts)).alias("thresholds"))
        .select(inline("thresholds"))
        .withColumn(
            "precision",
            try_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "recall",
            try_divide(true_positives, true_positives + col("false_negatives")),
        )
    )
