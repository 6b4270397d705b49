"""Queries on a data directory's ``search_hits``, ``resume_downloads`` and ``resumes`` tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.alphabet import ENGLISH_SHARE_THRESHOLD
from martwright.plans.resumes import experience, language, search, store
from martwright.plans.resumes.payloads import flatten_jobs
from martwright.plans.resumes.search import DEFAULT_LANGUAGE_RULE, LanguageRule
from martwright.sources.inputs import (
    read_input_parallelized,
    read_input,
    read_landed_downloads,
)
from martwright.sources.scratch import table_name
from martwright.sources.tables import Table


def _read_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "search_hits")


def _read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_parallelized(spark, data_dir, "resume_downloads")


def _resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_parallelized(spark, data_dir, "resumes")


def resume_language_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    rule: LanguageRule = DEFAULT_LANGUAGE_RULE,
) -> DataFrame:
    """Reload the search table, excluding English resumes from language-restricted vacancies."""
    return search.filter_search_table(
        _read_search_hits(spark, data_dir),
        _read_downloads(spark, data_dir),
        table_name(spark, database, "search_results"),
        table_name(spark, database, "downloaded_resumes"),
        rule,
    )


def search_hits_load(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Deduplicate the raw search results and load them into a typed table."""
    target = table_name(spark, database, "search_results")
    return search.load_search_hits(_read_search_hits(spark, data_dir), target).read()


def resume_load(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Parse the downloads table, or the JSON files in ``landing_dir``, into a nested table."""
    if landing_dir:
        downloads = read_landed_downloads(spark, landing_dir)
    else:
        downloads = _read_downloads(spark, data_dir)
    target = table_name(spark, database, "downloaded_resumes")
    return flatten_jobs(store.load_resumes(downloads, target))


def resume_store_upsert(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Upsert the downloads into the store of latest resumes, seeding it first if not yet loaded."""
    table = Table(
        spark, table_name(spark, database, "resume_store"), store.RESUME_STORE
    )
    if not table.is_loaded():
        store.seed_store(read_input(spark, data_dir, "resumes"), table)
    merged_df = store.upsert_downloads(_read_downloads(spark, data_dir), table)
    return flatten_jobs(merged_df.drop("download_id", "shard"))


def resume_triage(
    spark: SparkSession, data_dir: str, *, latin_share: float = ENGLISH_SHARE_THRESHOLD
) -> DataFrame:
    """Classify downloads as accepted, English or error, without failing on malformed payloads."""
    return language.classify_downloads(_read_downloads(spark, data_dir), latin_share)


def resumes_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the resumes in the search results that have no readable download yet."""
    stored_df = read_input(spark, data_dir, "resumes")
    return search.find_missing_resumes(
        _read_search_hits(spark, data_dir), _read_downloads(spark, data_dir), stored_df
    )


def excluded_search_hits(
    spark: SparkSession, data_dir: str, *, rule: LanguageRule = DEFAULT_LANGUAGE_RULE
) -> DataFrame:
    """List the search hits that the language filter removes, with each resume's Latin share."""
    return search.build_excluded_hits_report(
        _read_search_hits(spark, data_dir), _read_downloads(spark, data_dir), rule
    )


def vacancy_language_summary(
    spark: SparkSession, data_dir: str, *, rule: LanguageRule = DEFAULT_LANGUAGE_RULE
) -> DataFrame:
    """Count each vacancy's resumes: found, unparsed, English and retained by the filter."""
    return search.summarize_vacancies(
        _read_search_hits(spark, data_dir), _read_downloads(spark, data_dir), rule
    )


def vacancy_candidates(
    spark: SparkSession, data_dir: str, *, rule: LanguageRule = DEFAULT_LANGUAGE_RULE
) -> DataFrame:
    """Return each vacancy's filtered candidates, with details from their latest full resume."""
    return search.select_candidates(
        _read_search_hits(spark, data_dir), _read_downloads(spark, data_dir), rule
    )


def resume_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text used for language detection from each stored resume."""
    return language.extract_resume_texts(read_input(spark, data_dir, "resumes"))


def resume_alphabet_profile(
    spark: SparkSession, data_dir: str, *, latin_share: float = ENGLISH_SHARE_THRESHOLD
) -> DataFrame:
    """Count each stored resume's letters by alphabet and detect its language.

    A resume is English if its Latin share is at least ``latin_share`` (80% by default).
    """
    return language.build_alphabet_profile(_resumes(spark, data_dir), latin_share)


def resume_language_by_majority(
    spark: SparkSession, data_dir: str, *, latin_share: float = ENGLISH_SHARE_THRESHOLD
) -> DataFrame:
    """Detect each stored resume's language by its majority alphabet."""
    return language.detect_majority_language(_resumes(spark, data_dir), latin_share)


def english_resume_ids(
    spark: SparkSession, data_dir: str, *, latin_share: float = ENGLISH_SHARE_THRESHOLD
) -> DataFrame:
    """List the ids of the stored resumes that have an English version."""
    return language.get_english_resume_ids(
        _resumes(spark, data_dir), latin_share
    ).select("id")


def resume_job_entries(
    spark: SparkSession, data_dir: str, *, latin_share: float = ENGLISH_SHARE_THRESHOLD
) -> DataFrame:
    """Explode the stored resumes into one row per job, with its employer and language."""
    return language.explode_job_entries(_resumes(spark, data_dir), latin_share)


def candidate_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days worked and the longest employment gap per resume, merging overlapping jobs."""
    return experience.compute_work_experience(read_input(spark, data_dir, "resumes"))


def language_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate Latin-share thresholds from 50% to 100% against the recruiters' language labels."""
    return language.evaluate_thresholds(_resumes(spark, data_dir))
