"""Build the search table of resumes per vacancy, excluding English resumes where restricted.

The filter applies to (resume, vacancy) pairs, so an excluded resume is kept for other vacancies.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    get,
    lit,
    struct,
    when,
)

from martwright.functions.alphabet import ENGLISH_SHARE_THRESHOLD, is_english
from martwright.functions.columns import is_true
from martwright.functions.text import is_identifier
from martwright.operators.skew import HotKeys, salted_join
from martwright.plans.resumes.language import (
    get_english_resume_ids,
    latin_share,
    with_letter_counts,
)
from martwright.plans.resumes.payloads import TEXT_FIELDS, parse_readable_resumes
from martwright.plans.resumes.store import load_resumes
from martwright.sources.layout import Field, Layout, names
from martwright.sources.schemas import SEARCH_HITS
from martwright.sources.tables import Table

HIT_COLUMNS = names(SEARCH_HITS)
_NUMERIC_COLUMNS = ("owner_id", "area_id")
_RESUME_KEY = ["resume_id"]

SEARCH_TABLE = Layout(
    "Resumes found for each vacancy",
    [
        field._replace(type="bigint") if field.name in _NUMERIC_COLUMNS else field
        for field in SEARCH_HITS
    ],
)

REJECTED_HITS = Layout(
    "Search hits whose ids are not numbers",
    (
        *SEARCH_HITS,
        Field("failed_columns", "string", "The columns at fault, separated by commas"),
    ),
)


@dataclass(frozen=True)
class LanguageRule:
    """Vacancies that exclude English resumes, and the Latin share threshold for English."""

    barred_codes: Sequence[int] = (1003, 1004, 10012)
    latin_share: float = ENGLISH_SHARE_THRESHOLD

    def is_barred(self) -> Column:
        """Return whether the row's vacancy excludes English resumes; false for a null vacancy."""
        code = col("vacancy_code")
        return code.isNotNull() & code.isin(list(self.barred_codes))

    def english_resumes(self, resumes: DataFrame) -> DataFrame:
        """Return each ``resume_id`` with an English version, and its maximum ``latin_share``."""
        return get_english_resume_ids(resumes, self.latin_share).withColumnRenamed(
            "id", "resume_id"
        )


DEFAULT_LANGUAGE_RULE = LanguageRule()


def failed_columns() -> Column:
    """Return a raw hit's invalid column names, comma-separated; empty for a valid hit."""
    return concat_ws(
        ",", *(when(~is_identifier(name), name) for name in _NUMERIC_COLUMNS)
    )


def get_valid_hits(hits: DataFrame) -> DataFrame:
    """Return the valid hits, deduplicated on their raw values and then cast to the table schema."""
    return SEARCH_TABLE.conform(
        hits.where(failed_columns() == "").select(HIT_COLUMNS).distinct()
    )


def load_search_hits(hits: DataFrame, target: str) -> Table:
    """Write valid hits to ``target`` and quarantine the rest unchanged in ``<target>_rejected``."""
    spark = hits.sparkSession
    rejected = hits.withColumn("failed_columns", failed_columns()).where(
        "failed_columns <> ''"
    )
    Table(spark, f"{target}_rejected", REJECTED_HITS).quarantine(rejected)
    search_table = Table(spark, target, SEARCH_TABLE)
    search_table.overwrite(get_valid_hits(hits))
    return search_table


def _join_restricted_hits(
    hits: DataFrame,
    english_ids: DataFrame,
    rule: LanguageRule,
    how: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    restricted = hits.where(rule.is_barred())
    return salted_join(
        restricted, english_ids, _RESUME_KEY, how, spread_by=HIT_COLUMNS, hot=hot_keys
    )


def get_allowed_hits(
    hits: DataFrame,
    english_ids: DataFrame,
    rule: LanguageRule,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the hits that pass the rule. Only hits for restricted vacancies are joined."""
    passed = _join_restricted_hits(hits, english_ids, rule, "left_anti", hot_keys)
    return hits.where(~rule.is_barred()).unionByName(passed)


def get_rejected_by_rule(
    hits: DataFrame,
    english_ids: DataFrame,
    rule: LanguageRule,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the hits the rule excludes, with the non-key ``english_ids`` columns for auditing."""
    audit_cols = [name for name in english_ids.columns if name not in _RESUME_KEY]
    return _join_restricted_hits(hits, english_ids, rule, "inner", hot_keys).select(
        *hits.columns, *audit_cols
    )


def filter_search_table(
    hits: DataFrame,
    downloads: DataFrame,
    target: str,
    resume_target: str,
    rule: LanguageRule = DEFAULT_LANGUAGE_RULE,
) -> DataFrame:
    """Load the hits and resumes, then reload the search table with the hits that pass the rule.

    Every table is rebuilt from the raw inputs, so the job is safe to rerun after an interruption.
    """
    search_table = load_search_hits(hits, target)
    english_ids = rule.english_resumes(load_resumes(downloads, resume_target))
    return search_table.reload(
        get_allowed_hits(
            get_valid_hits(hits), english_ids, rule, HotKeys.of(hits, _RESUME_KEY)
        )
    )


def build_excluded_hits_report(
    hits: DataFrame, downloads: DataFrame, rule: LanguageRule = DEFAULT_LANGUAGE_RULE
) -> DataFrame:
    """Return the valid hits the filter excludes, with the Latin share that caused the exclusion."""
    english_ids = rule.english_resumes(parse_readable_resumes(downloads, TEXT_FIELDS))
    return get_rejected_by_rule(
        get_valid_hits(hits), english_ids, rule, HotKeys.of(hits, _RESUME_KEY)
    )


def _join_download_stats(
    pairs: DataFrame,
    downloads: DataFrame,
    rule: LanguageRule,
    how: str,
    hot_keys: HotKeys,
    *extra_aggs: Column,
) -> DataFrame:
    """Join per-resume ``is_english`` and any extra aggregates to the (vacancy, resume) pairs."""
    any_english = bool_or(is_english(latin_share(), rule.latin_share)).alias(
        "is_english"
    )
    resumes = with_letter_counts(parse_readable_resumes(downloads, TEXT_FIELDS))
    resume_stats = resumes.groupBy(col("id").alias("resume_id")).agg(
        any_english, *extra_aggs
    )
    return salted_join(
        pairs, resume_stats, _RESUME_KEY, how, spread_by=["vacancy_code"], hot=hot_keys
    )


def summarize_vacancies(
    hits: DataFrame, downloads: DataFrame, rule: LanguageRule = DEFAULT_LANGUAGE_RULE
) -> DataFrame:
    """Count each vacancy's hits and its found, unread, English and retained resumes."""
    pairs = get_valid_hits(hits).groupBy("vacancy_code", "resume_id").count()
    is_found = col("resume_id").isNotNull()
    english_flag = col("is_english")
    return (
        _join_download_stats(
            pairs, downloads, rule, "left", HotKeys.of(hits, _RESUME_KEY)
        )
        .groupBy("vacancy_code")
        .agg(
            F.sum("count").alias("hits"),
            count_if(is_found).alias("found_resumes"),
            count_if(is_found & english_flag.isNull()).alias("unread_resumes"),
            count_if(english_flag).alias("english_resumes"),
            count_if(is_found & ~(rule.is_barred() & is_true(english_flag))).alias(
                "kept_resumes"
            ),
        )
    )


def select_candidates(
    hits: DataFrame, downloads: DataFrame, rule: LanguageRule = DEFAULT_LANGUAGE_RULE
) -> DataFrame:
    """Summarize the latest version of each downloaded resume passing the filter, per vacancy."""
    latest_version = F.max(
        struct(
            "fetched_dttm",
            "download_id",
            "title",
            coalesce(array_size("experience"), lit(0)).alias("job_count"),
            get("experience", 0)["position"].alias("first_position"),
        )
    ).alias("newest")
    valid_hits = hits.where(failed_columns() == "")
    pairs = valid_hits.select("vacancy_code", "resume_id").dropna().distinct()
    return (
        _join_download_stats(
            pairs,
            downloads,
            rule,
            "inner",
            HotKeys.of(hits, _RESUME_KEY),
            latest_version,
        )
        .where(~(rule.is_barred() & col("is_english")))
        .select("vacancy_code", "resume_id", "newest.*")
        .drop("fetched_dttm")
    )


def find_missing_resumes(
    hits: DataFrame, downloads: DataFrame, saved_resumes: DataFrame
) -> DataFrame:
    """Return resumes in the hits with no readable download, and their last save time, if any."""
    found_resumes = (
        hits.dropna(subset=_RESUME_KEY)
        .groupBy("resume_id")
        .agg(
            F.min("url").alias("url"), count_distinct("vacancy_code").alias("vacancies")
        )
    )
    resume_id = col("id").alias("resume_id")
    downloaded_ids = (
        parse_readable_resumes(downloads, TEXT_FIELDS).select(resume_id).distinct()
    )
    last_saved = saved_resumes.groupBy(resume_id).agg(
        F.max("saved_dttm").alias("last_saved_dttm")
    )
    return found_resumes.join(downloaded_ids, _RESUME_KEY, "left_anti").join(
        last_saved, _RESUME_KEY, "left"
    )
