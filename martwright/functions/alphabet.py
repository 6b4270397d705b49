"""Russian/English language detection based on Cyrillic and Latin letter counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    coalesce,
    lit,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from martwright.functions.columns import ColumnLike, as_column, is_true

# Only letters that lowercase to a-z, а-я or ё are counted. Besides the regular uppercase
# letters, this includes the dotted capital I and the Kelvin sign.
LATIN_LETTERS = "a-zA-Z\u0130\u212a"
CYRILLIC_LETTERS = "а-яёА-ЯЁ"

# Minimum Latin share of the counted letters for a text to be classified as English.
ENGLISH_SHARE_THRESHOLD = 0.8


def count_letters(text: ColumnLike) -> Column:
    """Return a struct of case-insensitive ``cyrillic_letters`` and ``latin_letters`` counts.

    Both counts are 0 for null text. Removing whole runs of letters and comparing lengths is several
    times faster than lowercasing the text and matching letters individually.
    """
    text = coalesce(text, lit(""))

    def count_matches(char_class: str) -> Column:
        remaining_text = regexp_replace(text, f"[{char_class}]+", "")
        return (char_length(text) - char_length(remaining_text)).cast("bigint")

    return struct(
        count_matches(CYRILLIC_LETTERS).alias("cyrillic_letters"),
        count_matches(LATIN_LETTERS).alias("latin_letters"),
    )


def letter_share(letter_count: ColumnLike, other_count: ColumnLike) -> Column:
    """Return one alphabet's share of all counted letters, or null if the total is zero."""
    letter_count = as_column(letter_count)
    return try_divide(letter_count, letter_count + as_column(other_count))


def is_english(
    latin_share: ColumnLike, threshold: float = ENGLISH_SHARE_THRESHOLD
) -> Column:
    """Check whether the Latin share meets the threshold. False for text with no letters."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"the Latin share must lie between 0 and 1, not {threshold}")
    return is_true(as_column(latin_share) >= threshold)


def detect_language_by_threshold(
    latin_share: ColumnLike, threshold: float = ENGLISH_SHARE_THRESHOLD
) -> Column:
    """Return ``eng`` at or above the threshold, ``rus`` below it, or ``unknown`` for no letters."""
    return (
        when(as_column(latin_share).isNull(), "unknown")
        .when(is_english(latin_share, threshold), "eng")
        .otherwise("rus")
    )


def detect_language_by_majority(
    latin_count: ColumnLike, cyrillic_count: ColumnLike
) -> Column:
    """Return the language with the higher letter count, or ``unknown`` on a tie."""
    latin_count = as_column(latin_count)
    cyrillic_count = as_column(cyrillic_count)
    return (
        when(latin_count > cyrillic_count, "eng")
        .when(latin_count < cyrillic_count, "rus")
        .otherwise("unknown")
    )
