"""Column expressions for joining, tokenizing and validating free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
)

from martwright.functions.columns import ColumnLike, as_column, is_true


def join_non_empty(parts: ColumnLike) -> Column:
    """Join an array of strings with single spaces, skipping null and empty ones."""
    return array_join(array_remove(parts, ""), " ")


def is_blank(text: ColumnLike) -> Column:
    """Check whether the text is null, empty or only Unicode whitespace."""
    return ~is_true(as_column(text).rlike(r"\P{IsWhite_Space}"))


def is_identifier(text: ColumnLike) -> Column:
    """Check whether the text is 1 to 18 ASCII digits, which always fit in a BIGINT. Never null."""
    return is_true(as_column(text).rlike(r"\A[0-9]{1,18}\z"))


def split_tags(tags: ColumnLike) -> Column:
    """Split a semicolon-separated list into distinct, lowercased, trimmed tags."""
    return array_distinct(
        regexp_extract_all(lower(tags), lit("[^; ](?:[^;]*[^; ])?"), 0)
    )


def words(text: ColumnLike) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, preserving their order."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def split_sentences(text: ColumnLike) -> Column:
    """Split text on sentence terminators and line breaks. Each sentence starts at a letter."""
    return regexp_extract_all(text, lit(r"\p{L}[^.!?\r\n]*"), 0)


def character_ngrams(text: ColumnLike, size: int) -> Column:
    """Extract all overlapping character n-grams of length ``size`` in a single pass."""
    return regexp_extract_all(text, lit(rf"(?s)(?=(.{{{size}}}))."), 1)
