"""Text quality metrics and the standard filtering rules built on them, as column expressions."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from martwright.functions.columns import alias_columns
from martwright.llm.cascade import Rules
from martwright.llm.expressions import let, total
from martwright.llm.texts import WORD_PATTERN, split_words

_REPEAT_WIDTH = 5
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class TextMetrics:
    """Counts used by the quality rules, as expressions over a text or as precomputed columns.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines that contain a word and duplicate an earlier line, and
    ``n_repeat_words`` the words covered by any 5-gram that occurs more than once in the text.
    """

    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    @classmethod
    def of(cls, text: Column, words: Column | None = None) -> TextMetrics:
        """Build metric expressions for non-null text. Each is evaluated only if a rule uses it."""
        words = split_words(text) if words is None else words
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            let(lines, _count_duplicates),
            let(words, _count_repeated_words),
        )
        return cls(*(count.cast("long") for count in counts))

    @classmethod
    def all_at_once(cls, text: Column) -> Column:
        """Return a struct of all metrics, splitting the text into words only once."""
        return let(
            split_words(text),
            lambda words: struct(*alias_columns(**vars(cls.of(text, words)))),
        )

    @classmethod
    def from_columns(cls) -> TextMetrics:
        """Reference metrics that already exist as columns of a DataFrame."""
        return cls(*(col(field.name) for field in fields(cls)))


def base_rules(metrics: TextMetrics) -> Rules:
    """Return the two baseline rules that any useful text passes."""
    return {
        "too_short": metrics.n_words < 10,
        "repeated_phrases": 100 * metrics.n_repeat_words > 20 * metrics.n_words,
    }


def standard_rules(text: Column, metrics: TextMetrics | None = None) -> Rules:
    """Return rules that reject spam, markup and data dumps.

    Prose in any space-delimited language passes them.
    """
    metrics = metrics or TextMetrics.of(text)
    lowercase_count = length(regexp_replace(text, r"[^\p{Ll}\p{Lo}\p{M}]+", ""))
    return {
        **base_rules(metrics),
        "odd_word_length": ~try_divide(metrics.word_chars, metrics.n_words).between(
            2, 15
        ),
        "many_symbols": 10 * metrics.n_symbols > metrics.n_words,
        "repeated_lines": 2 * metrics.n_dup_lines > size(split(text, "\n")),
        "few_small_letters": 5 * lowercase_count.cast("long")
        < 2 * length(text).cast("long"),
        "broken_encoding": regexp_count(text, lit("�")) > length(text) / 100,
    }


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no repeated n-gram, so hashes are checked first to avoid sorting those texts.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WIDTH)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, i - 1)["text"], get(sorted_ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        width = lit(_REPEAT_WIDTH)
        return total(
            transform(
                duplicate_starts,
                lambda start, i: least(get(duplicate_starts, i + 1) - start, width),
            )
        )

    starts = sequence(lit(0), size(words) - _REPEAT_WIDTH)
    hashes = transform(starts, lambda start: xxhash64(*ngram_at(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            *alias_columns(text=concat_ws(" ", *ngram_at(start)), start=start)
        ),
    )
    return (
        when(size(words) <= _REPEAT_WIDTH, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
