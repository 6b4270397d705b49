"""Credential detection and redaction using known patterns and statistical randomness tests.

All logic is expressed as row-level column expressions, so a scan never shuffles. Its cost stays
close to linear in the text length, even for a text that contains many secrets.
"""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from martwright.functions.columns import alias_columns
from martwright.llm import randomness
from martwright.llm.expressions import before, let, prefix_scan
from martwright.llm.texts import text_or_empty

KINDS = ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"

# Patterns for values assigned to sensitive names, cloud access keys and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
_HEX_STRING_PATTERN = r"[0-9a-f]{32,}"

_TOKEN_CHAR_PATTERN = r"[A-Za-z0-9+/_-]"
# Plain words and numbers of any length use only one of these character classes.
_CHAR_CLASS_PATTERNS = "[a-z]", "[A-Z]", "[0-9]"


@dataclass(frozen=True)
class ScanPolicy:
    """Minimum token length for randomness tests, and the per-document false discovery rate."""

    min_token_length: int = 20
    false_discovery_rate: float = 0.05

    def __post_init__(self) -> None:
        if self.min_token_length < 2 or not 0 <= self.false_discovery_rate < 1:
            raise ValueError(
                "tokens need two characters, and the rate must be from 0 to below 1"
            )


def find_secrets(docs: DataFrame, policy: ScanPolicy = ScanPolicy()) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, sorted by start and then in ``KINDS`` order.

    Each secret has a ``kind``, a ``start`` and an ``end`` (code points, end exclusive), and a
    ``value_start`` marking where the sensitive value begins, which excludes an assignment's name.
    Spans from different patterns may overlap. Random tokens already covered by a pattern match are
    omitted.

    Null or empty text has no secrets. Each row is scanned independently and in full, even if its id
    is null or duplicated. Other columns are ignored, and empty input returns an empty result.
    """
    secrets = let(text_or_empty(), lambda text: _detect_secret_spans(text, policy))
    return docs.select("doc_id", secrets.alias("secrets"))


def redact_secrets(
    docs: DataFrame, policy: ScanPolicy = ScanPolicy(), marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret value in ``text`` with ``marker``, preserving all rows and columns.

    Overlapping or adjacent values are replaced by a single marker. Null texts and texts without
    secrets are unchanged.
    """

    def redact(text: Column) -> Column:
        return let(
            _detect_secret_spans(text, policy),
            lambda secrets: when(size(secrets) > 0, _replace(text, secrets, marker)),
        )

    return docs.withColumn("text", coalesce(let(text_or_empty(), redact), col("text")))


def _detect_secret_spans(text: Column, policy: ScanPolicy) -> Column:
    def value_length(match: Column) -> Column:
        return length(regexp_extract(match["text"], _ASSIGNMENT_PATTERN, 2))

    assignments = F.filter(
        _find_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: value_length(match) >= _MIN_ASSIGNED_LENGTH,
    )
    spans = concat(
        transform(
            assignments, lambda match: _build_span(ASSIGN, match, value_length(match))
        ),
        transform(
            _find_matches(text, _ACCESS_KEY_PATTERN),
            lambda match: _build_span(ACCESS, match),
        ),
        transform(
            _find_matches(text, _HEX_STRING_PATTERN),
            lambda match: _build_span(HEX, match),
        ),
        transform(
            _find_random_tokens(text, policy), lambda match: _build_span(RANDOM, match)
        ),
    )
    filtered_spans = let(sort_array(spans), _drop_covered_tokens)
    return transform(filtered_spans, lambda span: span.dropFields("order"))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``text`` and ``end`` offset of each regex match.

    Spark does not return match offsets, so they are computed as a cumulative sum of lengths.
    """

    def with_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = when(
            size(matches) > 0, prefix_scan(segment_lengths, operator.add)
        ).otherwise(array())
        return zip_with(
            matches,
            ends,
            lambda match, end: struct(*alias_columns(text=match, end=end)),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), with_end_offsets)


def _build_span(kind: str, match: Column, value_length: Column | None = None) -> Column:
    start = match["end"] - length(match["text"])
    end = match["end"]
    value_start = start if value_length is None else end - value_length
    order = lit(KINDS.index(kind))
    return struct(
        *alias_columns(
            start=start, order=order, end=end, kind=lit(kind), value_start=value_start
        )
    )


def _find_random_tokens(text: Column, policy: ScanPolicy) -> Column:
    def has_mixed_char_classes(match: Column) -> Column:
        return (
            sum(
                match["text"].rlike(char_class).cast("int")
                for char_class in _CHAR_CLASS_PATTERNS
            )
            > 1
        )

    pattern = (
        f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{policy.min_token_length},}}"
    )
    scored_tokens = transform(
        F.filter(_find_matches(text, pattern), has_mixed_char_classes),
        lambda match: match.withField(
            "p_value", randomness.text_p_value(match["text"])
        ),
    )
    return randomness.benjamini_hochberg(scored_tokens, policy.false_discovery_rate)


def _drop_covered_tokens(spans: Column) -> Column:
    def filter_uncovered(running_max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != RANDOM)
            | (span["end"] > before(running_max_ends, i)),
        )

    return let(prefix_scan(spans["end"], greatest), filter_uncovered)


def _replace(text: Column, secrets: Column, marker: str) -> Column:
    """Replace secret values by joining the text between them with ``marker``.

    With starts and ends sorted independently, the text from an end to the next start has no
    secrets. The text is sliced as an array because each ``substring`` call would rescan it from the
    beginning.
    """
    slice_inputs = struct(
        *alias_columns(
            characters=split(text, ""),
            starts=array_append(sort_array(secrets["value_start"]), length(text)),
            ends=sort_array(secrets["end"]),
        )
    )

    def join_gaps(inputs: Column) -> Column:
        def extract_gap(gap_end: Column, i: Column) -> Column:
            gap_start = before(inputs["ends"], i)
            is_first_or_last = (i == 0) | (i == size(inputs["ends"]))
            characters = F.slice(
                inputs["characters"], gap_start + 1, gap_end - gap_start
            )
            return when(
                is_first_or_last | (gap_end > gap_start), array_join(characters, "")
            )

        return array_join(transform(inputs["starts"], extract_gap), marker)

    return let(slice_inputs, join_gaps)
