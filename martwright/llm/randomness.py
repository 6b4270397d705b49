"""Randomness tests that separate generated keys from words and identifiers, as column expressions.

A token's encoding is the smallest alphabet that contains all its characters. A key's symbols are
independent and uniform over that alphabet, so three statistics are approximately standard normal at
any length: chi-squared over the symbols, runs above and below the alphabet's midpoint, and serial
correlation (Knuth, 1997). For human-written text they grow with the square root of the length.
"""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    cbrt,
    coalesce,
    exp,
    greatest,
    instr,
    lit,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from martwright.functions.columns import alias_columns
from martwright.llm.expressions import let, total

# Encodings and their alphabets, smallest first. Character classes are contiguous so that the runs
# and correlation tests detect the long same-case sequences found in words.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": digits + ascii_uppercase + "+/" + ascii_lowercase,
    "base64url": digits + ascii_uppercase + "-_" + ascii_lowercase,
}

# Minimum drift of the combined statistic for identifiers and paths, per sqrt(length).
_MIN_DRIFT = 0.7
# A key's runs and correlation statistics have correlation 3/4, which adds to the sum's variance.
_SUM_DEVIATION = math.sqrt(3 + 2 * 0.75)
# About one key in 1,000 exceeds this many standard deviations on one of the tests.
_MAX_DEVIATION = 3.6


def run_randomness_tests(token: Column) -> Column:
    """Return the token's ``encoding`` and ``uniformity``, ``runs`` and ``correlation`` statistics.

    Each statistic is positive when the token is more structured than a random string. The result is
    null if no encoding matches. The token must have at least two characters.
    """

    def compute_statistics(encoding: Column) -> Column:
        alphabet_size = F.length(encoding["alphabet"])
        symbols = transform(
            split(token, ""), lambda c: instr(encoding["alphabet"], c) - 1
        )
        statistics = let(
            symbols,
            lambda values: struct(
                *alias_columns(
                    encoding=encoding["name"],
                    uniformity=_chi_squared_statistic(values, alphabet_size),
                    runs=_runs_statistic(values, alphabet_size),
                    correlation=_serial_correlation_statistic(values, alphabet_size),
                )
            ),
        )
        return when(encoding.isNotNull(), statistics)

    return let(_detect_encoding(token), compute_statistics)


def _detect_encoding(token: Column) -> Column:
    choices = (
        when(
            translate(token, alphabet, "") == "",
            struct(*alias_columns(name=lit(name), alphabet=lit(alphabet))),
        )
        for name, alphabet in ENCODINGS.items()
    )
    return coalesce(*choices)


def _chi_squared_statistic(values: Column, alphabet_size: Column) -> Column:
    """Return Pearson's chi-squared as a z-score, via the cube root (Wilson and Hilferty, 1931)."""
    length = size(values)
    squared_counts = transform(
        array_distinct(values),
        lambda value: (length - size(array_remove(values, value))) ** 2,
    )
    chi_squared = total(squared_counts) * alphabet_size / length - length
    variance = 2 / (9 * (alphabet_size - 1))
    return (cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / sqrt(variance)


def _runs_statistic(values: Column, alphabet_size: Column) -> Column:
    """Return a runs test z-score about the alphabet's midpoint. Positive means too few runs."""
    return _lag_one_product_sum(
        transform(values, lambda value: signum(value - (alphabet_size - 1) / 2))
    )


def _serial_correlation_statistic(values: Column, alphabet_size: Column) -> Column:
    """Return the lag-1 serial correlation statistic, using the alphabet's mean and variance."""
    stddev = sqrt((alphabet_size * alphabet_size - 1) / 12)
    return _lag_one_product_sum(
        transform(values, lambda value: (value - (alphabet_size - 1) / 2) / stddev)
    )


def _lag_one_product_sum(scores: Column) -> Column:
    """Return the standardized sum of adjacent products, for scores with mean 0 and variance 1."""

    def standardized_sum(bound_scores: Column) -> Column:
        num_pairs = size(bound_scores) - 1
        products = transform(
            F.slice(bound_scores, 2, num_pairs),
            lambda score, i: score * bound_scores[i],
        )
        return total(products) / sqrt(num_pairs)

    return let(scores, standardized_sum)


def text_p_value(token: Column) -> Column:
    """Return the probability that ordinary text of the token's length looks at least as random.

    Passing the tests is weak evidence for a short token and strong evidence for a long one, so the
    null distribution shifts with length. Returns 1 if the token fails a test or has no encoding.
    """

    def compute_p_value(result: Column) -> Column:
        statistics = [result[name] for name in ("uniformity", "runs", "correlation")]
        combined = reduce(lambda acc, x: acc + x, statistics) / _SUM_DEVIATION
        passes_tests = greatest(*map(F.abs, statistics)) <= _MAX_DEVIATION
        drift = _MIN_DRIFT * sqrt(F.length(token))
        return when(passes_tests, let(combined - drift, _normal_cdf)).otherwise(1.0)

    return let(run_randomness_tests(token), compute_p_value)


def _normal_cdf(z: Column) -> Column:
    """Approximate the normal CDF with a logistic (Bowling et al., 2009), to within 0.00015."""
    return 1 / (1 + exp(-1.5976 * z - 0.07056 * z * z * z))


def benjamini_hochberg(candidates: Column, false_discovery_rate: float) -> Column:
    """Return the candidates significant at a false discovery rate (Benjamini and Hochberg, 1995).

    ``candidates`` is an array of structs with a ``p_value`` field.
    """

    def filter_significant(bound_candidates: Column) -> Column:
        sorted_p_values = sort_array(bound_candidates["p_value"])
        passing_p_values = F.filter(
            sorted_p_values,
            lambda p, rank: p
            <= false_discovery_rate * (rank + 1) / size(bound_candidates),
        )
        return let(
            array_max(passing_p_values),
            lambda cutoff: F.filter(bound_candidates, lambda x: x["p_value"] <= cutoff),
        )

    return let(candidates, filter_significant)
