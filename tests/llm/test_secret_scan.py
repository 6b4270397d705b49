"""Test secret scanning against a Python regex reference. All credentials in this file are fake."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, size

from martwright.llm import queries, randomness
from martwright.llm.secret_scan import find_secrets, redact_secrets
from tests.llm import corpora
from tests.support import get_physical_plan, collect_sorted_rows

ASSIGNMENT_REGEX = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_REGEX, re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015"
BARE_KEY = "q7Zk2LmX9vB4tRw8YcN1sHd6JfP3gAe5"
EDGE_CASE_TEXTS = [
    None,
    "",
    f'😀é Token\' : "{HEX_SECRET}" and {HEX_SECRET[1:]} x{HEX_SECRET}{HEX_SECRET}',
    "password=short API_KEY=1234567 apikey=12345678 paſſword=12345678 secret\t=12345678",
    "token=token:abcdefghij passwd = token=abcdefghij",
    "AKIA01234567890 AKIA012345678901 xAKIAAKIA" + "0" * 32,
    f"a key {BARE_KEY} on its own",
    "secret=abcdefgh " * 5_000 + "é" * 200_000 + HEX_SECRET,
]


def find_expected_spans(text):
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def assert_valid_report(report_rows, input_rows):
    expected = Counter()
    for doc_id, text in input_rows:
        spans = find_expected_spans(text)
        counts = (sum(span.startswith(kind) for span in spans) for kind, *_ in PATTERNS)
        expected[
            doc_id, *counts, sha256(",".join(spans).encode()).hexdigest(), *spans
        ] += 1
    assert expected == Counter(
        (*row[:5], *re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
        for row in report_rows
    )


def test_edge_case_spans_match_regex_reference(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, EDGE_CASE_TEXTS[2]),
        (2, EDGE_CASE_TEXTS[2]),
    ]
    data_dir = corpora.write_data_dir(
        tmp_path, documents=corpora.create_documents_df(spark, rows)
    )
    assert_valid_report(queries.secret_report(spark, data_dir).collect(), rows)


def test_sample_scan_has_no_shuffles_udfs_or_false_positives(spark, sample_dir):
    report_df = queries.secret_report(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(report_df))
    report_rows = report_df.collect()
    assert_valid_report(
        report_rows, corpora.read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert any(row.spans for row in report_rows) and not any(
        row.n_random for row in report_rows
    )


def test_detects_bare_keys_but_not_identifiers(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in randomness.ENCODINGS.values()
        for length in (24, 31, 64)
        for _ in range(20)
    ]
    words = "get user account manager request factory session data value index server".split()
    identifiers = [
        separator.join(map(case_fn, rng.sample(words, 5)))
        + rng.choice(["", "2", "2024"])
        for separator, case_fn in (
            ("", str.title),
            ("_", str.lower),
            ("-", str.title),
            ("/", str),
        )
        for _ in range(100)
    ]
    docs_df = corpora.create_documents_df(
        spark, enumerate(f"see {token}." for token in keys + identifiers)
    )
    flagged_ids = [row.doc_id for row in find_secrets(docs_df).collect() if row.secrets]
    assert sum(doc_id < len(keys) for doc_id in flagged_ids) >= 0.95 * len(keys)
    assert sum(doc_id >= len(keys) for doc_id in flagged_ids) <= 0.02 * len(identifiers)


def test_randomness_statistics_match_reference_formulas(spark):
    result = (
        spark.range(1)
        .select(randomness.run_randomness_tests(lit(HEX_SECRET)))
        .first()[0]
    )
    values = [int(digit, 16) for digit in HEX_SECRET]
    length = len(HEX_SECRET)
    chi_squared = sum(
        (values.count(value) - length / 16) ** 2 / (length / 16) for value in range(16)
    )
    adjacent_pairs = list(zip(values, values[1:]))
    runs = 1 + sum((left < 8) != (right < 8) for left, right in adjacent_pairs)
    covariance = sum((left - 7.5) * (right - 7.5) for left, right in adjacent_pairs)
    assert result.encoding == "hex"
    assert result[1:] == pytest.approx(
        (
            ((chi_squared / 15) ** (1 / 3) - 1 + 2 / 135) / math.sqrt(2 / 135),
            ((length + 1) / 2 - runs) / math.sqrt((length - 1) / 4),
            covariance / (255 / 12) / math.sqrt(length - 1),
        )
    )


def test_benjamini_hochberg_adjusts_borderline_p_value_per_family(spark):
    families = [[0.04], [0.04, 0.9, 0.8], [0.04, 0.001, 0.035], []]
    rows = [
        (family_id, [(p,) for p in family]) for family_id, family in enumerate(families)
    ]
    p_values_df = spark.createDataFrame(
        rows, "family int, tests array<struct<p_value: double>>"
    )
    counts_df = p_values_df.select(
        "family", size(randomness.benjamini_hochberg(col("tests"), 0.05))
    )
    assert collect_sorted_rows(counts_df) == [(0, 1), (1, 0), (2, 3), (3, 0)]


def test_redaction_replaces_only_secret_values(spark):
    cases = {
        None: None,
        "nothing to hide": "nothing to hide",
        f'é token = "{HEX_SECRET}", then {BARE_KEY}😀': 'é token = "#", then #😀',
        f"{HEX_SECRET} AKIA012345678901{HEX_SECRET[1:]}ab": "# #",
        "secret=abcdefgh " * 3_000: "secret=# " * 3_000,
    }
    docs_df = corpora.create_documents_df(spark, enumerate(cases))
    redacted_df = redact_secrets(docs_df, marker="#")
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(cases.values())
    )


def test_empty_input_returns_no_secrets(no_docs):
    assert find_secrets(no_docs).collect() == []
