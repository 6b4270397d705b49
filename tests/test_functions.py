"""Tests for the week, time, text and alphabet column expressions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, from_json, lit, weekofyear

from martwright.functions import alphabet, text, times, weeks
from martwright.functions.columns import as_flag, with_struct_fields
from tests.support import get_physical_plan


def evaluate_columns(spark, data_type: str, values, *columns):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.select(*columns).collect()
    ]


def test_week_ending_maps_each_day_to_sunday(spark):
    days = [date(2025, 10, 26) + timedelta(days=offset) for offset in range(9)]
    expected = [date(2025, 10, 26), *[date(2025, 11, 2)] * 7, date(2025, 11, 9), None]
    assert (
        evaluate_columns(spark, "date", [*days, None], weeks.week_ending("x"))
        == expected
    )


def test_iso_year_can_differ_from_calendar_year(spark):
    days = [date(2025, 9, 7), date(2023, 1, 1)]
    actual = evaluate_columns(spark, "date", days, weekofyear("x"), weeks.iso_year("x"))
    assert actual == [(36, 2025), (52, 2022)]


def test_weeks_between_is_negative_for_earlier_dates(spark):
    days = [date(2025, 1, 4), date(2025, 1, 5), date(2025, 1, 11), date(2025, 1, 12)]
    week_offset = weeks.weeks_between("x", lit(date(2025, 1, 5)))
    assert evaluate_columns(spark, "date", days, week_offset) == [-1, 0, 0, 1]


@pytest.mark.parametrize(
    "run_date", [date(2025, 11, 3), date(2025, 11, 6), date(2025, 11, 9)]
)
def test_reporting_period_contains_only_complete_weeks(run_date):
    expected = [
        date(2025, 10, 12),
        date(2025, 10, 19),
        date(2025, 10, 26),
        date(2025, 11, 2),
    ]
    assert weeks.ReportingPeriod.before(run_date).sundays == expected


def test_reporting_period_includes_first_and_last_microsecond(spark):
    timestamps = ["2025-10-05 23:59:59.999999", "2025-10-06"]
    timestamps += ["2025-11-02 23:59:59.999999", "2025-11-03"]
    period = weeks.ReportingPeriod.before(date(2025, 11, 3))
    in_period = period.contains(col("x").cast("timestamp_ntz"))
    assert evaluate_columns(spark, "string", timestamps, in_period) == [
        False,
        True,
        True,
        False,
    ]


def test_parse_time_accepts_only_supported_formats(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        "2025",
        "2025-02-29",
        "0000-01-01",
        "2025-01-01T10:00:00",
        "2025-01-01 ",
        "",
        None,
    ]
    parsed = evaluate_columns(
        spark, "string", [*valid, *invalid], times.parse_time("x")
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_hour_start_preserves_hour_in_dst_gap(spark):
    hour = times.hour_start(col("x").cast("timestamp_ntz"))
    assert evaluate_columns(spark, "string", ["2025-03-09 02:59:59.9"], hour) == [
        datetime(2025, 3, 9, 2)
    ]


def test_as_flag_maps_null_to_zero(spark):
    assert evaluate_columns(spark, "int", [50, 49, None], as_flag(col("x") >= 50)) == [
        1,
        0,
        0,
    ]


def test_join_non_empty_skips_null_and_empty_but_keeps_whitespace(spark):
    parts = [["a", None, "", " ", "b"], [None, ""], []]
    assert evaluate_columns(
        spark, "array<string>", parts, text.join_non_empty("x")
    ) == ["a   b", "", ""]


def test_is_blank_matches_unicode_whitespace(spark):
    texts = [None, "", " \t\r\n  ", "​", " . "]
    assert evaluate_columns(spark, "string", texts, text.is_blank("x")) == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_ngrams_overlap_and_preserve_code_points(spark):
    ngrams = evaluate_columns(
        spark, "string", ["a😀\nб", "ab"], text.character_ngrams("x", 3)
    )
    assert ngrams == [["a😀\n", "😀\nб"], []]


def test_letter_counts_match_python_across_code_points(spark):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code <= 0xDFFF]
    texts = [
        "".join(characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    alphabets = ("абвгдеёжзийклмнопрстуфхцчшщъыьэюя", "abcdefghijklmnopqrstuvwxyz")
    expected = [
        tuple(
            sum(letter in letters for letter in chunk.lower()) for letters in alphabets
        )
        for chunk in texts
    ]
    counts = evaluate_columns(spark, "string", texts, alphabet.count_letters("x"))
    assert list(map(tuple, counts)) == expected


def test_majority_and_threshold_language_detection_boundaries(spark):
    expected = {
        "a" * 80 + "я" * 20: ("eng", "eng"),
        "a" * 79 + "я" * 21: ("eng", "rus"),
        "a" * 5 + "я" * 5: ("unknown", "rus"),
        "я" * 25_001 + "a" * 100_000: ("eng", "rus"),
        "Ё": ("rus", "rus"),
        "123 + é": ("unknown", "unknown"),
        "": ("unknown", "unknown"),
        None: ("unknown", "unknown"),
    }
    counts = alphabet.count_letters("x")
    latin = counts["latin_letters"]
    cyrillic = counts["cyrillic_letters"]
    by_majority = alphabet.detect_language_by_majority(latin, cyrillic)
    by_threshold = alphabet.detect_language_by_threshold(
        alphabet.letter_share(latin, cyrillic)
    )
    assert evaluate_columns(spark, "string", expected, by_majority, by_threshold) == [
        *expected.values()
    ]


def test_is_english_rejects_percentage_threshold(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        alphabet.is_english("x", 80)


def test_filters_do_not_duplicate_expensive_expression(spark):
    df = spark.createDataFrame([('{"a": 1, "b": 2}',), (None,)], "x string")
    flattened_df = with_struct_fields(df, from_json("x", "a int, b int"))
    assert flattened_df.count() == 2
    assert (
        get_physical_plan(flattened_df.where("a > 0 AND b > 0")).count("from_json") == 1
    )
