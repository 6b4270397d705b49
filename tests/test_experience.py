"""Tests for computing work experience from overlapping jobs, using synthetic resumes."""

from datetime import date, datetime

from martwright.plans.resumes import queries
from martwright.plans.resumes.experience import compute_work_experience
from martwright.session import scoped_settings
from tests.support import create_input_df, get_physical_plan, collect_sorted_rows

SAVED_AT = datetime(2025, 1, 25, 12)


def january_date(day: int) -> date:
    return date(2025, 1, day)


def job(start: int | str | None, end: int | str | None) -> dict:
    """Build a job entry. Integers are days of January 2025; other values are used as is."""
    date_strings = (
        str(january_date(day)) if isinstance(day, int) else day for day in (start, end)
    )
    return dict(zip(("start", "end"), date_strings))


def test_counts_overlapping_days_once_and_ignores_invalid_dates(spark):
    malformed_jobs = [job(1, ""), job(" 2025-01-01", 5), job(1, "2025-02-30")]
    jobs_by_resume = {
        "overlapping": [
            job(20, None),
            job(1, 10),
            job(2, 4),
            job(1, 10),
            job(12, 13),
            job(13, 15),
        ],
        "future": [job(23, 30), job(27, None)],
        "instant": [job(3, 3)],
        "undated": [None, job(None, 5), job(5, 4), *malformed_jobs],
        "none": None,
    }
    rows = [
        {"id": name, "saved_dttm": SAVED_AT, "experience": jobs}
        for name, jobs in jobs_by_resume.items()
    ]
    outdated_row = {
        "id": "none",
        "saved_dttm": datetime(2025, 1, 9),
        "experience": [job(1, 5)],
    }
    result_df = compute_work_experience(
        create_input_df(spark, "resumes", [*rows, rows[0], outdated_row])
    )
    assert collect_sorted_rows(result_df.drop("saved_dttm")) == [
        ("future", 2, 0, 2, january_date(23), january_date(24), 0),
        ("instant", 1, 0, 0, None, None, None),
        ("none", 0, 0, 0, None, None, None),
        ("overlapping", 6, 0, 17, january_date(1), january_date(24), 5),
        ("undated", 6, 6, 0, None, None, None),
    ]


def test_experience_schema_is_pruned_to_date_fields(spark, sample_dir):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(queries.candidate_experience(spark, sample_dir))
    assert "experience:array<struct<start:string,end:string>>" in plan
