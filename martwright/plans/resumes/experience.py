"""Work experience metrics computed from the job history in candidate resumes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    desc,
    isnull,
    least,
    lit,
    struct,
    transform,
    when,
)

from martwright.functions.columns import alias_columns, with_struct_fields
from martwright.functions.intervals import interval_coverage
from martwright.functions.times import parse_date
from martwright.operators.ranking import top_k


def compute_work_experience(resumes: DataFrame) -> DataFrame:
    """Compute days worked and the longest employment gap for the latest version of each resume.

    A job is included if its start date is valid and its end date is either null or a valid date on
    or after the start. End dates are capped at the date the resume was saved, and overlapping days
    count once. Metrics are computed before the shuffle, and only the jobs' date fields are read.
    """
    jobs = arrays_zip(
        *alias_columns(start=col("experience.start"), end=col("experience.end"))
    )
    intervals_df = resumes.select(
        "id", "saved_dttm", transform(jobs, _job_interval).alias("terms")
    )
    metrics = alias_columns(
        job_count=_array_size_or_zero(col("terms")),
        undated_jobs=_array_size_or_zero(F.filter("terms", isnull)),
        experience_days=col("days"),
        first_work_dt=col("first_day"),
        last_work_dt=col("last_day"),
        longest_break_days=col("longest_gap"),
    )
    versions_df = with_struct_fields(
        intervals_df, interval_coverage(col("terms"))
    ).select("id", "saved_dttm", *metrics)
    return top_k(versions_df, ["id"], [desc("saved_dttm")], 1).drop("rank")


def _job_interval(job: Column) -> Column:
    """Return a job's date interval, or null if its dates are invalid."""
    start = parse_date(job["start"])
    end = parse_date(job["end"])
    has_valid_dates = start.isNotNull() & (job["end"].isNull() | (end >= start))
    capped_end = least(end, col("saved_dttm").cast("date"))
    return when(has_valid_dates, struct(*alias_columns(start=start, end=capped_end)))


def _array_size_or_zero(array_col: Column) -> Column:
    return coalesce(array_size(array_col), lit(0))
