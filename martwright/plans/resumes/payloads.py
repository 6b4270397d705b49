"""JSON parsing for downloaded resumes. Malformed payloads are reported and never fail a load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    exists,
    from_json,
    isnull,
    json_array_length,
    lit,
    schema_of_variant,
    transform,
    when,
)

from martwright.functions.columns import is_true, with_struct_fields
from martwright.functions.text import is_blank
from martwright.sources.layout import Field, names
from martwright.sources.schemas import RESUME_FIELDS

# Minimal schema for language detection; the parser skips all other fields.
TEXT_FIELDS = (
    Field("id", "string", "Resume"),
    Field("title", "string", "Job wanted"),
    Field(
        "experience", "array<struct<position:string,description:string>>", "Jobs held"
    ),
)

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_mismatch",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # By default, the parser rejects strings longer than 20 million characters.
    "maxStringLen": str(2**31 - 1),
}


def _parse_with_sentinel(fields: Sequence[Field]) -> Column:
    """Parse the payload in a wrapper object whose trailing sentinel field confirms a full parse.

    Without the wrapper, the parser would ignore trailing text and return partial results for a
    truncated payload. The payload is also validated inside an array: text that can follow a value
    in an object cannot follow one in an array, so a payload valid in both is exactly one JSON
    value. The id is parsed as a variant because a string field would also accept a number.
    """
    fields_ddl = ",".join(
        f"{name}:{'variant' if name == 'id' else dtype}" for name, dtype, _ in fields
    )
    wrapped_json = concat(lit('{"_resume":'), "payload", lit(',"_complete":true}'))
    schema = f"_resume struct<{fields_ddl}>, _complete boolean, _mismatch string"
    is_single_value = json_array_length(concat(lit("["), "payload", lit("]"))) == 1
    return from_json(when(is_single_value, wrapped_json), schema, _STRICT_JSON_OPTIONS)


def parse_downloads(
    downloads: DataFrame, fields: Sequence[Field] = RESUME_FIELDS
) -> DataFrame:
    """Add the parsed resume fields and a ``problem`` column, which is null for readable payloads.

    A payload is readable if it is a JSON object with a string ``id`` and its ``experience``, if
    present, is an array of objects. For any other payload, the resume fields are null.
    """
    resume = col("_resume")
    jobs = resume["experience"]
    jobs_parse_failed = jobs.isNull() & col("_mismatch").isNotNull()
    error_reason = (
        when(is_blank("payload"), "empty")
        .when(~is_true(col("_complete")), "not_json")
        .when(~is_true(schema_of_variant(resume["id"]) == "STRING"), "no_id")
        .when(jobs_parse_failed | exists(jobs, isnull), "bad_experience")
    )
    resume_cols = {name: resume[name] for name in names(fields)} | {
        "id": resume["id"].cast("string")
    }
    return (
        with_struct_fields(downloads, _parse_with_sentinel(fields))
        .withColumn("problem", error_reason)
        .withColumns(
            {name: when(is_readable(), value) for name, value in resume_cols.items()}
        )
        .drop("_resume", "_complete", "_mismatch")
    )


def is_readable() -> Column:
    """Return whether a parsed download contains a valid resume."""
    return col("problem").isNull()


def parse_readable_resumes(
    downloads: DataFrame, fields: Sequence[Field] = RESUME_FIELDS
) -> DataFrame:
    """Parse the downloads and drop those with malformed payloads."""
    return (
        parse_downloads(downloads, fields)
        .where(is_readable())
        .drop("payload", "problem")
    )


def flatten_jobs(resumes: DataFrame) -> DataFrame:
    """Replace ``experience`` with one string array per field, for tools without struct support."""
    job_schema = resumes.schema["experience"].dataType.elementType
    jobs = col("experience")
    array_cols = {
        f"job_{name}": jobs[name] for name in job_schema.names if name != "employer"
    }
    array_cols["job_industries"] = transform(
        jobs["industries"], lambda x: array_join(x, ";")
    )
    array_cols |= {
        f"employer_{name}": jobs["employer"][name]
        for name in job_schema["employer"].dataType.names
    }
    experience_idx = resumes.columns.index("experience")
    column_order = [
        *resumes.columns[:experience_idx],
        *array_cols,
        *resumes.columns[experience_idx + 1 :],
    ]
    return resumes.withColumns(array_cols).select(column_order)
