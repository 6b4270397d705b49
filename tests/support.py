"""Shared test helpers."""

import itertools
import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from martwright.sources.inputs import input_path
from martwright.sources.layout import to_ddl
from martwright.sources.schemas import INPUT_SCHEMAS


def sunday_of_week(week: int) -> date:
    """Return the Sunday of the given week, where week 0 is 2025-01-05."""
    return date(2025, 1, 5) + timedelta(weeks=week)


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Columns omitted from a dict row are null."""
    return spark.createDataFrame(list(rows), to_ddl(INPUT_SCHEMAS[table_name]))


def write_inputs(
    spark: SparkSession, data_dir: Path, tables: Mapping[str, Iterable]
) -> str:
    """Write input tables to a data directory as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            create_input_df(spark, name, rows).toArrow(),
            input_path(str(data_dir), name),
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def get_data_files(df: DataFrame) -> set[str]:
    """Return the DataFrame's data files. Spark gives every file it writes a new name."""
    return set(df.inputFiles())


def describe_table(spark: SparkSession, table: str, column: str = "") -> dict[str, str]:
    """Return the catalog metadata for a table or one of its columns."""
    return {
        row[0]: row[1]
        for row in spark.sql(f"DESCRIBE EXTENDED {table} {column}").collect()
    }


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_failure_after(
    monkeypatch, target_class: type, method_name: str, calls: int = 1
) -> None:
    """Patch a method to raise ``Stopped`` once, right after call number ``calls`` completes."""
    original = getattr(target_class, method_name)
    counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == calls:
            raise Stopped
        return result

    monkeypatch.setattr(target_class, method_name, wrapper)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each input table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = input_path(data_dir, name)
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    actual_counts = _count_rows(actual)
    expected_counts = _count_rows(expected)
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    message = f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    assert len(extra) == len(missing), message
    assert all(map(_is_close, extra, missing)), message


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list<{format_type(data_type.value_type)}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _count_rows(table: pa.Table) -> Counter:
    return Counter(
        zip(*(map(_to_hashable, column.to_pylist()) for column in table.columns))
    )


def _to_hashable(value):
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (2, value) if isinstance(value, str) else (1, value)
    )


def _is_close(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other
