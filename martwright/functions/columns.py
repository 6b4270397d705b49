"""Shared helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, when

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false, so that filtering on its negation keeps null rows."""
    return coalesce(condition, lit(False))


def as_flag(condition: Column) -> Column:
    """Convert a condition to a TINYINT flag: 1 if true, 0 if false or null."""
    return is_true(condition).cast("tinyint")


def sum_or_zero(value: ColumnLike, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if none match."""
    filtered_value = (
        as_column(value) if where is None else when(where, as_column(value))
    )
    return coalesce(F.sum(filtered_value), lit(0))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, but
    does not push those filters through a generator. The struct is therefore projected first, so
    common subexpressions are computed only once, and then flattened with a generator.
    """
    projected_df = df.withColumn("_record", struct_expr)
    return projected_df.select("*", inline(array("_record"))).drop("_record")
