"""Table definitions: columns, comments, partitioning and sort order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame


def sql_string(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_column_list(columns: Iterable[str]) -> str:
    """Format column names as a backtick-quoted, comma-separated list."""
    return ", ".join(f"`{column}`" for column in columns)


class Field(NamedTuple):
    """A column with its Spark SQL type and the comment shown in the catalog."""

    name: str
    type: str
    comment: str


def to_ddl(fields: Iterable[Field]) -> str:
    """Format fields as a DDL column list for ``CREATE TABLE`` or a reader schema."""
    return ", ".join(
        f"`{name}` {dtype} COMMENT {sql_string(comment)}"
        for name, dtype, comment in fields
    )


def names(fields: Iterable[Field]) -> list[str]:
    """Return the field names in order."""
    return [field.name for field in fields]


def infer_fields(
    df: DataFrame, comments: Mapping[str, str] | None = None
) -> list[Field]:
    """Infer fields from a DataFrame's schema, for outputs whose columns depend on the input.

    Each comment comes from ``comments``, falling back to the column metadata, then the column name.
    """
    fields = []
    for column in df.schema:
        default_comment = (
            column.metadata.get("comment") or column.name.replace("_", " ").capitalize()
        )
        comment = (comments or {}).get(column.name, default_comment)
        fields.append(Field(column.name, column.dataType.simpleString(), comment))
    return fields


@dataclass(frozen=True)
class Layout:
    """A table's schema and physical layout.

    If ``buckets`` is set, rows are also hashed into that many buckets by the ``sort_by`` columns.
    """

    comment: str
    fields: Sequence[Field]
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    buckets: int | None = None

    @property
    def stored_fields(self) -> list[Field]:
        """The fields in catalog order, with the partition column last."""
        return sorted(self.fields, key=lambda field: field.name == self.partition_by)

    def by_run(self) -> Layout:
        """Return a copy for an append-only table, partitioned by an added ``run_dt`` column."""
        run_field = Field("run_dt", "date", "Run that added the row")
        return replace(
            self, fields=[*self.fields, run_field], partition_by=run_field.name
        )

    def definition(self) -> str:
        """Return the DDL that follows the table name in ``CREATE TABLE``."""
        clauses = [
            f"({to_ddl(self.stored_fields)}) USING parquet COMMENT {sql_string(self.comment)}"
        ]
        if self.partition_by:
            clauses.append(f"PARTITIONED BY (`{self.partition_by}`)")
        if self.buckets:
            keys = format_column_list(self.sort_by)
            clauses.append(
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS"
            )
        return " ".join(clauses)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to the table schema, since inserts resolve columns by position."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype, _ in self.stored_fields
            )
        )
