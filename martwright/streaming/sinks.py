"""Exactly-once streaming sinks on plain Parquet.

Each micro-batch overwrites its own partition, so retries are idempotent. Writes are incremental:
a batch stores only its changes rather than rewriting the whole table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.sources.layout import (
    Field,
    Layout,
    format_column_list,
    names,
    sql_string,
)
from martwright.sources.tables import Table

_BATCH_ID = Field("batch_id", "bigint", "Batch that wrote the row")
_IS_WITHDRAWN = Field(
    "is_withdrawn", "boolean", "True if this version takes the key out of view"
)

# Number of batches between full snapshots of an upsert table. This bounds how many versions a
# reader must merge. Existing tables depend on this value.
SNAPSHOT_INTERVAL = 16

_MAX_IN_LIST_VALUES = 1_000


def build_pushdown_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate that matches every row whose ``column`` value appears in the batch.

    Parquet uses it to skip pages of a log sorted by that column, so a small batch scans little of
    the history. A batch with many distinct values would skip nothing, so its predicate is ``true``.
    """
    distinct_rows = batch_df.select(column).distinct().take(_MAX_IN_LIST_VALUES + 1)
    if len(distinct_rows) > _MAX_IN_LIST_VALUES:
        return lit(True)
    return col(column).isin([value for (value,) in distinct_rows])


@dataclass(frozen=True)
class BatchLog:
    """An append-only streaming sink, partitioned by batch ID."""

    name: str
    layout: Layout

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return the stored rows."""
        table = self._table(df.sparkSession)
        last_batch_id = int(table.note("batch") or -1)
        if batch_id not in (0, last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"batch {batch_id} cannot follow batch {last_batch_id} of {self.name}: the table was "
                "dropped or replayed since the checkpoint was written, so start from a new one"
            )
        table.overwrite_partition(df, batch_id)
        table.set_note("batch", str(batch_id))
        return table.read().where(col("batch_id") == batch_id)

    def through(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read all batches up to and including the given one, with the ``batch_id`` column."""
        return self._table(spark).read().where(col("batch_id") <= batch_id)

    def _table(self, spark: SparkSession) -> Table:
        layout = self.layout
        storage_layout = Layout(
            layout.comment, [*layout.fields, _BATCH_ID], _BATCH_ID.name, layout.sort_by
        )
        table = Table(spark, self.name, storage_layout)
        table.create()
        return table


@dataclass(frozen=True)
class LiveTable:
    """A streaming sink that supports upserts and soft deletes by key.

    Consumers read the view ``name``. For each key, it returns the rows from the latest batch in
    ``<name>_versions`` that contains the key. The view advances only once a batch is fully written.
    """

    name: str
    layout: Layout
    keys: Sequence[str]
    snapshot_every: int = SNAPSHOT_INTERVAL

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert ``changes_df`` by key. Rows where ``is_withdrawn`` is true are soft-deleted."""
        spark = changes_df.sparkSession
        if _IS_WITHDRAWN.name not in changes_df.columns:
            changes_df = changes_df.withColumn(_IS_WITHDRAWN.name, lit(False))
        changes_df = self.versions.layout.conform(changes_df)
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            changes_df = self._snapshot(changes_df, batch_id)
        self.versions.append(changes_df, batch_id)
        columns = format_column_list(names(self.layout.fields))
        spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} COMMENT {sql_string(self.layout.comment)} AS "
            f"SELECT {columns} FROM ({self._latest(self._stored(batch_id))}) WHERE NOT is_withdrawn"
        )

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the latest version of each key before the given batch, with ``is_withdrawn``."""
        if batch_id == 0:
            return self.versions.through(spark, -1).drop(_BATCH_ID.name).limit(0)
        return spark.sql(self._latest(self._stored(batch_id - 1)))

    def since_snapshot(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the unmerged versions that ``before`` selects from, without a shuffle."""
        snapshot_id = (batch_id - 1) - (batch_id - 1) % self.snapshot_every
        return self.versions.through(spark, batch_id - 1).where(
            col("batch_id") >= snapshot_id
        )

    @property
    def versions(self) -> BatchLog:
        """The changelog table that holds every version of every key."""
        layout = self.layout
        changelog_layout = Layout(
            layout.comment, [*layout.fields, _IS_WITHDRAWN], sort_by=layout.sort_by
        )
        return BatchLog(f"{self.name}_versions", changelog_layout)

    def _stored(self, batch_id: int) -> str:
        snapshot_id = batch_id - batch_id % self.snapshot_every
        return (
            f"{self.versions.name} WHERE batch_id BETWEEN {snapshot_id} AND {batch_id}"
        )

    def _latest(self, source_sql: str) -> str:
        keys = format_column_list(self.keys)
        return (
            "SELECT * EXCEPT (batch_id, latest_id) FROM ("
            f"SELECT *, max(batch_id) OVER (PARTITION BY {keys}) AS latest_id FROM {source_sql}"
            ") WHERE batch_id = latest_id"
        )

    def _snapshot(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        spark = changes_df.sparkSession
        previous_df = self.before(spark, batch_id).withColumn(
            _BATCH_ID.name, lit(batch_id - 1)
        )
        combined_df = previous_df.unionByName(
            changes_df.withColumn(_BATCH_ID.name, lit(batch_id))
        )
        return spark.sql(self._latest("{both}"), both=combined_df)


@dataclass(frozen=True, kw_only=True)
class AggregateTable(LiveTable):
    """An upsert table that merges partial aggregates by key, so the stream needs no state for them.

    ``combine`` maps each non-key column to the SQL aggregate function, such as ``sum`` or ``max``,
    that merges its values across batches. Deletes are not supported.
    """

    combine: Mapping[str, str]

    def _latest(self, source_sql: str) -> str:
        keys = format_column_list(self.keys)
        agg_exprs = ", ".join(
            f"{func}(`{name}`) AS `{name}`" for name, func in self.combine.items()
        )
        return f"SELECT {keys}, {agg_exprs}, false AS is_withdrawn FROM {source_sql} GROUP BY {keys}"
