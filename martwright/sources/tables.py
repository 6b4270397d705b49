"""Managed Parquet tables in the session catalog, with overwrite, append and upsert operations."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import date
from secrets import randbits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from martwright.functions.columns import sum_or_zero
from martwright.session import scoped_defaults, scoped_settings
from martwright.sources.layout import Layout, format_column_list, names, sql_string
from martwright.sources.scratch import materialize_with_metrics

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_WRITE_ATTEMPT = "mapreduce.job.application.attempt.id"
_PROPERTY_PREFIX = "martwright."
_NESTED_TYPES = ("array", "map", "struct")

# The per-column sketches have no common subexpressions, so elimination only adds overhead.
_ANALYZE_SETTINGS = {"spark.sql.subexpressionElimination.enabled": "false"}
# Every task initializes one sketch per column, which costs far more than opening a file. Spark's
# default open cost adds 4 MB per file, which would launch a task for every few small files.
_PARTITIONED_ANALYZE_SETTINGS = _ANALYZE_SETTINGS | {
    "spark.sql.files.openCostInBytes": "64k"
}

# Distributes rows across tasks. Each task writes one file per table partition it has rows for.
Repartitioner = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A managed Parquet table with a declared layout. Concurrent writers are not supported.

    Writes to a partitioned table are rebalanced first, which splits large partitions across tasks
    and coalesces small ones. Disable ``rebalance`` if each task already covers few partitions.
    """

    spark: SparkSession
    name: str
    layout: Layout
    rebalance: bool = True

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table with its columns in the declared order."""
        return self.spark.table(self.name).select(names(self.layout.fields))

    def create(self) -> None:
        """Create the table, including its comments, if it does not exist."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} {self.layout.definition()}"
        )

    def drop(self) -> None:
        """Drop the table if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def recreate(self) -> None:
        """Drop and recreate the table, which also applies any layout changes."""
        self.drop()
        self.create()

    def truncate(self) -> None:
        """Truncate the table if it exists."""
        if self.exists():
            self.mark_loaded(False)
            self.spark.sql(f"TRUNCATE TABLE {self.name}")

    def note(self, key: str) -> str | None:
        """Return a table property written by ``set_note``, or None if it is not set."""
        if not self.exists():
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        return properties.get(_PROPERTY_PREFIX + key)

    def set_note(self, key: str, value: str) -> None:
        """Record a job's progress in the table properties."""
        assignment = f"{sql_string(_PROPERTY_PREFIX + key)} = {sql_string(value)}"
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({assignment})")

    def once(self, run_id: str, step: str, action: Callable[[], object]) -> None:
        """Execute a step on this table unless an earlier attempt of the same run completed it."""
        if self.note(step) != run_id:
            action()
            self.set_note(step, run_id)

    def is_loaded(self) -> bool:
        """Return whether a full load completed. The table also exists after an interrupted load."""
        return self.note("loaded") == "true"

    def mark_loaded(self, loaded: bool = True) -> None:
        """Record that a full load has completed (True) or is about to start (False)."""
        self.set_note("loaded", str(loaded).lower())

    def analyze(self) -> None:
        """Compute statistics for the table and all its non-nested columns in a single scan."""
        fields = self.layout.fields
        column_list = format_column_list(
            name for name, dtype, _ in fields if not dtype.startswith(_NESTED_TYPES)
        )
        if not column_list:
            return
        settings = (
            _PARTITIONED_ANALYZE_SETTINGS
            if self.layout.partition_by
            else _ANALYZE_SETTINGS
        )
        _log.info("analyzing %s", self.name)
        with self._tuned(), scoped_defaults(self.spark, settings):
            self.spark.sql(
                f"ANALYZE TABLE {self.name} COMPUTE STATISTICS FOR COLUMNS {column_list}"
            )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table, including partitions that receive no rows."""
        self.create()
        self.mark_loaded(False)
        self._insert_overwrite(rows, "static")
        self.mark_loaded()

    def quarantine(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with rejected rows, warn if there are any, and read them back."""
        self.overwrite(rows)
        if count := self.read().count():
            _log.warning("%d rows were set aside in %s", count, self.name)
        return self.read()

    def publish(self, rows: DataFrame) -> DataFrame:
        """Drop and recreate the table, load it, refresh its statistics and read it back."""
        self.drop()
        self.overwrite(rows)
        self.analyze()
        return self.read()

    def reload(self, rows: DataFrame) -> DataFrame:
        """Like ``publish``, but truncate the table instead of dropping it, to preserve grants."""
        self.truncate()
        self.overwrite(rows)
        self.analyze()
        return self.read()

    def partitions(self) -> set[str]:
        """Return the partition values registered in the catalog, as strings."""
        partition_specs = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {spec.partition("=")[2] for (spec,) in partition_specs}

    def append(
        self, run_date: date, get_rows_since: Callable[[date | None], DataFrame]
    ) -> None:
        """Write a run's rows to the ``run_date`` partition, unless this or a later run completed.

        ``get_rows_since`` receives the date of the last completed run, if any, and may read the
        table. A run is complete only once its rows are written. Partitions left by an interrupted
        run are dropped first.
        """
        self.create()
        last_run = self.note("last_run") or ""
        if run_date.isoformat() > last_run:
            self.drop_partitions(
                [value for value in self.partitions() if value > last_run]
            )
            rows = get_rows_since(date.fromisoformat(last_run) if last_run else None)
            self.overwrite_partition(rows, run_date)
            self.set_note("last_run", run_date.isoformat())

    def insert(self, rows: DataFrame) -> None:
        """Insert the rows as new files. Unlike ``append``, this is not idempotent."""
        # Resume any interrupted merge now; resuming it later could overwrite the inserted rows.
        self.resume_merge()
        _log.info("adding to %s", self.name)
        with self._tuned():
            self._arrange(rows).write.insertInto(self.name)

    def overwrite_partition(self, rows: DataFrame, value: int | date) -> None:
        """Overwrite a single partition. ``rows`` does not need to include the partition column.

        The rows may be derived from the table's other partitions.
        """
        partition_col = self.layout.partition_by
        partition_spec = self._partition(value)
        _log.info("loading %s %s", self.name, partition_spec)
        # Register the partition first so the drop also deletes files from an interrupted write.
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_spec}")
        self.drop_partitions([value])
        partition_df = self.layout.conform(
            rows.withColumn(partition_col, lit(value))
        ).drop(partition_col)
        if self.layout.sort_by:
            partition_df = partition_df.sortWithinPartitions(*self.layout.sort_by)
        self.spark.sql(
            f"INSERT INTO {self.name} {partition_spec} TABLE {{rows}}",
            rows=partition_df,
        )

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._insert_overwrite(rows, "dynamic")

    def drop_partitions(self, values: Collection[int | date | str]) -> None:
        """Drop the given partitions, ignoring any that do not exist."""
        if values:
            partition_specs = ", ".join(self._partition(value) for value in values)
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_specs}")

    def partitions_of(self, rows: DataFrame) -> set[int | date]:
        """Return the distinct partition values in ``rows``."""
        return {
            value
            for (value,) in rows.select(self.layout.partition_by).distinct().collect()
        }

    def read_partitions(self, values: Collection[int | date | None]) -> DataFrame:
        """Read the given partitions. Partition pruning skips all other files."""
        partition_col = col(self.layout.partition_by)
        is_requested = partition_col.isin(
            [value for value in values if value is not None]
        )
        return self.read().where(
            is_requested | partition_col.isNull() if None in values else is_requested
        )

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions present in ``rows``, or the whole table if it is unpartitioned."""
        if not self.layout.partition_by:
            return self.read()
        return self.read_partitions(self.partitions_of(rows))

    def rewrite_partitions(
        self, rows: DataFrame, repartitioner: Repartitioner | None = None
    ) -> None:
        """Like ``overwrite_partitions``, for rows derived from the partitions they replace.

        Parquet has no transactions, so the rows are written to a staging table first to avoid data
        loss if the job fails while files are being replaced. Call ``resume_merge`` before deriving
        the rows. ``repartitioner`` replaces rebalancing, to control the number of output files.
        """
        self._pending.overwrite(rows)
        self.resume_merge(repartitioner)

    def merge(
        self, changes: DataFrame, keys: Sequence[str], is_new: Column | None = None
    ) -> DataFrame:
        """Upsert rows by key, rewriting only the affected partitions.

        ``changes`` must have one row per key and no null keys. It may be derived from this table;
        if so, call ``resume_merge`` before reading the table. The keys must include the partition
        column. Returns the applied changes.

        ``is_new`` flags changes whose keys a lookup has confirmed are not in the table. A partition
        that receives only such inserts is appended to instead of rewritten. Repeat the lookup
        before retrying an interrupted merge.
        """
        partition_col = self.layout.partition_by
        if partition_col and partition_col not in keys:
            raise ValueError(
                f"the keys must include the partition column {partition_col}"
            )
        metric_exprs = {"rows": F.count("*")}
        if partition_col and is_new is not None:
            metric_exprs["corrected"] = collect_set(
                when(~is_new, col(partition_col).cast("string"))
            )
        changes, metrics = materialize_with_metrics(changes, "changes", **metric_exprs)
        if metrics["rows"]:
            upserts_df = changes
            if "corrected" in metrics and (
                insert_only_partitions := self.partitions() - set(metrics["corrected"])
            ):
                is_insert_only = (
                    col(partition_col).cast("string").isin(insert_only_partitions)
                )
                self._add_files(changes.where(is_insert_only))
                upserts_df = changes.where(~is_insert_only)
            unchanged_df = self.read_partitions_of(upserts_df).join(
                upserts_df.select(*keys), list(keys), "left_anti"
            )
            self.rewrite_partitions(
                unchanged_df.unionByName(self.layout.conform(upserts_df))
            )
        return changes

    def resume_merge(self, repartitioner: Repartitioner | None = None) -> None:
        """Complete a pending merge if its rows were fully staged; otherwise discard it."""
        staging_table = self._pending
        if staging_table.is_loaded():
            if repartitioner:
                replace(self, rebalance=False).overwrite_partitions(
                    repartitioner(staging_table.read())
                )
            else:
                self.overwrite_partitions(staging_table.read())
            staging_table.mark_loaded(False)
        staging_table.drop()

    @property
    def _pending(self) -> Table:
        layout = Layout(f"Rows on their way into {self.name}", self.layout.fields)
        return replace(self, name=f"{self.name}__pending", layout=layout)

    def _partition(self, value: int | date | str) -> str:
        return f"PARTITION (`{self.layout.partition_by}` = {sql_string(str(value))})"

    def _tuned(self) -> AbstractContextManager:
        """Match parallelism to the available cores for tables with many small partitions.

        By default, Spark lists partitions with one task per directory, and coalesces a small
        shuffle into a single task that then opens every partition's file sequentially.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        settings = {_LISTING_PARALLELISM: str(num_cores), _MIN_PARTITION_SIZE: "64k"}
        return scoped_defaults(self.spark, settings if self.layout.partition_by else {})

    def _add_files(self, rows: DataFrame) -> None:
        """Insert into registered partitions, so a failure leaves each row either visible or absent.

        Each write uses its own attempt directory. With a shared directory, it would also commit
        the files left behind by a killed write.
        """
        try:
            with scoped_settings(self.spark, {_WRITE_ATTEMPT: str(randbits(31))}):
                self.insert(rows)
        finally:
            self.spark.catalog.refreshTable(self.name)

    def _insert_overwrite(self, rows: DataFrame, mode: str) -> None:
        _log.info("loading %s", self.name)
        # Set the mode on the session because insertInto ignores the equivalent writer option.
        with self._tuned(), scoped_settings(self.spark, {_OVERWRITE_MODE: mode}):
            self._arrange(rows).write.insertInto(self.name, overwrite=True)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        layout = self.layout
        rows = layout.conform(rows)
        sort_cols = list(layout.sort_by)
        if layout.buckets:
            return (
                rows.repartition(layout.buckets, *sort_cols) if self.rebalance else rows
            )
        if layout.partition_by:
            rows = (
                rows.hint("rebalance", layout.partition_by) if self.rebalance else rows
            )
            sort_cols.insert(0, layout.partition_by)
        return rows.sortWithinPartitions(*sort_cols) if sort_cols else rows


def partition_sizes(df: DataFrame, partition_by: str) -> DataFrame:
    """Count rows, files and bytes per partition of a file-based table. Reads no data columns."""
    files_df = df.groupBy(
        partition_by, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return files_df.groupBy(partition_by).agg(
        sum_or_zero("count").alias("row_count"),
        F.count("*").alias("file_count"),
        sum_or_zero("file_size").alias("size_bytes"),
    )


def partition_stats(df: DataFrame, partition_by: str) -> DataFrame:
    """Return ``partition_sizes`` plus a grand total row with a null partition value."""
    sizes_df = partition_sizes(df, partition_by)
    total_df = sizes_df.agg(
        *(sum_or_zero(name).alias(name) for name in sizes_df.columns[1:])
    )
    return sizes_df.unionByName(total_df, allowMissingColumns=True)
