"""Compaction of the small files that appends create in table partitions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, lit, pmod, xxhash64

from martwright.functions.columns import alias_columns
from martwright.session import scoped_settings
from martwright.sources.scratch import materialize
from martwright.sources.tables import Table, partition_sizes

TARGET_BYTES = 70_000_000

# A session-level maxRecordsPerFile limit would split the compacted files again.
_NO_FILE_RECORD_LIMIT = {"spark.sql.files.maxRecordsPerFile": "0"}


def compact(table: Table, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact partitions that have too many files for their size, leaving the data unchanged.

    A partition's file limit is ``ceil(size_bytes / target_bytes)``. Only partitions over the limit
    are rewritten, into at most that many files. Any interrupted compaction is resumed first, and
    table statistics are refreshed last. Returns the ``partition_sizes`` from before compaction.
    """
    column = table.layout.partition_by
    if not column or table.layout.buckets:
        raise ValueError(f"{table.name} must have partitions and no buckets")
    if target_bytes < 1:
        raise ValueError(f"the target size must be positive, not {target_bytes}")

    table.resume_merge()
    sizes_before_df = materialize(
        partition_sizes(table.read(), column), "partition-sizes"
    )
    max_files = ceil(col("size_bytes") / target_bytes)
    fragmented_df = sizes_before_df.where(col("file_count") > max_files)
    if partition_bytes := dict(fragmented_df.select(column, "size_bytes").collect()):
        file_limits = fragmented_df.select(
            *alias_columns(_partition=col(column), _allowance=max_files)
        )
        num_cores = table.spark.sparkContext.defaultParallelism
        num_tasks = max(sum(partition_bytes.values()) // target_bytes + 1, num_cores)
        repartition = partial(
            _repartition_round_robin,
            column=column,
            allowances=file_limits,
            tasks=num_tasks,
        )
        with scoped_settings(table.spark, _NO_FILE_RECORD_LIMIT):
            table.rewrite_partitions(
                table.read_partitions(partition_bytes), repartition
            )
    table.analyze()
    return sizes_before_df


def _repartition_round_robin(
    stored: DataFrame, column: str, allowances: DataFrame, tasks: int
) -> DataFrame:
    """Distribute each table partition evenly across as many tasks as its file limit allows.

    Rows are salted by file path and row index, so duplicate rows are spread out too and task
    retries are deterministic. ``allowances`` holds one file limit per partition, so it is no
    larger than the catalog's partition metadata and is safe to broadcast.
    """
    salted_df = stored.withColumn(
        "_lot", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    joined_df = salted_df.join(
        broadcast(allowances), col(column).eqNullSafe(col("_partition"))
    )
    task_id = pmod(F.hash(column) + pmod("_lot", "_allowance"), lit(tasks)).cast("int")
    return joined_df.repartitionById(tasks, task_id).select(stored.columns)
