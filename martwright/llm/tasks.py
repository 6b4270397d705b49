"""Helpers for running vectorized code in Spark tasks on batches sized to fit in memory."""

import re
import sys
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.functions.columns import alias_columns, sum_or_zero
from martwright.llm.arrays import slices
from martwright.session import scoped_defaults
from martwright.sources.scratch import materialize

# Pickle the package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules["martwright"])

Columns = Mapping[str, Any]
Schema = StructType | str

_BLOCK_BYTES = 1 << 20
_MIN_TASK_BYTES = 1 << 22
# Per-row overhead in a task's arrays, even when the text is empty.
_ROW_BYTES = 32
# Fraction of a task's size limit that the rows of one ID may use before they must be split up.
_SKEW_SHARE_THRESHOLD = 1 / 16

_DISK_SAVING_SETTINGS = {
    # A materialized step's shuffle files are never read again, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def max_task_bytes(spark: SparkSession) -> int:
    """Return the maximum packed input size per call. Working memory is about ten times larger.

    Derived from ``spark.sql.files.maxPartitionBytes``, so a single setting sizes every step.
    """
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting).groups()
    return max(int(number) * 1024 ** " kmgtp".index(unit or " "), _MIN_TASK_BYTES)


def estimate_num_partitions(spark: SparkSession, total_bytes: float) -> int:
    """Return a partition count high enough to fit each partition in memory and use every core."""
    return max(
        int(total_bytes / max_task_bytes(spark)) + 1,
        spark.sparkContext.defaultParallelism,
    )


def measure(texts_df: DataFrame, id_col: str) -> tuple[int, bool]:
    """Return the total text size in bytes, including per-row overhead, and whether IDs are skewed.

    IDs are skewed if the rows of any duplicated ID would take up too much of a single task.
    """
    size_expr = F.sum(octet_length("text") + _ROW_BYTES)
    id_stats_df = texts_df.groupBy(id_col).agg(
        *alias_columns(size=size_expr, rows=count("*"))
    )
    skew_threshold_bytes = max_task_bytes(texts_df.sparkSession) * _SKEW_SHARE_THRESHOLD
    is_hot_id = (col("rows") > 1) & (col("size") > skew_threshold_bytes)
    total_bytes, num_hot_ids = id_stats_df.agg(
        sum_or_zero("size"), count_if(is_hot_id)
    ).first()
    return total_bytes, num_hot_ids > 0


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame to shared storage and clean up its shuffle files."""
    with scoped_defaults(rows.sparkSession, _DISK_SAVING_SETTINGS):
        return materialize(rows, label)


def store_with_metrics(
    rows: DataFrame, label: str, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``store``, but also return aggregates over all rows, observed during the write."""
    observation = Observation()
    return (
        store(rows.observe(observation, *alias_columns(**aggregates)), label),
        observation.get,
    )


def _make_table_builder(
    spark: SparkSession, schema: Schema
) -> Callable[[Columns], pa.Table]:
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)
    return lambda columns: pa.table(
        {name: columns[name] for name in arrow_schema.names}
    ).cast(arrow_schema)


def map_blocks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: Schema,
    sized_by: str | None = "text",
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Apply a function to blocks of rows without a shuffle.

    Each block holds about ``block_bytes`` of the ``sized_by`` column. If ``sized_by`` is None, each
    Arrow batch is a single block.
    """
    build_table = _make_table_builder(rows.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [slice(0, len(batch))]
            if sized_by:
                blocks = slices(
                    pc.binary_length(batch[sized_by]).to_numpy(), block_bytes
                )
            for block in blocks:
                yield from build_table(func(batch[block])).to_batches()

    return rows.mapInArrow(process_batches, schema)


def map_groups(
    rows: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: Schema
) -> DataFrame:
    """Group by ``key`` and apply a function to each group. Every group must fit in memory."""
    build_table = _make_table_builder(rows.sparkSession, schema)
    return rows.groupBy(key).applyInArrow(
        lambda group: build_table(func(group)), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: Schema,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames by ``key``. Either side may be empty."""
    build_table = _make_table_builder(left.sparkSession, schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: build_table(func(left_group, right_group)),
        schema,
    )
