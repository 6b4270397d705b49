"""Skew-resistant ranking, sums and counts within groups of any size.

A plain window function sends a whole group to one task. These operators return the same results
while distributing large groups across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from martwright.functions.columns import ColumnLike, as_flag
from martwright.session import get_shuffle_partitions
from martwright.sources.scratch import materialize

# Number of intermediate buckets that merge a group's partial top-k results before the final merge.
MERGE_BUCKETS = 256


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1. ``order_by`` must have no ties.

    Spark plans a filter on a bare ``row_number`` as a window group limit that runs before the
    shuffle, so each task emits at most ``k`` rows per group. This optimization only applies up to
    a threshold; a larger ``k`` uses a salted first pass instead. Partial results are merged in two
    stages, so no task reads ``k`` rows of a large group from every upstream task.
    """
    spark = df.sparkSession

    def limit_per_group(source_df: DataFrame, *group_cols: ColumnLike) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return source_df.withColumn(rank, row_number).where(col(rank) <= k)

    if k >= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df, *keys, pmod(xxhash64(*df.columns), get_shuffle_partitions(spark))
        )
    if k > 1:
        bucketed = df.withColumn("_lane", spark_partition_id() % MERGE_BUCKETS)
        df = limit_per_group(bucketed, *keys, "_lane").drop("_lane")
    return limit_per_group(df, *keys)


def with_group_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    running: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and totals within each group. The summed values must not be null.

    The input is range-partitioned evenly, so a large group spans many partitions. Sums are computed
    within each partition and then offset by the group's sums in other partitions. The partitioned
    data is materialized because range boundaries are sampled and would change on recomputation, so
    keep the rows narrow. ``order_by`` must have no ties. Without keys, all rows form one group.
    """
    totals = totals or {}
    # The constant field keeps the struct valid without keys; struct equality is also null-safe.
    id_cols = {
        "_slice": spark_partition_id(),
        "_group": struct(lit(0).alias("_all"), *keys),
    }
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(id_cols), "slices"
    )

    partition_sums = partitioned.groupBy("_group", "_slice").agg(
        *(F.sum(value).alias(name) for name, value in {**running, **totals}.items())
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in running),
        *((F.sum(name).over(group_window) - col(name)).alias(name) for name in totals),
    )
    # Only a partition's first and last groups can span partitions, so at most two rows remain each.
    offsets = partition_sums.select(
        "_group",
        "_slice",
        when(count("*").over(group_window) > 1, offset).alias("_elsewhere"),
    ).where(col("_elsewhere").isNotNull())

    local_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    sums = {
        name: F.sum(value).over(
            local_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        + coalesce(col("_elsewhere")[name], lit(0))
        for exprs, frame_end in (
            (running, Window.currentRow),
            (totals, Window.unboundedFollowing),
        )
        for name, value in exprs.items()
    }
    return (
        partitioned.join(broadcast(offsets), ["_group", "_slice"], "left")
        .withColumns(sums)
        .select(*df.columns, *sums)
    )


def with_group_counts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    running: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running and total counts of rows that match each condition. See ``with_group_sums``."""
    running_flags, total_flags = (
        {name: as_flag(condition) for name, condition in conditions.items()}
        for conditions in (running, totals or {})
    )
    return with_group_sums(df, keys, order_by, running_flags, total_flags)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    rank: str = "rank",
) -> DataFrame:
    """Add a 1-based BIGINT row number within each group. ``order_by`` must have no ties."""
    return with_group_counts(df, keys, order_by, {rank: lit(True)})
