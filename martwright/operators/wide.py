"""Join attribute groups that share a key into a wide table."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod

from martwright.session import get_shuffle_partitions

# Each shard is written as one file. Within these limits, shards are sized to give each task several.
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 1_000, 1_000_000
_SHARDS_PER_TASK = 8

# Allow a join to reuse an existing partitioning on a subset of its join keys.
SHARDED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def wide_join(
    base: DataFrame, groups: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join each attribute group to ``base``, with nulls where a group has no matching key.

    Each table must be unique on the join key, which rules out key skew. All joins use the same key,
    so each input is shuffled once and intermediate results are never reshuffled. Sort-merge joins
    avoid holding a table in memory: each group is as large as the base, however small it is on disk.
    """
    name_counts = Counter(
        name for df in (base, *groups) for name in df.columns if name not in keys
    )
    if duplicate_columns := sorted(
        name for name, count in name_counts.items() if count > 1
    ):
        raise ValueError(
            f"attributes occur in more than one group: {duplicate_columns}"
        )
    wide_df = base
    for group_df in groups:
        wide_df = wide_df.join(group_df.hint("merge"), list(keys), "left")
    return wide_df


@dataclass(frozen=True)
class DateShards:
    """Split each date into file-sized shards so the join and the write share one shuffle.

    A plain join spreads every date across all tasks, so a date-partitioned write either reshuffles
    the wide rows or produces one file per task and date. Repartitioning the inputs by date and
    shard keeps matching keys co-located and lets each task write a few full-sized files.
    """

    column: str
    counts: Mapping[date | None, int]

    @classmethod
    def of(
        cls, tables: Sequence[DataFrame], column: str, max_rows: int = MAX_SHARD_ROWS
    ) -> DateShards:
        """Size each date's shards from its largest table, scanning only the date column."""
        row_counts = _count_rows_by_date(tables, column)
        target_shards = _SHARDS_PER_TASK * get_shuffle_partitions(
            tables[0].sparkSession
        )
        shard_rows = min(
            max(sum(row_counts.values()) / target_shards, MIN_SHARD_ROWS), max_rows
        )
        return cls(
            column,
            {day: math.ceil(count / shard_rows) for day, count in row_counts.items()},
        )

    @classmethod
    def as_buckets(cls, tables: Sequence[DataFrame], column: str) -> DateShards:
        """Use one shard count for all dates, so shards match a date-partitioned table's buckets.

        Each task reads one bucket, so use one bucket per task unless files would be too small or large.
        """
        row_counts = _count_rows_by_date(tables, column)
        max_row_count = max(row_counts.values(), default=0)
        rows_per_task = max_row_count / get_shuffle_partitions(tables[0].sparkSession)
        num_buckets = math.ceil(
            max_row_count / min(max(rows_per_task, MIN_SHARD_ROWS), MAX_SHARD_ROWS)
        )
        return cls(column, dict.fromkeys(row_counts, num_buckets))

    @property
    def most(self) -> int:
        """The maximum shard count across all dates."""
        return max(self.counts.values(), default=1)

    def hashed_keys(self, keys: Sequence[str]) -> list[str]:
        """Return the keys that determine a row's shard, using the same hash as Spark bucketing."""
        return [key for key in keys if key != self.column]

    def join(
        self, base: DataFrame, groups: Sequence[DataFrame], keys: Sequence[str]
    ) -> DataFrame:
        """Apply ``wide_join`` for a date-partitioned write. Run with ``SHARDED_JOIN_SETTINGS``."""
        key_schema = base.select(self.hashed_keys(keys)).schema
        key_hash = F.hash(
            *(col(field.name).cast(field.dataType) for field in key_schema)
        )
        shard_id = pmod(key_hash, self._shard_count())
        sharded_base, *sharded_groups = (
            df.withColumn("_shard", shard_id).repartition(self.column, "_shard")
            for df in (base, *groups)
        )
        return wide_join(sharded_base, sharded_groups, [*keys, "_shard"]).drop("_shard")

    def _shard_count(self) -> Column:
        entries = ", ".join(
            f"DATE '{day}', {n}" for day, n in self.counts.items() if day and n > 1
        )
        if not entries:
            return lit(1)
        return coalesce(expr(f"map({entries})")[col(self.column).cast("date")], lit(1))


def _count_rows_by_date(
    tables: Sequence[DataFrame], column: str
) -> dict[date | None, int]:
    """Return the maximum row count across the tables for each date."""
    date_dfs = [
        df.select(col(column).cast("date").alias("day"), lit(index).alias("table"))
        for index, df in enumerate(tables)
    ]
    counts_df = reduce(DataFrame.unionByName, date_dfs).groupBy("day", "table").count()
    return dict(counts_df.groupBy("day").max("count").collect())


def build_year_filters(
    column: str, dates: Collection[date | None]
) -> dict[str, Column]:
    """Build a named filter for each calendar year in ``dates``, plus one for nulls if present.

    Every row matches exactly one filter, and each filter supports partition pruning by date.
    """
    date_col = col(column)
    years = sorted({day.year for day in dates if day})
    filters = {
        str(year): date_col.between(date(year, 1, 1), date(year, 12, 31))
        for year in years
    }
    return filters | {"undated": date_col.isNull()} if None in dates else filters
