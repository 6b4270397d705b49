"""Salted joins for skewed data, where a few hot keys hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from martwright.operators.profiling import find_heavy_hitters
from martwright.session import get_shuffle_partitions

# A salt bucket is sized at a small fraction of an average task's input, but at least this many rows.
ROWS_PER_SALT = 1_000
_SALTS_PER_TASK = 16

# A key with a smaller share of the rows is never hot, which bounds the number of hot keys.
MIN_HOT_SHARE = 0.001

_ROW_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's most frequent keys and the number of salt buckets for each.

    Hot keys only affect partitioning. Stale ones, or ones computed on another table, never change
    a join's result.
    """

    columns: Sequence[str]
    types: Sequence[str] = ()
    salts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
    ) -> HotKeys:
        """Detect keys that need multiple salts. Key columns alone are read, and never shuffled."""
        keys_df = df.select(*columns)
        salt_share = 1 / (_SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession))
        hashes = keys_df.select(xxhash64(*columns).alias("hash"))
        heavy_hitters = find_heavy_hitters(
            hashes, "hash", max(salt_share, MIN_HOT_SHARE)
        )
        bucket_size = greatest(col("total_rows") * salt_share, lit(rows_per_salt))
        num_salts = ceil(col("estimated_rows") / bucket_size)
        hot_keys = heavy_hitters.where(num_salts > 1).select("key_value", num_salts)
        return cls(
            tuple(columns),
            [dtype for _, dtype in keys_df.dtypes],
            dict(hot_keys.collect()),
        )

    def renamed(self, *columns: str) -> HotKeys:
        """Return a copy of these hot keys with different key column names."""
        return replace(self, columns=columns)

    def spread(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add a ``_salt`` column: a salt bucket for rows with a hot key, and 0 for all others.

        The salt is a hash of the ``by`` columns and the input partition id, which also spreads
        duplicate rows. Both are stable across task retries.
        """
        salt = pmod(xxhash64(*by, spark_partition_id()), self._salt_count())
        return df.withColumn("_salt", salt.cast("int"))

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once for every ``_salt`` value of its key."""
        return lookup.withColumn(
            "_salt", explode(sequence(lit(0), self._salt_count() - 1))
        )

    def _salt_count(self) -> Column:
        if not self.salts:
            return lit(1)
        # Cast to the original key types, since equal values of different types hash differently.
        column_types = zip(self.columns, self.types, strict=True)
        key_hash = xxhash64(
            *(col(name).try_cast(dtype) for name, dtype in column_types)
        )
        entries = ", ".join(
            f"{hash_value}L, {num_salts}"
            for hash_value, num_salts in self.salts.items()
        )
        return when(
            key_hash.isin(*self.salts), expr(f"map({entries})")[key_hash]
        ).otherwise(1)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join ``df`` to a lookup with few rows per key, splitting each hot key across tasks.

    Each row of a hot key gets a salt, and that key's lookup rows are replicated once per salt.
    Neither side has to be small.

    Pass ``hot`` if the hot keys are cheaper to detect on a source table than on ``df``. Its columns
    may be a subset of the join keys.
    """
    if how not in _ROW_PRESERVING_JOINS:
        raise ValueError(
            f"a salted join must be one of {_ROW_PRESERVING_JOINS}, not {how!r}"
        )
    hot = hot or HotKeys.of(df, keys)
    if not hot.salts:
        return df.join(lookup, list(keys), how)
    return (
        hot.spread(df, spread_by)
        .join(hot.repeat(lookup), [*keys, "_salt"], how)
        .drop("_salt")
    )
