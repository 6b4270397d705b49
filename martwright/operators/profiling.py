"""Data profiling for any table: key audits, column statistics, quantiles and heavy hitters."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    count_if,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from martwright.functions.columns import alias_columns, sum_or_zero

# Sketch sizes. The standard error is 0.8% of a distinct count, and 0.1% of a quantile's rank.
HLL_LOG_BUCKETS = 14
KLL_SIZE = 1000

# Sketches are merged in two stages, so that no single task reads the sketches of all partitions.
_TASKS_PER_SHARD = 256


def task_shard() -> Column:
    """Return a shard id to pre-aggregate by, limiting each merge to a few hundred partitions."""
    return floor(spark_partition_id() / _TASKS_PER_SHARD)


def audit_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[str], base: str
) -> DataFrame:
    """Count each table's rows, null and duplicate keys, and missing or extra keys versus ``base``.

    All tables are unioned and aggregated by key once, which avoids one join per table.
    """
    names = list(tables)
    tagged = [
        tables[name].select(*keys, lit(i).alias("source"))
        for i, name in enumerate(names)
    ]
    key_counts = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(*keys)
        .agg(
            *(
                count_if(col("source") == i).alias(f"rows_{i}")
                for i in range(len(names))
            )
        )
    )
    key_not_null = reduce(and_, (col(key).isNotNull() for key in keys))
    in_base = col(f"rows_{names.index(base)}") > 0

    def audit_table(name: str) -> Column:
        row_count = col(f"rows_{names.index(name)}")
        return struct(
            lit(name).alias("table_name"),
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(row_count, where=~key_not_null).alias("null_key_rows"),
            count_if(key_not_null & (row_count > 0)).alias("distinct_keys"),
            count_if(key_not_null & (row_count > 1)).alias("repeated_keys"),
            count_if(key_not_null & in_base & (row_count == 0)).alias("missing_keys"),
            count_if(key_not_null & ~in_base & (row_count > 0)).alias("extra_keys"),
        )

    return key_counts.agg(array(*map(audit_table, names)).alias("tables")).select(
        inline("tables")
    )


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Return exact counts, string lengths and an approximate distinct count for each column."""

    def build_partial_stats(field: StructField) -> Column:
        value = col(field.name)
        is_string = isinstance(field.dataType, StringType)
        length = char_length(value) if is_string else lit(None).cast("int")
        # Hash first to support every data type and to count empty strings, which the sketch skips.
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), HLL_LOG_BUCKETS
        )
        metrics = alias_columns(
            values=count(value), longest=F.max(length), characters=F.sum(length)
        )
        return struct(*metrics, sketch.alias("sketch")).alias(field.name)

    def merge_stats(name: str) -> Column:
        stats = col(name)
        row_count = sum_or_zero("_rows")
        return struct(
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - sum_or_zero(stats["values"])).alias("null_count"),
            hll_sketch_estimate(hll_union_agg(stats["sketch"])).alias("distinct_count"),
            F.max(stats["longest"]).alias("max_length"),
            try_divide(F.sum(stats["characters"]), F.sum(stats["values"])).alias(
                "avg_length"
            ),
        )

    return (
        df.withColumn("_shard", task_shard())
        .groupBy("_shard")
        .agg(count("*").alias("_rows"), *map(build_partial_stats, df.schema))
        .agg(array(*map(merge_stats, df.columns)).alias("columns"))
        .select(inline("columns"))
    )


def profile_quantiles(
    df: DataFrame,
    attributes: Sequence[str],
    by: str,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Return exact counts, min and max, and approximate percentiles per attribute and group.

    NaN is treated as null. The columns are aggregated in wide format and unpivoted afterwards.
    """
    numeric_exprs = [
        f"nanvl(double(`{name}`), NULL) AS `{name}`" for name in attributes
    ]
    summaries_sql = ", ".join(
        f"""struct('{name}' AS attribute, count(`{name}`) AS value_count,
            min(`{name}`) AS min_value, max(`{name}`) AS max_value,
            kll_sketch_agg_double(`{name}`, {KLL_SIZE}) AS sketch)"""
        for name in attributes
    )

    def estimate_percentile(percentile: int) -> Column:
        value = kll_sketch_get_quantile_double("sketch", lit(percentile / 100))
        return when(col("value_count") > 0, value).alias(f"p{percentile}")

    return (
        df.selectExpr(f"`{by}`", *numeric_exprs)
        .withColumn("_shard", task_shard())
        .groupBy(by, "_shard")
        .agg(
            count("*").alias("row_count"),
            expr(f"array({summaries_sql})").alias("summaries"),
        )
        .select(by, "row_count", inline("summaries"))
        .groupBy("attribute", by)
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum(col("row_count") - col("value_count")).alias("null_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
        )
        .select("*", *map(estimate_percentile, percentiles))
        .drop("sketch")
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Return every ``key_value`` that occurs in at least ``min_share`` of the non-null rows.

    Less frequent values may be included, but none below half of ``min_share``. Uses a single pass
    with frequent-items sketches, merged in two stages, to avoid shuffling all distinct keys. The
    error of each count is at most a tenth of ``min_share`` of the rows.
    """
    max_tracked = math.ceil(40 / min_share)
    max_reported = math.ceil(2 / min_share)
    shard_sketches = (
        df.dropna(subset=[column])
        .select(col(column).alias("key"), task_shard().alias("shard"))
        .groupBy("shard")
        .agg(
            expr(f"approx_top_k_accumulate(key, {max_tracked})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    merged = shard_sketches.groupBy(lit(column)).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_items = expr(f"approx_top_k_estimate(sketch, {max_reported})")
    return merged.select(
        inline(top_items).alias("key_value", "estimated_rows"), "total_rows"
    ).where(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
