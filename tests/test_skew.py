"""Tests for joins and ranking on data skewed toward one hot key and the null key."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from martwright.operators.ranking import with_group_counts, with_row_number, top_k
from martwright.operators.skew import HotKeys, salted_join
from tests.events import recorded
from tests.support import get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 5 != 0, row_id % 97).cast("int")
    return spark.range(ROW_COUNT).select(
        "id", key.alias("k"), (row_id * 7 % 13).alias("tied")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(120).select(
        (col("id") % 60).alias("k"), col("id").alias("found")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_with_mixed_key_types(skewed, lookup, how):
    hot_keys = HotKeys.of(skewed, ["k"], rows_per_salt=100)
    assert len(hot_keys.salts) == 2
    joined_df = salted_join(skewed, lookup, ["k"], how, spread_by=["id"], hot=hot_keys)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup, "k", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(skewed, lookup):
    hot_keys = HotKeys.of(skewed, ["k"], rows_per_salt=100)
    unique_lookup_df = lookup.where("found < 60")
    joined_df = salted_join(
        skewed, unique_lookup_df, ["k"], "left", spread_by=["id"], hot=hot_keys
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == ROW_COUNT
    assert max(partition_sizes) < ROW_COUNT / 4


def test_salted_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, lookup, ["k"], "full", spread_by=["id"])


@pytest.mark.parametrize("k", [1, 40, 1500])
def test_top_k_matches_row_number_window(skewed, k):
    order_by = [desc("tied"), asc("id")]
    ranked_df = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy("k").orderBy(*order_by))
    )
    expected = [row for row in collect_sorted_rows(ranked_df) if row[-1] <= k]
    assert collect_sorted_rows(top_k(skewed, ["k"], order_by, k)) == expected


def test_top_k_applies_group_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_k(skewed, ["k"], ["id"], 500))
    assert "Partial" in plan[plan.index("Exchange") :]


def test_group_counts_match_window_functions(skewed):
    is_even = col("tied") % 2 == 0
    order_by = [desc("tied"), asc("id")]
    window = Window.partitionBy("k")
    expected_df = skewed.select(
        "*",
        row_number().over(window.orderBy(*order_by)),
        count_if(is_even).over(window.orderBy(*order_by)),
        count_if(is_even).over(window),
    )
    actual_df = with_group_counts(
        skewed, ["k"], order_by, {"n": lit(True), "e": is_even}, {"all_e": is_even}
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_global_row_number_avoids_single_partition(skewed):
    numbered_df = with_row_number(skewed, [], [desc("id")])
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert collect_sorted_rows(numbered_df, "id", "rank") == [
        (row_id, ROW_COUNT - row_id) for row_id in range(ROW_COUNT)
    ]


def test_top_k_avoids_merging_all_hot_key_candidates_in_one_task(spark):
    k, num_partitions = 100, 64
    df = spark.range(0, 3 * k * num_partitions, 1, num_partitions).selectExpr(
        "id", "id div 1000000 AS hot"
    )
    with recorded(spark) as metrics:
        assert collect_sorted_rows(top_k(df, ["hot"], ["id"], k), "id") == [
            (row_id,) for row_id in range(k)
        ]
    assert (
        max(metrics.per_task("Shuffle Read Metrics", "Total Records Read"))
        < k * num_partitions / 3
    )
