"""Tests for direct builds, staged builds and period reloads of the wide mart."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from martwright.operators.wide import (
    SHARDED_JOIN_SETTINGS,
    DateShards,
    wide_join,
    build_year_filters,
)
from martwright.plans.features import marts, queries, reports
from martwright.session import scoped_settings
from martwright.sources.inputs import read_inputs
from martwright.sources.schemas import FEATURE_GROUPS, PAIR_WEEK_KEY
from martwright.sources.tables import Table
from tests.events import nodes, recorded
from tests.support import (
    Stopped,
    describe_table,
    get_data_files,
    get_physical_plan,
    collect_sorted_rows,
    inject_failure_after,
    sunday_of_week,
    write_inputs,
)

# Maps each user ID to its report date and the feature groups that contain its key.
PRESENCE = {
    1: (datetime(2021, 12, 26), "abcd"),
    2: (datetime(2023, 1, 1), "ac"),
    3: (datetime(2023, 12, 31), "ad"),
    4: (datetime(2024, 1, 7), "bcd"),
    5: (datetime(2027, 1, 3), "abcd"),
    6: (None, "abcd"),
}


def group(spark, name: str, rows):
    schema = f"user_id int, object_id int, report_dt timestamp_ntz, {name} int"
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def groups(spark):
    def make_rows(name: str) -> list[tuple]:
        return [
            (user_id, 0, report_dt, user_id)
            for user_id, (report_dt, group_names) in PRESENCE.items()
            if name in group_names
        ]

    return [group(spark, name, make_rows(name)) for name in "abcd"]


def test_direct_build_joins_each_group_independently(groups, database):
    mart_df = marts.publish_wide_mart(
        groups[0], groups[1:], PAIR_WEEK_KEY, f"{database}.wide"
    )
    assert collect_sorted_rows(mart_df, *"abcd") == [
        (1, 1, 1, 1),
        (2, None, 2, None),
        (3, None, None, 3),
        (5, 5, 5, 5),
        (6, None, None, None),
    ]


def test_restarted_staged_build_contains_each_year_once(
    spark, groups, database, monkeypatch
):
    halves = [groups[:2], groups[2:]]
    target = f"{database}.wide"
    inject_failure_after(monkeypatch, Table, "overwrite_partitions", calls=2)
    with pytest.raises(Stopped):
        marts.publish_wide_mart_in_stages(halves, target)
    mart_df = marts.publish_wide_mart_in_stages(halves, target)
    assert collect_sorted_rows(mart_df, *"abcd") == [
        (1, 1, 1, 1),
        (2, None, 2, None),
        (3, None, None, None),
        (5, 5, 5, 5),
        (6, None, None, None),
    ]
    assert mart_df.select("t_changed_dttm").distinct().count() == 1
    assert describe_table(spark, target, "d")["num_nulls"] == "3"


def test_restart_with_same_load_timestamp_skips_completed_stages(
    spark, groups, database, monkeypatch
):
    target = f"{database}.wide"
    load_ts = datetime(2027, 1, 4, 6)
    build_mart = partial(
        marts.publish_wide_mart_in_stages, [groups[:2], groups[2:]], target
    )
    inject_failure_after(monkeypatch, Table, "overwrite_partitions", calls=2)
    with pytest.raises(Stopped):
        build_mart(loaded_at=load_ts)
    staging_files = get_data_files(spark.table(f"{target}_half_1"))
    target_files = get_data_files(spark.table(target))

    mart_df = build_mart(loaded_at=load_ts)
    assert collect_sorted_rows(mart_df, "a", "t_changed_dttm") == [
        (user_id, load_ts) for user_id in (1, 2, 3, 5, 6)
    ]
    assert get_data_files(spark.table(f"{target}_half_1")) == staging_files
    assert get_data_files(mart_df) & target_files == {
        path for path in target_files if "report_dt=2021" in path
    }


def test_bucketed_groups_are_joined_without_shuffle(spark, awkward_dir):
    wide_df = queries.bucketed_feature_join(spark, awkward_dir, buckets=3)
    assert "Exchange" not in get_physical_plan(wide_df)
    assert len(get_data_files(wide_df)) == 3 * len(FEATURE_GROUPS)


def test_loss_report_flags_week_where_staged_and_direct_builds_differ(groups):
    losses_df = reports.compute_staged_join_losses(
        groups[0], groups[2], groups[3]
    ).where("NOT builds_agree")
    assert collect_sorted_rows(losses_df) == [(date(2023, 12, 31), 1, 1, 1, False)]


def test_wide_join_rejects_duplicate_columns_across_groups(groups):
    with pytest.raises(ValueError, match=r"\['b'\]"):
        wide_join(groups[0], [groups[1], groups[1]], PAIR_WEEK_KEY)


def test_each_table_is_shuffled_once(spark, sample_dir, as_if_large):
    base_df, *lookup_dfs = read_inputs(spark, sample_dir, *FEATURE_GROUPS)
    assert (
        get_physical_plan(wide_join(base_df, lookup_dfs, PAIR_WEEK_KEY)).count(
            "Exchange"
        )
        == 4
    )
    with scoped_settings(spark, SHARDED_JOIN_SETTINGS):
        sharded_df = DateShards.of([base_df], "report_dt").join(
            base_df, lookup_dfs, PAIR_WEEK_KEY
        )
        assert get_physical_plan(sharded_df).count("Exchange") == 4


def test_sharded_join_splits_only_high_volume_dates(spark, as_if_large):
    report_dt = (
        when(col("id") < 90, sunday_of_week(0))
        .otherwise(sunday_of_week(1))
        .alias("report_dt")
    )
    base_df = spark.range(3000).select("id", report_dt)
    lookup_df = base_df.select(
        col("id").cast("int"), "report_dt", lit(1).alias("found")
    )
    with scoped_settings(spark, SHARDED_JOIN_SETTINGS):
        joined_df = DateShards.of([base_df], "report_dt", 100).join(
            base_df, [lookup_df], ["id", "report_dt"]
        )
        rows = collect_sorted_rows(
            joined_df, "report_dt", spark_partition_id(), "found"
        )
    assert [found for _, _, found in rows] == [1] * 3000
    small_date_partitions, large_date_partitions = (
        {partition_id for week, partition_id, _ in rows if week == sunday_of_week(n)}
        for n in (0, 1)
    )
    assert len(small_date_partitions) == 1 and len(large_date_partitions) > 4


def test_year_filter_prunes_partitions_on_both_join_sides(spark, groups, database):
    left_df, right_df = (
        marts.write_partitioned_by_date(df, f"{database}.{df.columns[-1]}", "A group")
        for df in groups[:2]
    )
    shards = DateShards.of([left_df, right_df], "report_dt")
    year_filter = build_year_filters("report_dt", shards.counts)["2021"]
    # Dynamic partition pruning would repeat the first scan in the plan, as a subquery of the second.
    with scoped_settings(
        spark, {"spark.sql.optimizer.dynamicPartitionPruning.enabled": "false"}
    ):
        plan = get_physical_plan(
            shards.join(
                left_df.where(year_filter), [right_df.where(year_filter)], PAIR_WEEK_KEY
            )
        )
    assert plan.count("InMemoryFileIndex(1 paths)") == 2


def test_date_range_is_half_open_and_prunes_partitions(groups, database):
    partitioned_df = marts.write_partitioned_by_date(
        groups[0], f"{database}.base", "A group"
    )
    extract_df = marts.read_date_range(
        partitioned_df, date(2023, 1, 1), date(2023, 12, 31)
    )
    assert collect_sorted_rows(extract_df, "a") == [(2,)]
    assert "InMemoryFileIndex(1 paths)" in get_physical_plan(extract_df)


def test_reload_period_overwrites_only_weeks_in_period(spark, database):
    def create_weekly_group(name: str, weeks, value: int):
        report_dates = [
            datetime.fromisoformat(str(sunday_of_week(week))) for week in weeks
        ]
        return group(
            spark, name, [(1, 2, report_dt, value) for report_dt in report_dates]
        )

    target = f"{database}.wide"
    lookup_dfs = [create_weekly_group("b", range(9), 0)]
    initial_files = get_data_files(
        marts.reload_period(
            create_weekly_group("a", range(9), 1), lookup_dfs, target, sunday_of_week(5)
        )
    )
    for _ in range(2):
        mart_df = marts.reload_period(
            create_weekly_group("a", [0, 2, 4, 5, 6], 2),
            lookup_dfs,
            target,
            sunday_of_week(6),
        )
    expected = {0: 1, 1: 1, 2: 2, 4: 2, 5: 2}
    assert collect_sorted_rows(mart_df, "report_dt", "a") == [
        (sunday_of_week(n), value) for n, value in expected.items()
    ]
    assert len(get_data_files(mart_df) & initial_files) == 2


def test_partition_stats_sum_to_table_totals(spark, awkward_dir):
    total_row, *partition_rows = collect_sorted_rows(
        queries.feature_partition_stats(spark, awkward_dir)
    )
    assert [row[1] for row in partition_rows] == [12] * 7
    assert total_row == (
        None,
        *(sum(row[i] for row in partition_rows) for i in (1, 2, 3)),
    )


def test_yearly_join_reads_pruned_bucketed_tables_without_shuffle(
    spark, database, as_if_large
):
    report_dt = (
        when(col("id") % 2 == 0, sunday_of_week(0))
        .otherwise(sunday_of_week(-1))
        .cast("timestamp_ntz")
    )
    key_columns = (
        expr("id AS user_id"),
        expr("id % 7 AS object_id"),
        report_dt.alias("report_dt"),
    )
    a, b, c, d = (
        spark.range(5_000).select(*key_columns, col("id").alias(name))
        for name in "abcd"
    )
    with recorded(spark) as metrics:
        mart_df = marts.publish_wide_mart_in_stages(
            [[a, b], [c, d]], f"{database}.wide"
        )
    assert mart_df.where("a = d").count() == 5_000
    assert len(get_data_files(spark.table(f"{database}.wide_half_1"))) == 2 * 3
    assert describe_table(spark, f"{database}.wide_half_2", "d")["max"] == "4999"

    plans = (
        "\n".join(node["simpleString"] for node in nodes(plan_info))
        for plan_info in metrics.plans.values()
    )
    yearly_join_plans = [
        plan for plan in plans if "wide_half_1" in plan and "wide_half_2" in plan
    ]
    assert [plan.count("InMemoryFileIndex(1 paths)") for plan in yearly_join_plans] == [
        2,
        2,
    ]
    assert not any("Exchange" in plan for plan in yearly_join_plans)


def test_staged_build_scans_lookups_once_and_keeps_null_and_duplicate_keys(
    spark, database, tmp_path
):
    report_dt = datetime(2025, 1, 5)
    other_year_dt = datetime(2019, 1, 6)
    base_rows = [(1, 0, report_dt, 1), (1, 0, report_dt, 1), (None, 0, report_dt, 2)]
    lookup_rows = [
        (1, 0, report_dt, 3),
        (None, 0, report_dt, 4),
        (1, 0, other_year_dt, 5),
        (1, 0, None, 6),
    ]
    for name in "abcd":
        group(spark, name, base_rows if name == "a" else lookup_rows).write.parquet(
            str(tmp_path / name)
        )
    a, b, c, d = (spark.read.parquet(str(tmp_path / name)) for name in "abcd")
    with recorded(spark) as metrics:
        mart_df = marts.publish_wide_mart_in_stages(
            [[a, b], [c, d]], f"{database}.wide"
        )
    assert collect_sorted_rows(mart_df, *"abcd") == [
        (1, 3, 3, 3),
        (1, 3, 3, 3),
        (2, None, None, None),
    ]

    # Catalog table scans include the table name in the node name; path-based scans do not.
    operators = [
        node["nodeName"].strip()
        for plan in metrics.plans.values()
        for node in nodes(plan)
    ]
    assert (
        operators.count("Scan parquet") == 2 + 4
    ), "two bases are sized, four tables joined"


def test_only_changed_group_is_rebucketed(spark, database, tmp_path):
    row = {"user_id": 1, "object_id": 2, "report_dt": datetime(2025, 1, 5)}
    input_dir = write_inputs(spark, tmp_path, dict.fromkeys(FEATURE_GROUPS, [row]))
    initial_files = get_data_files(
        queries.bucketed_feature_join(spark, input_dir, database=database)
    )
    write_inputs(spark, tmp_path, {"features_p3": [row | {"like_cnt": 77}]})
    wide_df = queries.bucketed_feature_join(spark, input_dir, database=database)
    assert get_data_files(wide_df) & initial_files == {
        path for path in initial_files if "features_p3" not in path
    }
    assert 77 in wide_df.first().cnt_values


def test_attributes_are_forward_filled_for_exactly_four_weeks(spark):
    report_dates = [
        datetime.fromisoformat(str(sunday_of_week(week))) for week in range(7)
    ]
    df = group(
        spark,
        "a",
        [
            (1, 2, report_dates[0], 5),
            (3, 4, report_dates[0], 6),
            (3, 4, report_dates[6], None),
        ],
    )
    filled_df = reports.forward_fill_attributes(df, ["a"], sunday_of_week(7))
    filled_rows = collect_sorted_rows(filled_df, "user_id", "calend_dt", "a")
    assert filled_rows[:5] == [(1, sunday_of_week(week), 5) for week in range(5)]
    assert filled_rows[5:] == [
        (3, sunday_of_week(week), 6 if week <= 4 else None) for week in range(8)
    ]
