"""Test approximate queries against exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from martwright.operators import profiling
from martwright.plans.contacts.duckdb_sql import EXACT_ROLLING_REACH
from martwright.plans.contacts.queries import approx_rolling_reach
from martwright.plans.quality import queries
from martwright.sources.inputs import input_path
from martwright.sources.schemas import FEATURE_ATTRIBUTES
from tests.support import collect_sorted_rows, run_duckdb


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_rolling_reach_is_within_five_percent(spark, data_dir):
    duckdb_rows = run_duckdb(data_dir, EXACT_ROLLING_REACH).to_pylist()
    exact_rows = sorted(tuple(row.values()) for row in duckdb_rows)
    expected = [(week, *map(about, counts)) for week, *counts in exact_rows]
    assert collect_sorted_rows(approx_rolling_reach(spark, data_dir)) == expected


def test_column_stats_are_exact_except_distinct_counts(spark, data_dir):
    reviews_pdf = pd.read_parquet(input_path(data_dir, "course_reviews"))
    expected = []
    for name, column in sorted(reviews_pdf.items()):
        values = column.dropna()
        lengths = values.map(len) if column.dtype == object else None
        length_stats = (
            (None, None)
            if lengths is None
            else (lengths.max(), pytest.approx(lengths.mean()))
        )
        expected.append(
            (
                name,
                len(column),
                column.isna().sum(),
                about(values.nunique()),
                *length_stats,
            )
        )
    assert collect_sorted_rows(queries.review_column_stats(spark, data_dir)) == expected


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.approx_feature_quantiles(spark, data_dir)
        )
    }
    for table, attributes in FEATURE_ATTRIBUTES.items():
        features_pdf = pd.read_parquet(input_path(data_dir, table))
        for year, year_pdf in features_pdf.groupby(features_pdf.report_dt.dt.year):
            for name, _, _ in attributes:
                values = year_pdf[name].dropna().to_numpy()
                count, null_count, min_value, max_value, *quantiles = actual.pop(
                    (name, year)
                )
                assert (count, null_count) == (len(values), len(year_pdf) - len(values))
                if not count:
                    assert {min_value, max_value, *quantiles} == {None}
                    continue
                assert (min_value, max_value) == (values.min(), values.max())
                for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
                    assert value in values
                    assert np.mean(values < value) <= probability + 0.01
                    assert np.mean(values <= value) >= probability - 0.01
    assert not actual


def test_hot_keys_include_all_heavy_hitters_and_exclude_rare_values(spark, data_dir):
    report_pdf = queries.approx_hot_keys(spark, data_dir).toPandas()
    assert report_pdf.key_column.nunique() == 4
    for key_column, hot_keys_pdf in report_pdf.groupby("key_column"):
        table, column = key_column.split(".")
        counts = pd.read_parquet(input_path(data_dir, table))[column].value_counts()
        total = counts.sum()
        assert set(hot_keys_pdf.total_rows) == {total}
        assert set(counts[counts >= 0.01 * total].index) <= set(hot_keys_pdf.key_value)
        true_counts = counts.loc[hot_keys_pdf.key_value].to_numpy()
        assert true_counts.min() >= 0.005 * total
        assert (
            abs(hot_keys_pdf.estimated_rows.to_numpy() - true_counts).max()
            <= 0.005 * total
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    key = when(row_id % 100 == 0, -1).when(row_id % 201 == 1, -2).otherwise(row_id)
    keys_df = spark.range(1_000_000, numPartitions=8).select(key.alias("k"))
    actual = collect_sorted_rows(profiling.find_heavy_hitters(keys_df, "k"))
    assert actual == [(-1, pytest.approx(10_000, abs=1000), 1_000_000)]
