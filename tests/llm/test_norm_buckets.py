"""Test top-k maximum inner product search against a brute-force reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martwright.llm import queries
from martwright.llm.norm_buckets import (
    BlockSizes,
    VectorBatch,
    compute_candidate_mask,
    top_inner_products,
)
from tests.llm import corpora
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(query_rows, vectors, k):
    neighbours = Counter()
    for query_id, query in query_rows:
        scores = [
            (
                -max(
                    min(sum(x * y for x, y in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            neighbours[query_id, rank, vec_id, -score] += 1
    return neighbours


def expected_neighbours(embeddings):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in embeddings
        if vec_id is not None and embedding is not None
        if all(x is not None and math.isfinite(x) for x in embedding)
    ]
    return brute_force_knn([row for row in vectors if row[0] % 50 == 0], vectors, 5)


def test_sample_matches_brute_force(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    embeddings = corpora.read_table_rows(
        sample_dir, "embeddings", "vec_id", "embedding"
    )
    assert Counter(collect_sorted_rows(result_df)) == expected_neighbours(embeddings)


def test_invalid_embeddings_are_excluded(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (50, None),
        (100, [1.0, None]),
        (1, [math.nan]),
        (2, [math.inf]),
    ]
    rows += [(None, [1.0, 1.0]), (3, []), (4, [-0.25]), (-50, [0.0, 0.0, 9.0])]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    extra_columns = dict.fromkeys(("vector", "norm", "score", "rank"), lit("extra"))
    data_dir = corpora.write_data_dir(
        tmp_path, embeddings=embeddings_df.withColumns(extra_columns)
    )
    assert Counter(
        collect_sorted_rows(queries.nearest_vectors(spark, data_dir))
    ) == expected_neighbours(rows)


@pytest.mark.parametrize(
    "sizes", [BlockSizes(vectors=600, queries=16), BlockSizes(5, 50)]
)
def test_multiple_blocks_with_varied_norms_and_ties_match_brute_force(spark, sizes):
    rng = random.Random(0)
    rows = [
        (vec_id, [round(rng.gauss(0, stddev)) for _ in range(rng.choice([3, 4]))])
        for vec_id, stddev in enumerate(
            rng.choices([1, 20, 25, 30], k=2 * sizes.vectors + 60)
        )
    ]
    rows += [(5_000 - i, [40, 40, 40, 0]) for i in range(sizes.vectors)]
    rows += [
        rows[0],
        (6_000, [0, 0, 0, 0]),
        (6_020, [2**40, -(2**30)]),
        (6_001, [2**41]),
    ]
    query_rows = [row for row in rows if row[0] % 20 == 0]
    input_dfs = (
        spark.createDataFrame(data, VECTOR_SCHEMA) for data in (query_rows, rows)
    )
    assert Counter(
        collect_sorted_rows(top_inner_products(*input_dfs, 7, sizes))
    ) == brute_force_knn(query_rows, rows, 7)


def test_coordinate_pruning_filters_equal_norm_vectors_without_false_negatives():
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(600, 8))
    values = np.rint(
        100 * directions / np.linalg.norm(directions, axis=1)[:, None]
    ).astype(int)
    vectors = VectorBatch(np.arange(600), values, np.linalg.norm(values, axis=1))
    candidate_mask = compute_candidate_mask(vectors[:100], np.full(100, 9_000), vectors)
    assert candidate_mask[values[:100] @ values.T >= 9_000].all()
    assert candidate_mask.mean() < 0.2
    assert not compute_candidate_mask(
        vectors[:100], np.full(100, 11_000), vectors
    ).any()


def test_empty_input_returns_no_neighbours(spark):
    empty_df, single_row_df = (
        spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in ([], [(1, [1])])
    )
    assert top_inner_products(empty_df, single_row_df).isEmpty()
    assert top_inner_products(single_row_df, empty_df).isEmpty()
