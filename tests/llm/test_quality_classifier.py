"""Test the quality classifier on held-out labels and its solver against the dual lower bound."""

import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from martwright.llm import linear, queries
from martwright.llm.arrays import RaggedArray
from martwright.llm.quality_classifier import QualityClassifier, TrainingPolicy
from tests.llm import corpora
from tests.support import collect_sorted_rows


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_predicts_held_out_labels(spark, large_sample_dir):
    quality_by_id = dict(
        corpora.read_table_rows(large_sample_dir, "labels", "doc_id", "quality")
    )
    scores = queries.quality_scores(spark, large_sample_dir).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    eval_rows = [row for row in scores if row.held_out and row.doc_id in quality_by_id]
    assert sum(
        row.predicted == quality_by_id[row.doc_id] for row in eval_rows
    ) >= 0.95 * len(eval_rows)


def test_scores_are_independent_of_held_out_labels_and_metadata_columns(
    spark, sample_dir, tmp_path
):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(col("doc_id").cast("string")) % 5 == 0
    modified_dir = corpora.write_data_dir(
        tmp_path,
        documents=docs_df.drop("lang", "source").orderBy("text"),
        labels=labels_df.withColumn(
            "quality", when(is_held_out, 0).otherwise(col("quality"))
        ),
    )
    scores = (
        collect_sorted_rows(queries.quality_scores(spark, data_dir))
        for data_dir in (sample_dir, modified_dir)
    )
    assert next(scores) == next(scores)


def test_scores_and_filters_edge_case_rows_with_noisy_labels(spark):
    rng = random.Random(0)
    # The spam texts are synthetic test data.
    texts = [
        corpora.generate_text(rng, 40) if i % 2 else f"BUY{i}!! " * 40
        for i in range(60)
    ]
    edge_case_rows = [(100, None), (101, ""), (None, texts[1]), (1, texts[1])]
    unseen_rows = [(102, corpora.generate_text(rng, 200_000)), (103, "SALE!! " * 30)]
    docs_df = corpora.create_documents_df(
        spark, [*enumerate(texts), *edge_case_rows, *unseen_rows]
    )
    noisy_labels = [(1, 1), (2, 1), (3, None), (None, 0), (999, 0), (100, 0)]
    labels_df = create_labels_df(spark, [(i, i % 2) for i in range(60)] + noisy_labels)
    model = QualityClassifier.fit(docs_df, labels_df)
    scores = collect_sorted_rows(model.score(docs_df))
    score_by_id = dict(scores)
    assert (
        len(scores) == 66
        and score_by_id[100] == score_by_id[101]
        and score_by_id[None] == score_by_id[1]
    )
    assert score_by_id[102] > 0.5 > score_by_id[103]
    filtered_df = model.keep(docs_df, 0.5)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in scores if score >= 0.5
    ]


def test_handles_empty_and_single_class_training_sets(spark, no_docs):
    docs_df = corpora.create_documents_df(spark, [(i, f"text {i}") for i in range(20)])
    labels_df = create_labels_df(spark, [(i, 1) for i in range(10)])
    untrained_model = QualityClassifier.fit(
        docs_df, labels_df, TrainingPolicy(max_text_bytes=1)
    )
    assert {row.score for row in untrained_model.score(docs_df).collect()} == {0.5}
    assert all(
        row.score > 0.8
        for row in QualityClassifier.fit(docs_df, labels_df).score(docs_df).collect()
    )
    assert QualityClassifier.fit(no_docs, labels_df).score(no_docs).collect() == []


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    indicators = rng.random((200, 12)) < 0.4
    is_positive = indicators[:, 0] ^ (rng.random(200) < 0.1)
    features = RaggedArray.of_lengths(np.nonzero(indicators)[1], indicators.sum(axis=1))
    ratios = linear.log_count_ratios(features, is_positive, 12)
    assert ratios.argmax() == 0
    normalized = (
        indicators
        * ratios
        / linear.row_norms(features, ratios[features.values])[:, None]
    )
    signed = (
        np.column_stack([normalized, np.ones(200)])
        * np.where(is_positive, 1, -1)[:, None]
    )

    weights = np.append(
        *linear.dual_coordinate_descent(features, ratios, is_positive, 1.0)
    )
    duals = np.zeros(200)
    for _ in range(5_000):
        duals = np.clip(duals + (1 - signed @ (duals @ signed)) / 400, 0, 1)
    lower_bound = duals.sum() - (duals @ signed) @ (duals @ signed) / 2
    loss = weights @ weights / 2 + np.maximum(1 - signed @ weights, 0).sum()
    assert loss == pytest.approx(lower_bound, rel=0.1)


def test_platt_scaling_recovers_known_sigmoid():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    is_positive = rng.random(20_000) < linear.sigmoid(2 * margins - 1)
    assert linear.fit_platt_scaling(margins, is_positive) == pytest.approx(
        (2, -1), abs=0.1
    )
