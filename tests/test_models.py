"""Tests for model quality on held-out data, data leakage and invariance. Inline rows are synthetic."""

from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from martwright.models import (
    continuation,
    language_detector,
    queries,
    recommender,
    review_scores,
)
from martwright.models.descriptions import generate_descriptions
from martwright.plans.activity.meetings import observed_weeks
from martwright.plans.reviews.duckdb_sql import SELECTED_REVIEWS
from martwright.sources.inputs import input_path, read_input
from tests.support import (
    create_input_df,
    collect_sorted_rows,
    run_duckdb,
    sunday_of_week,
)

CUTOFF = date(2025, 8, 4)


def first_contacts(data_dir: str) -> tuple[set, set]:
    """Return the directed pairs first seen before the cutoff and those first seen on or after it."""
    interactions = pd.read_parquet(input_path(data_dir, "interactions")).dropna(
        subset="interaction_dttm"
    )
    pairs = interactions[interactions.user_id != interactions.object_id].groupby(
        ["user_id", "object_id"]
    )
    first_seen = pairs.interaction_dttm.min()
    return set(first_seen[first_seen < str(CUTOFF)].index), set(
        first_seen[first_seen >= str(CUTOFF)].index
    )


def test_language_detector_accuracy_on_held_out_resumes(spark, large_sample_dir):
    predictions = queries.foreign_resume_detector(spark, large_sample_dir).toPandas()
    sql = "SELECT DISTINCT id, saved_dttm, checked_lang FROM resumes"
    labels = run_duckdb(large_sample_dir, sql).to_pandas()
    assert len(predictions) == len(labels)
    held_out = (
        predictions[~predictions.is_training]
        .merge(labels)
        .dropna(subset="checked_lang")
    )
    is_correct = held_out.predicted_lang == held_out.checked_lang
    assert is_correct.mean() >= 0.95
    assert is_correct.groupby(held_out.checked_lang).mean().min() >= 0.9


def test_language_detector_ignores_case_post_cutoff_labels_and_texts_without_letters(
    spark,
):
    before_cutoff = datetime(2025, 4, 30)
    at_cutoff = datetime(2025, 5, 1)
    cases = [
        ("главный бухгалтер", before_cutoff, "ru", (True, "ru", False)),
        ("қойма меңгерушісі", before_cutoff, "kk", (True, "kk", True)),
        ("ҚОЙМА", at_cutoff, "de", (False, "kk", True)),
        ("Бухгалтер", before_cutoff, None, (False, "ru", False)),
        ("12 + 3", at_cutoff, None, (False, None, False)),
        (None, before_cutoff, "ru", (True, None, False)),
    ]
    rows = [
        {"id": str(i), "title": title, "saved_dttm": saved_at, "checked_lang": label}
        for i, (title, saved_at, label, _) in enumerate(cases)
    ]
    flagged_df = language_detector.flag_foreign_resumes(
        create_input_df(spark, "resumes", rows * 2), at_cutoff.date()
    )
    assert [row[2:] for row in collect_sorted_rows(flagged_df)] == [
        case[-1] for case in cases
    ]


def test_score_model_beats_mean_baseline_on_held_out_reviews(spark, sample_dir):
    predictions = queries.review_impression_model(spark, sample_dir).toPandas()
    assert predictions.predicted_score.between(1, 5).all()
    held_out = predictions[~predictions.is_training].dropna()
    training_mean = predictions[predictions.is_training].given_score.mean()
    error = np.linalg.norm(held_out.predicted_score - held_out.given_score)
    assert error <= 0.85 * np.linalg.norm(training_mean - held_out.given_score)


def test_score_model_trains_only_on_valid_scores_before_cutoff(spark):
    entries = [("2025-01-01", 4), ("2025-01-02", 4), ("2025-01-03", 0)]
    entries += [("2025-09-01", 1), (None, 1)]
    rows = [
        {"response_id": n, "object_id": 1, "comment": "хороший курс"}
        | {"response_date": response_date, "general_impression": score}
        for n, (response_date, score) in enumerate(entries)
    ]
    predictions_df = review_scores.predict_impressions(
        create_input_df(spark, "course_reviews", rows), CUTOFF
    )
    expected = [(False, 4.0)] * 3 + [(True, 4.0)] * 2
    assert (
        collect_sorted_rows(predictions_df, "is_training", "predicted_score")
        == expected
    )


def test_continuation_beats_constant_baseline(spark, sample_dir):
    predictions = queries.meeting_continuation_model(spark, sample_dir).toPandas()
    labels = predictions.met_again.astype(float)
    assert predictions.probability.between(0, 1).all()
    assert ((predictions.probability - labels) ** 2).mean() <= 0.6 * labels.var(ddof=0)


def test_continuation_does_not_leak_post_cutoff_data(spark, awkward_dir):
    weekly_df = observed_weeks(read_input(spark, awkward_dir, "meetings"))
    cutoff = date(2025, 10, 5)
    weekly_rows = collect_sorted_rows(weekly_df)
    positive_pairs = {
        row[:2] for row in weekly_rows if cutoff < row[2] <= date(2025, 11, 2)
    }
    baseline_df = continuation.predict_continuation(
        weekly_df.where(col("report_dt") <= cutoff), cutoff
    )
    expected = [
        (*row[:2], row[:2] in positive_pairs, row[3])
        for row in collect_sorted_rows(baseline_df)
    ]
    assert {row[:2] for row in expected} == {
        row[:2] for row in weekly_rows if row[2] <= cutoff
    }
    assert (
        collect_sorted_rows(continuation.predict_continuation(weekly_df, cutoff))
        == expected
    )


def test_continuation_rates_match_week_by_week_reference(spark):
    histories = [{0, 1, 40}, {2, 45, 46, 59}, {5}, {3, 33, 58, 60}] * 2000

    def compute_features(history: set[int], week: int) -> tuple[int, int]:
        last_active = max(active_week for active_week in history if active_week <= week)
        frequency = sum(
            0 <= last_active - active_week < continuation.FREQUENCY_WINDOW_WEEKS
            for active_week in history
        )
        return min(week - last_active, continuation.MAX_INACTIVE_WEEKS), frequency

    totals, positives = Counter(), Counter()
    for history in histories[:4]:
        for week in range(min(history), 57):
            totals[compute_features(history, week)] += 1
            positives[compute_features(history, week)] += any(
                0 < active_week - week <= 4 for active_week in history
            )
    rows = [
        (user, 0, sunday_of_week(week))
        for user, weeks in enumerate(histories)
        for week in weeks
    ]
    weekly_df = spark.createDataFrame(
        rows, "user_id long, object_id long, report_dt date"
    )
    actual = collect_sorted_rows(
        continuation.predict_continuation(weekly_df, sunday_of_week(60)).where(
            "user_id < 4"
        )
    )
    cutoff_features = [compute_features(history, 60) for history in histories[:4]]
    assert [row[3] for row in actual] == pytest.approx(
        [positives[key] / totals[key] for key in cutoff_features], abs=0.002
    )


def test_recommender_recall_on_new_contacts(spark, large_sample_dir):
    _, new_pairs = first_contacts(large_sample_dir)
    recommendations_df = queries.colleague_recommender(spark, large_sample_dir)
    assert len(
        new_pairs & set(collect_sorted_rows(recommendations_df, "user_id", "object_id"))
    ) >= 0.25 * len(new_pairs)


@pytest.mark.parametrize(("k", "hub_degree"), [(10, 8), (38, 256)])
def test_recommends_up_to_k_new_contacts_per_user(spark, awkward_dir, k, hub_degree):
    known_pairs, _ = first_contacts(awkward_dir)
    employees = {employee for pair in known_pairs for employee in pair}
    interactions_df = read_input(spark, awkward_dir, "interactions")
    recs = recommender.recommend_colleagues(
        interactions_df, CUTOFF, k, hub_degree=hub_degree
    ).toPandas()
    recs_by_user = dict(
        list(recs.sort_values("recommendation_rank").groupby("user_id"))
    )
    for user in {user for user, _ in known_pairs}:
        candidates = {
            other for other in employees - {user} if (user, other) not in known_pairs
        }
        user_recs = recs_by_user.pop(user)
        assert set(user_recs.object_id) <= candidates and user_recs.object_id.is_unique
        assert list(user_recs.recommendation_rank) == list(
            range(1, min(k, len(candidates)) + 1)
        )
        assert (
            np.isfinite(user_recs.score).all()
            and user_recs.score.is_monotonic_decreasing
        )
    assert not recs_by_user


def test_recommendations_ignore_post_cutoff_interactions(spark, sample_dir):
    interactions_df = read_input(spark, sample_dir, "interactions")
    pre_cutoff_df = interactions_df.where(col("interaction_dttm") < CUTOFF).repartition(
        3
    )
    results = [
        collect_sorted_rows(recommender.recommend_colleagues(df, CUTOFF))
        for df in (interactions_df, pre_cutoff_df)
    ]
    assert results[0] == results[1]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_descriptions_are_short_and_quote_only_selected_reviews(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    selected = run_duckdb(
        data_dir, f"WITH {SELECTED_REVIEWS} FROM selected"
    ).to_pandas()
    descriptions = queries.course_description_writer(spark, data_dir).collect()
    assert {row.course_id: row.review_count for row in descriptions} == Counter(
        selected.object_id
    )
    assert any(row.quoted_review_ids for row in descriptions)
    reviews = selected.set_index("response_id")
    for row in descriptions:
        assert 0 < len(row.description) < 1000
        quotes = row.description.split("«")[::-1]
        for review_id, quote in zip(
            reversed(row.quoted_review_ids), quotes, strict=False
        ):
            assert reviews.object_id[review_id] == row.course_id
            assert quote.partition("»")[0] in reviews.comment[review_id]


def test_recommendations_are_independent_of_hub_threshold(spark, sample_dir):
    interactions_df = read_input(spark, sample_dir, "interactions")
    low_threshold_rows, mid_threshold_rows, high_threshold_rows = (
        collect_sorted_rows(
            recommender.recommend_colleagues(interactions_df, CUTOFF, hub_degree=degree)
        )
        for degree in (8, 40, 10_000)
    )
    assert low_threshold_rows == mid_threshold_rows == high_threshold_rows


def test_course_with_only_long_or_short_sentences_gets_a_quote(spark):
    comments = ["очень полезный курс " * 40, "Хорошо. Ясно.", "я" * 500]
    rows = [
        {"response_id": n, "object_id": n, "comment": text}
        for n, text in enumerate(comments)
    ]
    catalog_df = create_input_df(
        spark, "course_catalog", [{"object_id": n} for n in range(3)]
    )
    descriptions_df = generate_descriptions(
        create_input_df(spark, "course_reviews", rows), catalog_df
    )
    assert collect_sorted_rows(descriptions_df, "quoted_review_ids", "description") == [
        ([0], f"«{comments[0][:199]}»."),
        ([1], "«Ясно»."),
        ([2], f"«{'я' * 200}»."),
    ]


def test_training_raises_if_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("martwright.models.fitting.MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        queries.review_impression_model(spark, sample_dir)
