"""Tests for review selection and the review mart. All reviews are synthetic."""

from datetime import date, datetime

import pytest

from martwright.plans.reviews import coverage, mart, queries, selection, stages
from martwright.plans.reviews.selection import SelectionPolicy
from martwright.sources.inputs import read_inputs
from martwright.sources.tables import Table
from tests.events import nodes, recorded
from tests.support import (
    Stopped,
    describe_table,
    create_input_df,
    collect_sorted_rows,
    inject_failure_after,
    write_inputs,
)

RUN_DATE = date(2025, 11, 3)


def create_reviews_df(spark, entries):
    rows = [
        {
            "response_id": review_id,
            "object_id": 1,
            "response_date": day,
            "comment": "я" * length,
        }
        for review_id, (day, length) in enumerate(entries)
    ]
    return create_input_df(spark, "course_reviews", rows)


@pytest.fixture
def catalog(spark):
    return create_input_df(spark, "course_catalog", [{"object_id": 1}])


@pytest.fixture
def sources(spark, awkward_dir):
    return read_inputs(spark, awkward_dir, *queries.SOURCES)


def test_selection_minimum_fallback_and_cap_boundaries(sources):
    counts_df = (
        selection.select_reviews(*sources, RUN_DATE).groupBy("object_id").count()
    )
    assert dict(collect_sorted_rows(counts_df)) == {
        1: 12,
        2: 12,
        3: 19,
        5: 10,
        6: 520,
        7: 507,
    }


def test_profile_applies_length_thresholds_and_ranks_tied_and_undated_reviews(spark):
    entries = [
        (None, 50),
        ("2025-01-01", 50),
        ("2025-01-01 00:00:00", 49),
        ("x", 7),
        (None, 6),
    ]
    profile_df = stages.profile_reviews(create_reviews_df(spark, entries))
    assert collect_sorted_rows(
        profile_df, "response_id", "rn", "rn_2", "total_responses"
    ) == [
        (0, 4, 2, 4),
        (1, 2, 1, 4),
        (2, 1, 0, 4),
        (3, 3, 0, 4),
    ]


@pytest.mark.parametrize(
    "policy",
    [
        SelectionPolicy(),
        SelectionPolicy(cap=3, min_reviews=12, lookback_days=33),
        SelectionPolicy(min_chars=1, meaningful_chars=8, cap=2000, min_reviews=1),
    ],
)
def test_selection_matches_outcomes_flags_and_summary(sources, policy):
    reviews_df, catalog_df = sources
    selected_ids = collect_sorted_rows(
        selection.select_reviews(*sources, RUN_DATE, policy), "response_id"
    )

    outcomes_df = selection.with_outcome(*sources, RUN_DATE, policy)
    assert (
        collect_sorted_rows(outcomes_df.where("outcome = 'selected'"), "response_id")
        == selected_ids
    )

    flags_df = stages.flag_reviews(reviews_df, RUN_DATE, policy).join(
        catalog_df, "object_id", "left_semi"
    )
    within_limits = (
        f"rn_2 <= {policy.cap} AND total_meaningful_review >= {policy.min_reviews}"
    )
    included_df = flags_df.where(f"final_include_flag = 1 AND {within_limits}")
    assert collect_sorted_rows(included_df, "response_id") == selected_ids

    summary_df = coverage.summarize_selection(*sources, RUN_DATE, policy)
    assert sum(
        count for (count,) in collect_sorted_rows(summary_df, "selected_reviews")
    ) == len(selected_ids)


@pytest.mark.parametrize(
    "limits", [{"cap": 0}, {"lookback_days": -1}, {"meaningful_chars": 3}]
)
def test_selection_policy_rejects_invalid_limits(limits):
    with pytest.raises(ValueError):
        SelectionPolicy(**limits)


def test_publish_is_idempotent_and_stores_undated_reviews(spark, catalog, database):
    reviews_df = create_reviews_df(spark, [(None, 50)] * 4 + [("2020-05-05", 50)] * 6)
    target = f"{database}.mart"
    loaded_at = datetime(2025, 11, 3, 4, 5)
    for _ in range(2):
        stored_df = mart.publish_review_mart(
            reviews_df, catalog, target, RUN_DATE, loaded_at=loaded_at
        )
    yearly_counts_df = stored_df.groupBy("review_year", "c_changed_dttm").count()
    assert collect_sorted_rows(yearly_counts_df) == [
        (None, loaded_at, 4),
        (2020, loaded_at, 6),
    ]
    assert describe_table(spark, target)["Statistics"].endswith("10 rows")


def test_restarted_refresh_reports_same_changes(spark, catalog, database, monkeypatch):
    reviews_df = create_reviews_df(
        spark, [("2020-05-05", 50), ("2025-09-01", 50), ("2025-10-01", 50)]
    )
    policy = SelectionPolicy(min_reviews=2)
    target = f"{database}.mart"
    mart.refresh_review_mart(reviews_df, catalog, target, date(2025, 10, 1), policy)

    inject_failure_after(monkeypatch, Table, "truncate")
    with pytest.raises(Stopped):
        mart.refresh_review_mart(reviews_df, catalog, target, RUN_DATE, policy)
    report_df = mart.refresh_review_mart(reviews_df, catalog, target, RUN_DATE, policy)
    assert collect_sorted_rows(report_df, "review_id", "change") == [
        (0, "removed"),
        (1, "kept"),
        (2, "added"),
    ]
    assert collect_sorted_rows(spark.table(target), "review_id") == [(1,), (2,)]
    assert collect_sorted_rows(spark.sql(f"SHOW PARTITIONS {target}")) == [
        ("review_year=2025",)
    ]


def test_missing_source_leaves_mart_unchanged(spark, catalog, database, tmp_path):
    target = f"{database}.course_review_mart"
    mart.publish_review_mart(
        create_reviews_df(spark, [(None, 50)] * 10), catalog, target, RUN_DATE
    )
    dir_without_catalog = write_inputs(spark, tmp_path, {"course_reviews": []})
    with pytest.raises(FileNotFoundError, match="course_catalog"):
        queries.course_review_monthly_refresh(
            spark, dir_without_catalog, database=database
        )
    assert spark.table(target).count() == 10


def test_per_course_ranking_does_not_shuffle_comments(spark, sample_dir, as_if_large):
    with recorded(spark) as metrics:
        queries.latest_reviews_per_course(spark, sample_dir).collect()
    shuffled_projections = [
        next(
            descendant
            for descendant in nodes(node)
            if descendant["nodeName"] == "Project"
        )["simpleString"]
        for plan in metrics.plans.values()
        for node in nodes(plan)
        if "Exchange hashpartitioning(object_id" in node["simpleString"]
    ]
    assert shuffled_projections and not any(
        "comment" in projection for projection in shuffled_projections
    )
