"""Tests for resume parsing, storage and the language filter.

All resumes and search hits are synthetic, and the invalid payloads are intentionally malformed.
"""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from martwright.plans.resumes import language, payloads, queries, search, store
from martwright.session import scoped_settings
from martwright.sources.inputs import read_input
from martwright.sources.scratch import materialize
from martwright.sources.tables import Table
from tests.awkward_tables import INVALID_PAYLOADS
from tests.support import (
    Stopped,
    get_data_files,
    create_input_df,
    get_physical_plan,
    collect_sorted_rows,
    inject_failure_after,
)

NOON = datetime(2025, 11, 1, 12)


def create_downloads_df(spark, raw_payloads):
    return create_input_df(
        spark,
        "resume_downloads",
        [(n, NOON, payload) for n, payload in enumerate(raw_payloads)],
    )


def make_resume_json(resume_id: str, title: str | None) -> str:
    return json.dumps({"id": resume_id, "title": title})


def make_search_hit(
    resume_id: str | None,
    vacancy_code: int | None,
    owner: str | None = "1",
    area: str = "2",
):
    return resume_id, owner, None, None, vacancy_code, None, area


def test_invalid_payloads_get_error_reason_and_null_fields(spark):
    parsed_df = payloads.parse_downloads(create_downloads_df(spark, INVALID_PAYLOADS))
    assert (
        dict(collect_sorted_rows(parsed_df, "payload", "problem")) == INVALID_PAYLOADS
    )
    assert set(collect_sorted_rows(parsed_df, "id", "title", "experience")) == {
        (None, None, None)
    }


def test_malformed_nested_field_does_not_drop_resume(spark):
    job = {"industries": "retail", "employer": [1], "position": "Повар"}
    payload = json.dumps({"experience": [job], "id": "a"})
    resumes_df = payloads.parse_readable_resumes(create_downloads_df(spark, [payload]))
    assert collect_sorted_rows(resumes_df, "id", "experience.position") == [
        ("a", ["Повар"])
    ]


def test_payload_parsing_and_letter_counting_run_once(spark):
    plan = get_physical_plan(
        language.classify_downloads(create_downloads_df(spark, ["{}"])).where(
            "status = 'english'"
        )
    )
    assert plan.count("from_json") == 1
    assert sum("regexp_replace(" in line for line in plan.splitlines()) == 1


def test_landing_files_load_like_downloads_table(spark, tmp_path, database):
    (tmp_path / "17.json").write_text(
        json.dumps({"id": "a", "title": "Повар"}, indent=2)
    )
    (tmp_path / "other.json").write_text(make_resume_json("b", None))
    (tmp_path / "18.json").write_text('{"id": "c"')
    (tmp_path / "notes.txt").write_text("not a download")
    loaded_df = queries.resume_load(
        spark, "unused", database=database, landing_dir=str(tmp_path)
    )
    (derived_id, *unnumbered_fields), numbered_row = collect_sorted_rows(
        loaded_df, "download_id", "id", "title"
    )
    assert (derived_id < 0, unnumbered_fields, numbered_row) == (
        True,
        ["b", None],
        (17, "a", "Повар"),
    )
    quarantined_df = spark.table(f"{database}.downloaded_resumes_unreadable")
    assert collect_sorted_rows(quarantined_df, "download_id", "problem") == [
        (18, "not_json")
    ]


def test_rejected_hits_are_quarantined_with_invalid_column_names(spark, database):
    rows = [
        make_search_hit("a", 1),
        make_search_hit("a", 1),
        make_search_hit("b", 1, owner=None),
        make_search_hit("c", 1, owner="1 ", area=""),
    ]
    table = search.load_search_hits(
        create_input_df(spark, "search_hits", rows), f"{database}.hits"
    )
    assert collect_sorted_rows(table.read()) == [("a", 1, None, None, 1, None, 2)]
    rejected_df = spark.table(f"{database}.hits_rejected")
    assert collect_sorted_rows(rejected_df) == [
        (*rows[2], "owner_id"),
        (*rows[3], "owner_id,area_id"),
    ]


@pytest.mark.parametrize(
    ("rule", "removed"),
    [
        (search.DEFAULT_LANGUAGE_RULE, {("en", 10012), ("both", 1003)}),
        (
            search.LanguageRule([1004, 1008], latin_share=0.5),
            {("en", 1008), ("mixed", 1004)},
        ),
    ],
)
def test_language_filter_removes_resume_vacancy_pairs_not_resumes(
    spark, database, monkeypatch, rule, removed
):
    titles = [
        ("en", "Driller"),
        ("both", "Cook"),
        ("both", "Повар"),
        ("mixed", "Python-код"),
    ]
    downloads_df = create_downloads_df(
        spark, [*(make_resume_json(*entry) for entry in titles), "<html>"]
    )
    pairs = {("en", 10012), ("en", 1008), ("en", None), ("both", 1003), ("mixed", 1004)}
    pairs |= {("unread", 1004), (None, 1004)}
    hits_df = create_input_df(
        spark, "search_hits", [make_search_hit(*pair) for pair in pairs] * 2
    )
    targets = f"{database}.hits", f"{database}.resumes"

    inject_failure_after(monkeypatch, Table, "truncate")
    with pytest.raises(Stopped):
        search.filter_search_table(hits_df, downloads_df, *targets, rule)
    filtered_df = search.filter_search_table(hits_df, downloads_df, *targets, rule)
    assert filtered_df.count() == len(pairs - removed)
    assert (
        set(collect_sorted_rows(filtered_df, "resume_id", "vacancy_code"))
        == pairs - removed
    )
    assert collect_sorted_rows(spark.table(targets[1]), "id", "title") == sorted(titles)


def test_upsert_keeps_latest_full_record_and_rerun_writes_nothing(spark, database):
    seed_rows = [
        {"id": "tie", "title": "old", "last_name": "Тестов", "saved_dttm": NOON},
        {"id": "newer", "title": "kept", "saved_dttm": datetime(2025, 12, 1)},
        {"id": "newer", "title": "superseded", "saved_dttm": datetime(2024, 1, 1)},
    ]
    table = Table(spark, f"{database}.store", store.RESUME_STORE)
    store.seed_store(create_input_df(spark, "resumes", seed_rows), table)
    entries = [("tie", "first"), ("tie", "second"), ("newer", "stale"), ("new", None)]
    downloads_df = create_downloads_df(
        spark, [make_resume_json(*entry) for entry in entries]
    )

    files = get_data_files(store.upsert_downloads(downloads_df, table))
    rerun_df = store.upsert_downloads(downloads_df, table)
    assert get_data_files(rerun_df) == files
    assert collect_sorted_rows(rerun_df, "id", "title", "last_name", "action") == [
        ("new", None, None, "inserted"),
        ("newer", "kept", None, "unchanged"),
        ("tie", "second", None, "updated"),
    ]


def test_stored_experience_type_matches_source_schema(spark, sample_dir, database):
    downloads_df = read_input(spark, sample_dir, "resume_downloads")
    stored_df = store.load_resumes(downloads_df, f"{database}.all")
    source_df = spark.read.parquet(f"{sample_dir}/resumes.parquet")
    assert dict(stored_df.dtypes)["experience"] == dict(source_df.dtypes)["experience"]


@pytest.mark.parametrize(
    "name", ["resume_text", "english_resume_ids", "resume_job_entries"]
)
def test_unused_experience_fields_are_pruned(spark, sample_dir, name):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(getattr(queries, name)(spark, sample_dir))
    read_schema = plan[plan.index("ReadSchema") :]
    assert "description" in read_schema
    assert "industries" not in read_schema


def test_filtered_hits_equal_valid_hits_minus_excluded(spark, awkward_dir):
    excluded_df = queries.excluded_search_hits(spark, awkward_dir).drop("latin_share")
    expected_df = queries.search_hits_load(spark, awkward_dir).exceptAll(excluded_df)
    assert not excluded_df.isEmpty()
    assert collect_sorted_rows(
        queries.resume_language_filter(spark, awkward_dir)
    ) == collect_sorted_rows(expected_df)


def test_large_payload_is_classified_without_truncation(spark):
    title = concat(repeat(lit("я"), 1_000_000), repeat(lit("z"), 20_000_000))
    payload = concat(lit('{"id": "a", "title": "'), "title", lit('"}'))
    titles_df = spark.range(1).select(
        col("id").alias("download_id"), title.alias("title")
    )
    downloads_df = materialize(
        titles_df.select("download_id", payload.alias("payload")), "huge"
    )
    assert collect_sorted_rows(language.classify_downloads(downloads_df)) == [
        (0, "a", "english")
    ]


def test_upserting_one_resume_rewrites_one_shard(spark, database):
    seed_rows = [{"id": str(i), "saved_dttm": NOON} for i in range(20)]
    table = Table(spark, f"{database}.store", store.RESUME_STORE)
    store.seed_store(create_input_df(spark, "resumes", seed_rows), table)
    files_before = get_data_files(table.read())
    merged_df = store.upsert_downloads(
        create_downloads_df(spark, [make_resume_json("7", "new")]), table
    )
    assert len(files_before) > 10 and len(files_before - get_data_files(merged_df)) == 1
    assert merged_df.count() == 20
