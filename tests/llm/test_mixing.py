"""Test corpus mixing against reference targets computed by iterative budget redistribution."""

import random
import re
from collections import Counter
from itertools import cycle

import pytest

from martwright.llm import queries
from martwright.llm.mixing import CorpusMix, MixPolicy
from tests.llm import corpora
from tests.support import get_physical_plan, collect_sorted_rows


def compute_expected_targets(source_sizes, policy):
    names = sorted(source_sizes, key=lambda name: (name is None, name or ""))
    weights = dict(zip(names, cycle(policy.weights)))
    targets = {}
    while weights:
        remaining_budget = policy.budget_share * sum(source_sizes.values()) - sum(
            targets.values()
        )
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = [
            name
            for name in allocations
            if allocations[name] > policy.max_repeats * source_sizes[name]
        ]
        if not capped:
            return targets | allocations
        for name in capped:
            targets[name] = policy.max_repeats * source_sizes[name]
            del weights[name]
    return targets


def assert_valid_mix(report, rows, policy):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(corpora.words(text))
    assert Counter((row.doc_id, row.size, row.source) for row in report) == Counter(
        (doc_id, len(corpora.words(text)), source) for doc_id, text, source in rows
    )
    targets = compute_expected_targets(source_sizes, policy)
    max_doc_size = max(row.size for row in report)
    for row in report:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and row.copies <= policy.max_repeats
        sampled_sizes[row.source] += row.taken
    assert abs(sampled_sizes.total() - sum(targets.values())) <= max_doc_size
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= 2 * max_doc_size
        for name in source_sizes
    )


def generate_skewed_rows():
    rng = random.Random(0)
    sources = ["big"] * 300 + ["Z", "é", "￿", "😀", None, ""] * 60 + ["tiny"] * 2
    rows = [
        (doc_id, corpora.generate_text(rng, rng.randrange(30)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[5],
        (None, "a b", None),
        (7, "same id", "Z"),
        (900, None, "blank"),
    ]


def test_sample_mix_uses_native_operators_and_is_deterministic(spark, sample_dir):
    rows = corpora.read_table_rows(sample_dir, "documents", "doc_id", "text", "source")
    report_df = queries.source_mix(spark, sample_dir)
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(report_df))
    assert_valid_mix(report_df.collect(), rows, MixPolicy())
    rerun_df = CorpusMix.plan(
        queries.read_table(spark, sample_dir).repartition(5)
    ).report()
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(report_df)


@pytest.mark.parametrize(
    "policy", [MixPolicy(), MixPolicy((1, 0.5), budget_share=9, max_repeats=2)]
)
def test_edge_case_sources_meet_targets_and_documents_match_report(spark, policy):
    rows = generate_skewed_rows()
    docs_df = corpora.create_documents_df(spark, rows, ", source string")
    mix = CorpusMix.plan(docs_df, policy)
    report = mix.report().collect()
    assert_valid_mix(report, rows, policy)
    assert mix.documents().dtypes == docs_df.dtypes
    assert Counter(collect_sorted_rows(mix.documents(), "doc_id", "source")) == Counter(
        (row.doc_id, row.source) for row in report for _ in range(row.copies)
    )


def test_long_document_is_not_truncated(spark):
    docs_df = corpora.create_documents_df(
        spark, [(1, "word " * 200_000, "only")], ", source string"
    )
    assert collect_sorted_rows(CorpusMix.plan(docs_df).report(), "size", "taken") == [
        (200_000, 200_000)
    ]


def test_empty_input_returns_empty_mix(no_docs):
    mix = CorpusMix.plan(no_docs)
    assert mix.report().isEmpty() and mix.documents().isEmpty()
