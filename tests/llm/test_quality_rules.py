"""Test quality metrics against a Python reference, and rule cascade ordering and short-circuiting."""

import re
from collections import Counter

from pyspark.sql.functions import col, lit, repeat, sha2

from martwright.llm import queries
from martwright.llm.cascade import RuleCascade, RuleEstimate, order_by_rejection_rate
from martwright.llm.quality_rules import standard_rules
from martwright.llm.texts import text_or_empty
from tests.llm import corpora
from tests.support import get_physical_plan, collect_sorted_rows


def compute_quality_metrics(text):
    words = corpora.words(text)
    lines = [line for line in (text or "").split("\n") if corpora.words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_and_high_quality_documents_pass(
    spark, corpus, sample_dir
):
    data_dir, rows = corpus
    verdicts_df = queries.rule_verdicts(spark, data_dir)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(verdicts_df))
    actual = verdicts_df.collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)
    if data_dir == sample_dir:
        quality_by_id = dict(
            corpora.read_table_rows(data_dir, "labels", "doc_id", "quality")
        )
        high_quality_passed = [
            row.kept
            for row in actual
            if quality_by_id.get(row.doc_id) == 1 and not row.base_failed
        ]
        low_quality_passed = [
            row.kept for row in actual if quality_by_id.get(row.doc_id) == 0
        ]
        assert sum(high_quality_passed) >= 0.98 * len(high_quality_passed) and sum(
            low_quality_passed
        ) <= 0.25 * len(low_quality_passed)


def test_filter_keeps_prose_and_preserves_schema(spark):
    words = [f"word{i}" for i in range(30)]
    # Synthetic texts: the first is valid, and each of the others violates one rule.
    texts = [
        " ".join(words),
        None,
        " ".join(words).upper(),
        " | ".join(words),
        " ".join(word * 4 for word in words),
        " ".join(words) + "\nmenu" * 5,
        "� ".join(words),
        " ".join(words * 2),
    ]
    docs_df = corpora.create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    )
    filtered_df = RuleCascade.plan(docs_df, standard_rules(text_or_empty())).keep(
        docs_df
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [(None,), (0,), (0,)]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    estimates = [
        RuleEstimate("slow", 10.0, frozenset(range(40))),
        RuleEstimate("idle", 0.1, frozenset()),
        RuleEstimate("same_rows", 1.5, frozenset(range(10))),
        RuleEstimate("best", 1.0, frozenset(range(10))),
    ]
    order = [estimate.name for estimate in order_by_rejection_rate(estimates)]
    assert order == ["best", "slow", "idle", "same_rows"]


def test_plan_orders_expensive_rule_last(spark):
    expensive_rule = sha2(repeat(col("id").cast("string"), 300_000), 512) < "8"
    cascade = RuleCascade.plan(
        spark.range(1_000), {"costly": expensive_rule, "cheap": col("id") % 2 == 0}
    )
    assert [estimate.name for estimate in cascade.order] == ["cheap", "costly"]
    assert len(cascade.order[0].rejected) == 500


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = {"second": lit(6) / col("id") > 3, "first": col("id") == 0}
    cascade = RuleCascade(
        rules, [RuleEstimate(name, 1.0, frozenset()) for name in ("first", "second")]
    )
    verdicts_df = spark.range(3).select("id", cascade.rejected_by())
    assert collect_sorted_rows(verdicts_df) == [(0, "first"), (1, "second"), (2, None)]


def test_empty_input_returns_no_verdicts(spark, no_docs, tmp_path):
    assert queries.rule_verdicts(
        spark, corpora.write_data_dir(tmp_path, documents=no_docs)
    ).isEmpty()
