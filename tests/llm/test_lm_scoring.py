"""Test language model scoring against reference implementations."""

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit

from martwright.llm import queries
from martwright.llm.lm_scoring import score_texts
from tests.llm import corpora


def get_bit_decisions(text, depth):
    """Yield ``(bit_prefix, (context, bit))`` for each bit of the text and its end marker.

    The prefix holds the earlier bits of the same byte. The context holds the preceding ``depth``
    bytes, most recent first.
    """
    data = b"\xff" * depth + corpora.lower(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], (
                data[offset - depth : offset][::-1],
                int(bits[bit_index]),
            )


def compute_log_weighted_prob(events, depth, level=0):
    """Recursively compute the context tree weighting (CTW) log probability of one bit decision."""
    counts = [0, 0]
    node_log_prob = 0.0
    children = defaultdict(list)
    for context, bit in events:
        node_log_prob += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
        children[context[level : level + 1]].append((context, bit))
    if level == depth:
        return node_log_prob
    children_log_prob = sum(
        compute_log_weighted_prob(child, depth, level + 1)
        for child in children.values()
    )
    return (
        max(node_log_prob, children_log_prob)
        + math.log1p(math.exp(-abs(node_log_prob - children_log_prob)))
        - math.log(2)
    )


@pytest.mark.parametrize("depth", [2, 4, 7])
def test_scores_match_reference_ctw_conditional_log_probs(spark, depth):
    train_texts = ["Abab abab ab", "abra cadabra é", "", None, "abab abab ab", "\0\0"]
    texts = [*train_texts, "abab", "zebra 😀", ""]
    train_events = defaultdict(list)
    for decision, event in (
        pair for text in train_texts for pair in get_bit_decisions(text, depth)
    ):
        train_events[decision].append(event)
    expected = [
        sum(
            compute_log_weighted_prob([*train_events[decision], event], depth)
            - compute_log_weighted_prob(train_events[decision], depth)
            for decision, event in get_bit_decisions(text, depth)
        )
        / math.log(10)
        for text in texts
    ]
    docs_df = corpora.create_documents_df(spark, enumerate(texts))
    scores_df = score_texts(docs_df, col("doc_id") >= len(train_texts), depth)
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(
        expected, rel=1e-9
    )


def test_unigram_baseline_matches_python_reference(spark, corpus):
    data_dir, rows = corpus
    texts = [
        (
            doc_id,
            doc_id is not None and crc32(b"%d" % doc_id) % 7 == 2,
            corpora.lower(text),
        )
        for doc_id, text in rows
    ]
    tokenized_docs = [
        (doc_id, held_out, [*corpora.words(text), None])
        for doc_id, held_out, text in texts
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()
    expected = [
        (
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, held_out, tokens in tokenized_docs
    ]
    scores = queries.language_model_scores(spark, data_dir).collect()
    actual = sorted(((row[:5], row.base_score) for row in scores), key=str)
    assert actual == [
        (key, pytest.approx(base_score))
        for key, base_score in sorted(expected, key=str)
    ]
    assert all(-math.inf < row.score < 0 for row in scores)


def test_held_out_prose_has_lower_bits_per_byte_than_shuffled_text(spark, sample_dir):
    rows = corpora.read_table_rows(sample_dir, "documents", "doc_id", "text")
    prose = " ".join(text for _, text in rows[:20])
    shuffled = "".join(random.Random(0).sample(prose, len(prose)))
    docs_df = corpora.create_documents_df(
        spark, [(-1, prose), (-2, shuffled), *rows[20:]]
    )
    scores_df = score_texts(docs_df, col("doc_id") < 0).where("held_out")
    bits_per_byte = dict(scores_df.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[-1] < 3 and bits_per_byte[-2] > 2 * bits_per_byte[-1]


def test_untrained_model_scores_eight_bits_per_byte(spark, no_docs):
    row = score_texts(
        corpora.create_documents_df(spark, [(1, "two words")]), lit(True)
    ).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
    assert score_texts(no_docs, lit(False)).collect() == []
