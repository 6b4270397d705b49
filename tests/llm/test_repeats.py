"""Test byte-level and word-level substring deduplication against a brute-force reference."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from martwright.llm import queries, suffixes
from martwright.llm.prefix_doubling import doubling_offsets, remove_repeated_bytes
from martwright.llm.suffix_trees import (
    find_frequent_prefixes,
    find_full_depth_nodes,
    remove_repeated_words,
)
from tests.llm import corpora


def brute_force_remove_repeats(rows, width, within_documents):
    """Yield each row's ID, symbol count, removed count, removed spans and retained symbols."""
    first_occurrence = {}

    def iter_windows(doc_id, symbols):
        for pos in range(len(symbols) - width + 1):
            occurrence = corpora.last_if_null(doc_id), pos * within_documents
            yield pos, symbols[pos : pos + width], occurrence

    for row in rows:
        for _, window, occurrence in iter_windows(*row):
            first_occurrence[window] = min(
                first_occurrence.get(window, occurrence), occurrence
            )
    for doc_id, symbols in rows:
        spans = []
        for pos, window, occurrence in iter_windows(doc_id, symbols):
            if first_occurrence[window] < occurrence:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                        pos + width,
                    )
                )
        removed_positions = {pos for span in spans for pos in range(*span)}
        retained = [
            symbol for pos, symbol in enumerate(symbols) if pos not in removed_positions
        ]
        yield doc_id, len(symbols), len(removed_positions), tuple(spans), retained


def expected_bytes(rows, width):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return [
        (*fields, bytes(retained))
        for *fields, retained in brute_force_remove_repeats(encoded, width, False)
    ]


def expected_words(rows, width):
    tokenized = [(doc_id, tuple(corpora.words(text))) for doc_id, text in rows]
    return [
        (*fields, " ".join(retained))
        for *fields, retained in brute_force_remove_repeats(tokenized, width, True)
    ]


def collect_results(result_df):
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), row[4]) for row in result_df.collect()
    )


@pytest.fixture
def in_parts(monkeypatch):
    """Force a small corpus to be indexed in multiple parts, as a large corpus would be."""

    def split_into_two_parts(selection, _):
        return [
            suffixes.Part(selection.windows, part_index, 2) for part_index in range(2)
        ]

    monkeypatch.setattr(suffixes.SuffixSelection, "parts", split_into_two_parts)


def test_byte_report_matches_brute_force(spark, corpus):
    data_dir, rows = corpus
    expected = Counter(
        (doc_id, size, num_removed, len(spans), sha256(retained).hexdigest())
        for doc_id, size, num_removed, spans, retained in expected_bytes(rows, 50)
    )
    assert (
        Counter(map(tuple, queries.repeated_bytes_report(spark, data_dir).collect()))
        == expected
    )


def test_word_report_matches_brute_force(spark, corpus):
    data_dir, rows = corpus
    expected = Counter(
        (doc_id, size, num_removed, sha256(retained.encode()).hexdigest())
        for doc_id, size, num_removed, _, retained in expected_words(rows, 20)
    )
    assert (
        Counter(map(tuple, queries.repeated_words_report(spark, data_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("width", [1, 9, 101])
def test_byte_spans_are_exact_at_any_threshold(spark, in_parts, width):
    rows = corpora.generate_edge_case_corpus(seed=width)
    result_df = remove_repeated_bytes(corpora.create_documents_df(spark, rows), width)
    assert collect_results(result_df) == Counter(expected_bytes(rows, width))


@pytest.mark.parametrize("width, group_size", [(1, None), (3, 40), (33, 16)])
def test_word_spans_are_exact_at_any_threshold_and_group_size(
    spark, in_parts, width, group_size
):
    rows = corpora.generate_edge_case_corpus(seed=width)
    result_df = remove_repeated_words(
        corpora.create_documents_df(spark, rows), width, group_size
    )
    assert collect_results(result_df) == Counter(expected_words(rows, width))


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_removes_nothing_from_empty_table_or_empty_text(spark, no_docs, remove):
    assert remove(no_docs).collect() == []
    result_df = remove(corpora.create_documents_df(spark, [(1, None), (2, "")]))
    assert [row.n_removed for row in result_df.collect()] == [0, 0]


def test_offsets_at_most_double_width_and_end_at_threshold():
    for threshold in range(1, 600):
        width, offsets = doubling_offsets(threshold)
        for offset in offsets:
            assert offset <= width
            width += offset
        assert width == threshold


def test_only_frequent_prefixes_are_extended(spark):
    rows = [(i, f"the very same w{i // 2}") for i in range(100)]
    window_config = suffixes.WindowConfig(4, of_words=True, within_documents=True)
    selection = suffixes.select_suffixes(
        corpora.create_documents_df(spark, rows), window_config
    )
    assert [len(level) for level in find_frequent_prefixes(selection, limit=10)] == [
        1,
        1,
        1,
    ]
    assert find_frequent_prefixes(selection, limit=100) == []


def test_full_depth_nodes_group_suffixes_with_identical_paths():
    paths = np.array(
        [[1, 2, 3], [1, 2, 4], [5, 2, 3], [1, 2, 3], [5, 2, 3], [7, 2, 3]], np.uint32
    )
    leaves, nodes = find_full_depth_nodes(paths)
    assert leaves.tolist() == [0, 2, 3, 4]
    assert nodes[0] == nodes[2] != nodes[1] == nodes[3]
