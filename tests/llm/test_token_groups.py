"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from martwright.llm import components, queries
from martwright.llm.shingles import SimilarityConfig
from martwright.llm.token_groups import (
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from tests.llm import corpora
from tests.support import collect_sorted_rows


def get_shingles(text, width):
    words = corpora.words(corpora.lower(text))
    starts = range(max(len(words) - width + 1, 1 if words else 0))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def all_links(shingle_sets, threshold_percent):
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    candidate_pairs = {
        pair
        for row_indices in inverted_index.values()
        for pair in combinations(row_indices, 2)
    }
    return [
        (left, right)
        for left, right in candidate_pairs
        if 100 * len(shingle_sets[left] & shingle_sets[right])
        >= threshold_percent * len(shingle_sets[left] | shingle_sets[right])
    ]


def brute_force_cluster(rows, similarity=SimilarityConfig()):
    shingle_sets = [get_shingles(text, similarity.width) for _, text in rows]
    clusters = [{row_index} for row_index in range(len(rows))]
    for left, right in all_links(shingle_sets, similarity.percent):
        merged = clusters[left] | clusters[right]
        for row_index in merged:
            clusters[row_index] = merged
    return Counter(
        (
            doc_id,
            len(shingles),
            min(
                (rows[row_index][0] for row_index in cluster), key=corpora.last_if_null
            ),
        )
        for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, clusters)
    )


def generate_near_duplicate_clusters():
    """Generate a large cluster with many members near the threshold, plus a chain of small edits."""
    rng = random.Random(1)
    base_text = corpora.generate_text(rng, 120)
    chain = [corpora.generate_text(rng, 100)]
    for _ in range(40):
        chain.append(corpora.mutate_text(rng, chain[-1], 1))
    texts = chain + [
        corpora.mutate_text(rng, base_text, rng.randrange(1, 4)) for _ in range(150)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_clusters_match_brute_force(spark, corpus):
    data_dir, rows = corpus
    result_df = queries.near_duplicate_groups(spark, data_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id")
    ]
    assert Counter(map(tuple, result_df.collect())) == brute_force_cluster(rows)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=2, percent=90)]
)
def test_clusters_spanning_many_blocks_match_brute_force(spark, similarity):
    rows = generate_near_duplicate_clusters()
    result_df = find_similar_components(
        corpora.create_documents_df(spark, rows), similarity, block_size=4
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_cluster(
        rows, similarity
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    rows = [
        (1, make_text("a", 104)),
        (2, make_text("a", 84)),
        (3, make_text("b", 104)),
        (4, make_text("b", 83)),
    ]
    result_df = find_similar_components(corpora.create_documents_df(spark, rows))
    assert collect_sorted_rows(result_df) == [
        (1, 100, 1),
        (2, 80, 1),
        (3, 100, 3),
        (4, 79, 4),
    ]


def test_each_similar_pair_is_returned_exactly_once(spark):
    rows = generate_near_duplicate_clusters()
    shingle_sets = [get_shingles(text, 5) for _, text in rows]
    pairs_df, members_df = find_similar_pairs(
        corpora.create_documents_df(spark, rows), block_size=16
    )
    set_id_by_doc = dict(members_df.collect())
    expected = {
        (
            max(set_id_by_doc[left], set_id_by_doc[right]),
            min(set_id_by_doc[left], set_id_by_doc[right]),
        )
        for left, right in all_links(shingle_sets, 80)
        if shingle_sets[left] != shingle_sets[right]
    }
    assert collect_sorted_rows(pairs_df) == sorted(expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = corpora.generate_text(random.Random(2), 80)
    rows = [
        (5, text),
        (3, text + "more"),
        (3, text + "more"),
        (None, text),
        (8, None),
        (9, ""),
    ]
    docs_df = corpora.create_documents_df(spark, [*rows, (None, "on its own")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "key") == [
        (doc_id, "extra") for doc_id in (None, 3, 8, 9)
    ]


def test_empty_input_returns_no_clusters(no_docs):
    assert find_similar_components(no_docs).collect() == []


def test_long_randomly_ordered_chain_forms_one_connected_component(spark):
    nodes = random.Random(3).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    roots_df = components.roots(
        spark.createDataFrame([*edges, (301, 300)], "node long, parent long")
    )
    assert collect_sorted_rows(roots_df) == [(node, 0) for node in range(1, 200)] + [
        (301, 300)
    ]
