"""Test skew handling: a row duplicated across most of a corpus, ID included, is spread evenly."""

import random
from collections import Counter

import pytest

from martwright.llm import tasks
from martwright.llm.exchange import assign_shards
from martwright.llm.mixing import CorpusMix
from martwright.llm.prefix_doubling import remove_repeated_bytes
from martwright.llm.suffix_trees import remove_repeated_words
from martwright.llm.texts import find_hot_ids
from martwright.llm.token_groups import find_similar_components
from martwright.session import scoped_settings
from tests.llm import corpora
from tests.llm.test_repeats import expected_bytes, expected_words, collect_results
from tests.llm.test_token_groups import brute_force_cluster

OPENING, MIDDLE, ENDING = (
    corpora.generate_text(random.Random(seed), 25) for seed in range(3)
)
BASE_ROWS = [
    (1, OPENING),
    (9, MIDDLE + ENDING),
    (10, OPENING + MIDDLE + "too"),
    (None, None),
]
SKEWED_ROWS = [*BASE_ROWS, *[(5, OPENING + MIDDLE)] * 2_500]


@pytest.fixture(scope="module")
def flooded(spark):
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        yield tasks.store(corpora.create_documents_df(spark, SKEWED_ROWS), "flooded")


def test_skew_is_detected_and_shards_are_balanced(flooded):
    assert not tasks.measure(flooded.where("doc_id <> 5"), "doc_id")[1]
    _, is_skewed = tasks.measure(flooded, "doc_id")
    shards_df = assign_shards(
        flooded, 8, "doc_id", "text", is_flooded=is_skewed
    ).select("shard")
    assert max(Counter(shards_df.collect()).values()) < len(SKEWED_ROWS) / 6
    assert len(find_hot_ids(flooded).salts) == 1


def test_substring_dedup_is_consistent_for_duplicates_across_shards(flooded):
    assert collect_results(remove_repeated_bytes(flooded)) == Counter(
        expected_bytes(SKEWED_ROWS, 50)
    )
    assert collect_results(remove_repeated_words(flooded)) == Counter(
        expected_words(SKEWED_ROWS, 20)
    )


def test_duplicates_across_shards_form_one_component(flooded):
    actual = Counter(map(tuple, find_similar_components(flooded).collect()))
    assert set(actual) == set(brute_force_cluster(list(dict.fromkeys(SKEWED_ROWS))))
    assert actual.total() == len(SKEWED_ROWS)


def test_single_source_mix_samples_each_skewed_row_once(flooded):
    docs_df = flooded.selectExpr("doc_id", "text", "'web' AS source")
    mixed_df = CorpusMix.plan(docs_df).documents().select("doc_id", "text")
    assert Counter(map(tuple, mixed_df.collect())) == Counter(
        row for row in SKEWED_ROWS if row[1]
    )
