"""Test the array helpers against pure-Python reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import arrays
from martwright.llm.arrays import SortedGroups, RaggedArray
from martwright.llm.texts import WordSpans, lower_ascii, hash_ngrams
from tests.llm import corpora

TEXTS = st.lists(st.text(" \t\n\x0b\x0c\r\x08\x0e\0aAZ@[é", max_size=30), max_size=6)
SYMBOL_ROWS = st.lists(st.lists(st.integers(1, 2), max_size=14), min_size=1, max_size=5)
examples = settings(database=None, deadline=None)


def make_ragged(texts: list[str]) -> RaggedArray:
    return RaggedArray.from_arrow(pa.array(["skipped", *texts])[1:])


def decode_rows(rows: RaggedArray) -> list[str]:
    return [row.decode() for row in rows.to_arrow().to_pylist()]


@examples
@given(TEXTS)
def test_split_lowercase_and_join_match_python(texts):
    spans = WordSpans.of(make_ragged(texts))
    keep_mask = np.ones(len(spans.lengths), bool)
    assert decode_rows(spans.joined(keep_mask)) == [
        " ".join(corpora.words(text)) for text in texts
    ]
    assert decode_rows(lower_ascii(make_ragged(texts))) == list(
        map(corpora.lower, texts)
    )


def test_word_hash_depends_on_every_byte_and_its_position():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    words += [letter * length for letter in "a\0" for length in range(1, 41)]
    hashes = WordSpans.of(make_ragged([" ".join(words), *words])).hashes().values
    assert len(set(hashes)) == len(words)
    assert hashes[: len(words)].tolist() == hashes[len(words) :].tolist()


@examples
@given(SYMBOL_ROWS, st.integers(1, 7))
def test_ngram_hashes_match_iff_ngrams_match(rows, width):
    symbols = RaggedArray.of_lengths(
        arrays.mix_hash64(np.array(sum(rows, []), int)), list(map(len, rows))
    )
    ngrams = [
        tuple(row[i : i + width]) for row in rows for i in range(len(row) - width + 1)
    ]
    hashes = hash_ngrams(symbols, width).values.tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_grouping_is_exact_and_order_independent_despite_hash_collisions(
    monkeypatch, hash_bits
):
    original_hash = arrays._sort_hash
    dropped_bits = 64 - hash_bits
    monkeypatch.setattr(
        arrays,
        "_sort_hash",
        lambda keys: original_hash(keys) >> dropped_bits << dropped_bits,
    )
    rng = random.Random(0)
    pairs = [(rng.randrange(9), rng.randrange(9)) for _ in range(300)]

    def assign_group_ids(rows):
        groups = SortedGroups(*np.array(rows).T)
        return set(zip(rows, groups.spread(np.arange(len(groups))).tolist()))

    assert assign_group_ids(pairs) == assign_group_ids(pairs[::-1])
    assert sorted(group_id for _, group_id in assign_group_ids(pairs)) == list(
        range(len(set(pairs)))
    )
