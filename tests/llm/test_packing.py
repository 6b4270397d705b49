"""Test tokenization against the reference tokenizer and sequence packing against its lower bound."""

import math
import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import linear_grouping, queries, tokenizing
from martwright.llm.arrays import RaggedArray
from martwright.llm.packing import assemble_sequences, pack_pieces
from tests.llm import corpora


def get_tokenizer_path(name=tokenizing.DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, capacity, tokenizer_name=tokenizing.DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, ids[start : start + capacity].tobytes()


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packs_all_pieces_with_near_optimal_sequence_count(spark, corpus):
    data_dir, rows = corpus
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(
        (*piece_key, len(ids) // 4, crc32(ids))
        for *piece_key, ids in expected_pieces(rows, 2048)
    )
    lower_bound = sum(piece.length for piece in pieces) / 2048
    assert count_gapless_sequences(pieces, 2048) <= math.ceil(1.005 * lower_bound)


@pytest.mark.parametrize("name", [tokenizing.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_round_trip_across_multiple_pools(spark, name):
    rows = [
        *corpora.generate_edge_case_corpus(),
        (1, "x<|endoftext|>y ΟΔΟΣ é ́ it's İ"),
        (2, "a " * 255),
    ]
    pieces_df = tokenizing.tokenize_into_pieces(
        corpora.create_documents_df(spark, rows), get_tokenizer_path(name), 256
    )
    actual = Counter()
    for row in assemble_sequences(pack_pieces(pieces_df, 256, pool_size=200)).collect():
        assert len(row.ids) <= 4 * 256
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 256]
        ):
            actual[doc_id, row.ids[4 * start : 4 * end]] += 1
    assert actual == Counter(
        (doc_id, ids) for doc_id, *_, ids in expected_pieces(rows, 256, name)
    )


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 16)
    monkeypatch.setattr(tokenizing, "_CACHED_IDS", 600)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = tokenizing.CachingEncoder(tokenizer.to_str())
    for text in (text or "" for _, text in corpora.generate_edge_case_corpus()):
        ids = encoder.encode(RaggedArray.from_arrow(pa.array([text]))).values
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=60), st.integers(1, 12))
def test_bins_are_non_empty_and_within_capacity(lengths, num_groups):
    bins = linear_grouping.assign_bins(np.array(lengths, int), 40, num_groups)
    assert set(bins.tolist()) == set(range(len(set(bins.tolist()))))
    assert np.bincount(bins, lengths).max(initial=0) <= 40


def test_bin_packing_is_optimal_on_adversarial_input_for_best_fit():
    lengths = np.repeat([51, 27, 26, 23], [600, 600, 600, 1_200])
    assert linear_grouping.assign_bins(lengths, 100, groups=50).max() + 1 == 900


def test_sizes_are_rounded_up_within_groups_of_equal_count():
    sizes, counts = linear_grouping.round_up_sizes(
        np.array([3, 9, 4, 8, 1, 7]), groups=3
    )
    assert (sizes.tolist(), counts.tolist()) == ([3, 7, 9], [2, 2, 2])


@pytest.mark.parametrize("length", [None, -1, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.createDataFrame([(length,), (10,)], "length long"), capacity=10
        )


def test_empty_input_returns_no_sequences(no_docs):
    assert queries.build_packing_manifest(no_docs).collect() == []
