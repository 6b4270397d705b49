"""Tokenize texts into chunks of token ids using a pretrained tokenizer file."""

import os
import re
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from martwright.llm import arrays, tasks
from martwright.llm.arrays import SortedGroups, RaggedArray
from martwright.llm.texts import WordSpans, select_text_bytes

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_ID = np.dtype("<u4")
_SLOT = np.dtype([("word", "u8"), ("start", "i4"), ("length", "i4")])
_CACHED_WORDS = 1 << 22
_CACHED_IDS = 1 << 24
_SPACING_PROBE = "It's  a\ttest,\n\n12 of\x0b3\x0cé .\r\n"
_PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,]?)")
_PLAIN_PROBE = "the", "Quick,", "BROWN.", "foxesjumpedoverlazy"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``max_length`` ids.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document's ids,
    its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers. The tokenizer file is
    read on the driver and defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory.

    A null or empty text yields one piece containing only ``end_id``. Rows with a null or duplicate
    ``doc_id`` are still tokenized. Other columns are ignored, and empty input yields no pieces.
    """
    if max_length < 1:
        raise ValueError(f"a piece must hold at least one id, not {max_length}")
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    # Workers reuse a broadcast value across tasks, so the encoder cached in it is reused too.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"file": path.read_text(encoding="utf-8")}
    )
    tokenize = partial(
        _tokenize_block, shared=shared, max_length=max_length, end_id=end_id
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return tasks.map_blocks(select_text_bytes(docs), tokenize, schema)


class CachingEncoder:
    """A tokenizer wrapper that stores each word's token ids in a fixed-size cache.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids, and
    nearly all words are cache hits. Otherwise, texts are encoded whole. If the tokenizer also only
    lowercases plain words and splits off trailing punctuation, uncached plain words go directly to
    its model, which takes a third of the time. Both behaviours are detected with probe strings.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids = self._encode([_SPACING_PROBE])
        word_ids = self._encode(_SPACING_PROBE.split())
        self._is_wordwise = np.array_equal(text_ids.values, word_ids.values)
        self._marks = {
            punct: self._encode([punct]).values.tolist() for punct in ("", ".", ",")
        }
        self._model = self._tokenizer.model
        self._has_plain_words = all(
            self._plain_ids(_PLAIN_WORD.fullmatch(word))
            == self._encode([word]).values.tolist()
            for word in _PLAIN_PROBE
        )
        self._forget(_CACHED_IDS)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text, without adding special tokens."""
        if not self._is_wordwise:
            return self._encode(_decode_texts(texts))
        words = WordSpans.of(texts)
        hashes = np.maximum(words.hashes().values, 1)
        if self._used + len(texts.values) > len(self._ids):
            self._forget(max(_CACHED_IDS, len(texts.values)))
        entries = self._slots.take((hashes % _CACHED_WORDS).view(np.int64))
        misses = np.flatnonzero(entries["word"] != hashes)
        hash_groups = SortedGroups(hashes[misses])
        unique_misses = misses[hash_groups.first]
        entries[misses] = hash_groups.spread(
            self._learn(hashes[unique_misses], words.spelled(unique_misses))
        )
        ids = self._ids[arrays.concat_ranges(entries["start"], entries["length"])]
        return RaggedArray.of_lengths(
            ids, words.starts.sums(entries["length"].astype(np.int64))
        )

    def _learn(self, hashes: np.ndarray, words: RaggedArray) -> np.ndarray:
        encoded = self._encode_words(_decode_texts(words))
        start, self._used = self._used, self._used + len(encoded.values)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = encoded.values
        entries = arrays.records(
            _SLOT, hashes, start + encoded.offsets[:-1], encoded.lengths
        )
        self._slots[(hashes % _CACHED_WORDS).view(np.int64)] = entries
        return entries

    def _forget(self, capacity: int) -> None:
        self._slots, self._ids, self._used = (
            np.zeros(_CACHED_WORDS, _SLOT),
            np.empty(capacity, _ID),
            0,
        )

    def _encode(self, texts: list[str]) -> RaggedArray:
        return _to_ragged_array(self._full_ids(texts))

    def _encode_words(self, words: list[str]) -> RaggedArray:
        matches = [
            self._has_plain_words and _PLAIN_WORD.fullmatch(word) for word in words
        ]
        fallback_ids = iter(
            self._full_ids([word for word, match in zip(words, matches) if not match])
        )
        return _to_ragged_array(
            [
                self._plain_ids(match) if match else next(fallback_ids)
                for match in matches
            ]
        )

    def _plain_ids(self, match: re.Match) -> list[int]:
        letters, punct = match.groups()
        return [
            token.id for token in self._model.tokenize(letters.lower())
        ] + self._marks[punct]

    def _full_ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _to_ragged_array(rows: list[list[int]]) -> RaggedArray:
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return RaggedArray.of_lengths(np.fromiter(chain.from_iterable(rows), _ID), lengths)


def _decode_texts(texts: RaggedArray) -> list[str]:
    data = texts.values.tobytes()
    offsets = texts.offsets.tolist()
    return [
        data[start:end].decode(errors="replace")
        for start, end in zip(offsets, offsets[1:])
    ]


def _tokenize_block(
    block: pa.RecordBatch, shared: Broadcast, max_length: int, end_id: int
) -> tasks.Columns:
    if "encoder" not in shared.value:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        shared.value["encoder"] = CachingEncoder(shared.value["file"])
    encoded = shared.value["encoder"].encode(RaggedArray.from_arrow(block["text"]))
    ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
    doc_lengths = encoded.lengths + 1
    piece_counts = -(-doc_lengths // max_length)
    row_idx = np.repeat(np.arange(len(block)), piece_counts)
    piece_idx = arrays.concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[row_idx] - piece_idx * max_length, max_length)
    return {
        "doc_id": block["doc_id"].take(row_idx),
        "piece": piece_idx,
        "start": piece_idx * max_length,
        "length": lengths,
        "ids": RaggedArray.of_lengths(ids, lengths).to_arrow(),
    }
