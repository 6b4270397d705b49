"""Word tokenization and hashing, as Spark expressions and as array operations on UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from martwright.functions.columns import alias_columns
from martwright.llm.arrays import GOLDEN, RaggedArray, mix_hash64, concat_ranges
from martwright.operators.skew import HotKeys

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Return a document join key that handles duplicate and null IDs. Its fields are null-safe."""
    return struct(
        *alias_columns(
            doc_id=col("doc_id").cast("long"), hash=xxhash64(text_or_empty())
        )
    )


def find_hot_ids(docs: DataFrame) -> HotKeys:
    """Find the IDs, including null, frequent enough to skew a join. Does not read the text."""
    return HotKeys.of(docs.select(col("doc_id").cast("long")), ["doc_id"])


def select_text_bytes(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null UTF-8 bytes, and any ``extra_cols``."""
    text = text_or_empty().cast("binary")
    return docs.select(
        *alias_columns(doc_id=col("doc_id").cast("long"), text=text, **extra_cols)
    )


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return RaggedArray(texts.values | is_upper.view(np.uint8) << 5, texts.offsets)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))


def mask_low_bytes(limbs: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Keep the lowest ``num_bytes`` bytes of each 64-bit limb."""
    return limbs & _LOW_BYTE_MASKS[np.clip(num_bytes, 0, 8)]


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts: start offsets into ``data`` (per text) and byte lengths."""

    data: np.ndarray
    starts: RaggedArray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> WordSpans:
        """Split the texts on ASCII whitespace."""
        data = texts.values
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        return cls(
            data,
            RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
            ends - starts,
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit fingerprint over all bytes of each word, grouped by text."""
        limbs = read_uint64_windows(self.data)
        starts = self.starts.values
        lengths = self.lengths
        hashes = mix_hash64(
            mask_low_bytes(limbs[starts], lengths) + lengths.view(np.uint64) * GOLDEN
        )
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_limbs = mask_low_bytes(
            limbs[starts[word_idx] + byte_offsets], lengths[word_idx] - byte_offsets
        )
        tail_hashes = mix_hash64(tail_limbs - byte_offsets.view(np.uint64) * GOLDEN)
        hashes[long_idx] = mix_hash64(
            hashes[long_idx]
            + RaggedArray.of_lengths(tail_hashes, tail_counts).sums(tail_hashes)
        )
        return RaggedArray(hashes, self.starts.offsets)

    def spelled(self, selected: np.ndarray) -> RaggedArray:
        """Return the bytes of the selected words, one row per word."""
        lengths = self.lengths[selected]
        return RaggedArray.of_lengths(
            self.data[concat_ranges(self.starts.values[selected], lengths)], lengths
        )

    def joined(self, keep_mask: np.ndarray) -> RaggedArray:
        """Join each text's words selected by ``keep_mask`` with single spaces."""
        starts = self.starts.where(keep_mask)
        lengths = self.lengths[keep_mask]
        needs_separator = np.ones(len(lengths), bool)
        needs_separator[starts.offsets[1:][starts.lengths > 0] - 1] = False
        buffer = self.data.copy()
        buffer[(starts.values + lengths)[needs_separator]] = 0x20
        lengths = lengths + needs_separator
        return RaggedArray.of_lengths(
            buffer[concat_ranges(starts.values, lengths)], starts.sums(lengths)
        )


def rolling_hashes(
    hashes: np.ndarray, width: int, current_width: int = 1
) -> np.ndarray:
    """Extend hashes of ``current_width`` symbols to hashes of ``width`` symbols at each position.

    The result has the same length as the input. Trailing entries without a full window are invalid.
    """
    while current_width < width:
        step = min(current_width, width - current_width)
        extended = hashes * GOLDEN
        extended ^= extended >> 29
        extended[:-step] += hashes[step:]
        hashes = extended
        current_width = current_width + step
    return hashes


def hash_ngrams(hashes: RaggedArray, width: int) -> RaggedArray:
    """Return a fingerprint for every n-gram of ``width`` symbols in each row."""
    counts = np.maximum(hashes.lengths - width + 1, 0)
    window_hashes = rolling_hashes(hashes.values, width)
    return RaggedArray.of_lengths(
        window_hashes[concat_ranges(hashes.offsets[:-1], counts)], counts
    )
