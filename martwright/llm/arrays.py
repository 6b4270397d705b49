"""NumPy utilities for code that runs inside Spark tasks: hashing, grouping and ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes. Distinct values never collide."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def combine(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine several integer columns into one hash per row."""
    hashes = mix_hash64(first)
    for column in others:
        hashes = mix_hash64(hashes + GOLDEN + column.astype(np.uint64, copy=False))
    return hashes


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket hashes by their high 32 bits. The low bits still distinguish hashes in a bucket."""
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )


def records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array from one column per field of ``dtype``."""
    rows = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        rows[name] = column
    return rows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed ``limit`` by at most their last row's size."""
    starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // limit)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def _sort_hash(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a much cheaper hash than ``combine``. Only the high bits are well distributed."""
    hashes = np.uint64(0)
    for key in keys:
        hashes = (hashes + key.astype(np.uint64, copy=False)) * GOLDEN
    return hashes


def _differs_from_previous(
    columns: Sequence[np.ndarray], order: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Check whether the row at each given position in ``order`` differs from the previous row."""
    rows = order[positions]
    prev_rows = order[positions - 1]
    return np.logical_or.reduce(
        [column[rows] != column[prev_rows] for column in columns]
    )


class SortedGroups:
    """Sort-based group-by that orders rows by key hash and then by key.

    ``sizes`` holds each group's row count, and ``first`` holds the index of its first row.

    Group IDs depend only on the keys, not on the input order, so a task that is retried on the same
    rows assigns the same IDs.
    """

    def __init__(self, *keys: np.ndarray):
        # Sorting plain integers with the row index packed into the low bits is several times faster
        # than an argsort. The rare hash collisions in the high bits are resolved afterwards.
        count = len(keys[0])
        row_bits = count.bit_length()
        packed = _sort_hash(keys) >> row_bits << row_bits | np.arange(
            count, dtype=np.uint64
        )
        packed.sort()
        order = (packed & np.uint64((1 << row_bits) - 1)).view(np.int64)
        is_group_start = changes(packed >> row_bits)
        tie_positions = np.flatnonzero(~is_group_start)
        if (collisions := _differs_from_previous(keys, order, tie_positions)).any():
            run_ids = np.cumsum(is_group_start)
            positions = np.flatnonzero(
                np.isin(run_ids, run_ids[tie_positions[collisions]])
            )
            rows = order[positions]
            order[positions] = rows[
                np.lexsort([*(key[rows] for key in keys), run_ids[positions]])
            ]
            is_group_start[tie_positions] = _differs_from_previous(
                keys, order, tie_positions
            )
        self.order = order
        self.starts = np.flatnonzero(is_group_start)
        self._followers = np.flatnonzero(~is_group_start)
        self.sizes = np.diff(self.starts, append=count)
        self.first = order[self.starts]

    def __len__(self) -> int:
        return len(self.starts)

    def varies(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the groups that contain more than one distinct value."""
        group_ids = self._followers - np.arange(1, len(self._followers) + 1)
        has_multiple_values = np.zeros(len(self), bool)
        has_multiple_values[
            group_ids[_differs_from_previous([values], self.order, self._followers)]
        ] = True
        return has_multiple_values

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-row values into one value per group."""
        return ufunc.reduceat(values[self.order], self.starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast per-group values back to the rows of each group."""
        row_values = np.empty(len(self.order), values.dtype)
        row_values[self.order] = np.repeat(values, self.sizes)
        return row_values


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array. Represented in Spark as a BINARY column."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_rows(cls, values: np.ndarray, rows: np.ndarray, count: int) -> RaggedArray:
        """Split ``values`` into ``count`` rows, given each value's row index in ascending order."""
        return cls(values, np.searchsorted(rows, np.arange(count + 1)))

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """View an Arrow binary column as rows of ``dtype``. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow binary column."""
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> RaggedArray:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row. ``terms`` must have one element per value."""
        row_sums = np.zeros(len(self), np.int64 if terms.dtype == bool else terms.dtype)
        non_empty = self.lengths > 0
        row_sums[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=row_sums.dtype
        )
        return row_sums

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values with a boolean mask, preserving the number of rows."""
        return RaggedArray.of_lengths(self.values[mask], self.sums(mask))
