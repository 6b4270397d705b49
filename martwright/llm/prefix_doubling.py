"""Cross-document substring deduplication, using prefix doubling to rank suffixes.

Two suffixes have the same rank at a given width if their prefixes of that many bytes are equal. The
ranks at a position and at a later offset then identify a prefix of up to twice the width (Manber
and Myers, 1993). Each step shuffles the rank pairs into buckets and sorts each bucket to assign the
new ranks. A suffix is discarded as soon as its rank is unique (Dementiev et al., 2008). Suffixes
that are still tied when the width reaches the threshold are duplicates.

Only equality matters here, so pairs are ordered by hash. Unlike lexicographic range partitioning,
this keeps the buckets balanced regardless of how frequent a prefix is.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm import arrays, suffixes, tasks
from martwright.llm.arrays import SortedGroups, RaggedArray
from martwright.llm.exchange import ShardCoroutine, ShardExchange, run_exchanges
from martwright.llm.texts import read_uint64_windows, mask_low_bytes

_RANK_PAIR_DTYPE = np.dtype([("left", "u8"), ("right", "u8"), ("is_tied", "?")])
_OWNED_PAIR_DTYPE = np.dtype([("left", "u8"), ("right", "u8"), ("owner", "i8")])
_RANKED_SCHEMA = f"{suffixes.KEY_SCHEMA}, shard long, runs binary, ranks binary"

_UNIQUE_RANK = 0
_MAX_INITIAL_WIDTH = 16
# Size of one suffix in a single step's shuffle files, and in a task's packed input.
_SHUFFLE_BYTES_PER_SUFFIX = 24
_MEMORY_BYTES_PER_SUFFIX = 64


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Matches never cross document boundaries and are computed on the original input, before any
    removal. Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal
    removed ``spans`` (byte offsets, end exclusive) and the ``kept`` bytes. ``kept`` is binary
    because a span may end inside a character. Substrings are compared by 64-bit fingerprint.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Texts are never truncated, other columns are ignored, and empty input
    returns an empty result.
    """
    window_config = suffixes.WindowConfig(
        min_bytes, of_words=False, within_documents=False
    )
    selection = suffixes.select_suffixes(docs, window_config)
    initial_width, offsets = doubling_offsets(min_bytes)
    span_dfs = (
        _find_duplicate_spans(selection, part, initial_width, offsets)
        for part in selection.parts(_SHUFFLE_BYTES_PER_SUFFIX * len(offsets))
    )
    deduped_df = suffixes.remove_spans(
        docs, span_dfs, _remove_byte_spans, "n_bytes long, kept binary"
    )
    return deduped_df.select("doc_id", "n_bytes", "n_removed", "spans", "kept")


def doubling_offsets(threshold: int) -> tuple[int, list[int]]:
    """Return the initial prefix width and the offset of each doubling step up to ``threshold``."""
    width, offsets = threshold, []
    while width > _MAX_INITIAL_WIDTH or not offsets:
        offsets.insert(0, width // 2)
        width -= width // 2
    return width, offsets


def _find_duplicate_spans(
    selection: suffixes.SuffixSelection,
    part: suffixes.Part,
    initial_width: int,
    offsets: Sequence[int],
) -> DataFrame:
    spark = selection.rows.sparkSession
    memory_bytes = selection.suffixes / part.count * _MEMORY_BYTES_PER_SUFFIX
    shards_df = selection.shards(memory_bytes)
    *rerank_steps, final_step = (
        _DoublingStep(
            part,
            initial_width,
            offsets[step_index:],
            tasks.estimate_num_partitions(spark, memory_bytes),
        )
        for step_index in range(len(offsets))
    )
    for step in rerank_steps:
        shards_df = run_exchanges(
            shards_df,
            [ShardExchange(step.rerank, _RANK_PAIR_DTYPE, _rank_pairs, np.uint32)],
            _RANKED_SCHEMA,
        )
    final_exchange = ShardExchange(
        final_step.settle, _OWNED_PAIR_DTYPE, _min_owner_per_pair, np.int64
    )
    return run_exchanges(shards_df, [final_exchange], suffixes.SPANS_SCHEMA)


@dataclass(frozen=True)
class _DoublingStep:
    """Per-shard logic for one doubling step. ``offsets`` covers this step and all later ones."""

    part: suffixes.Part
    first_width: int
    offsets: Sequence[int]
    buckets: int

    def rerank(self, shard: pa.Table) -> ShardCoroutine:
        """Recompute ranks at twice the width for the positions that later steps read."""
        shard_suffixes = self.part.suffixes(shard)
        positions = _reachable_positions(shard_suffixes.at, self.offsets[1:])
        is_unresolved, left, right = self._pairs(shard, positions)
        groups = SortedGroups(left, right)
        left = left[groups.first]
        right = right[groups.first]
        bucket_ids = self._buckets(left, right)
        bucket_ranks = (
            yield arrays.records(_RANK_PAIR_DTYPE, left, right, groups.sizes > 1),
            bucket_ids,
        )

        global_ranks = bucket_ranks * np.uint64(self.buckets) + bucket_ids
        ranks = np.full(len(positions), _UNIQUE_RANK, np.uint64)
        ranks[is_unresolved] = groups.spread(
            np.where(bucket_ranks == _UNIQUE_RANK, _UNIQUE_RANK, global_ranks)
        )
        # Each document's positions start at its first suffix.
        doc_offsets = RaggedArray.of_rows(
            shard_suffixes.at, shard_suffixes.row, len(shard)
        ).offsets
        doc_starts = np.append(shard_suffixes.at, np.iinfo(np.int64).max)[doc_offsets]
        passthrough_columns = {name: shard[name] for name in ("key", "shard", "runs")}
        yield {
            **passthrough_columns,
            "ranks": RaggedArray(
                ranks, np.searchsorted(positions, doc_starts)
            ).to_arrow(),
        }

    def settle(self, shard: pa.Table) -> ShardCoroutine:
        """Group pairs at the threshold width and emit spans that occur in an earlier document."""
        shard_suffixes = self.part.suffixes(shard)
        is_unresolved, left, right = self._pairs(shard, shard_suffixes.at)
        groups = SortedGroups(left, right)
        owner = shard_suffixes.owner[is_unresolved]
        left = left[groups.first]
        right = right[groups.first]
        pairs = arrays.records(
            _OWNED_PAIR_DTYPE, left, right, groups.reduce(np.minimum, owner)
        )
        min_owner = yield pairs, self._buckets(left, right)

        is_duplicate = np.zeros(len(is_unresolved), bool)
        is_duplicate[is_unresolved] = groups.spread(min_owner) < owner
        yield shard_suffixes.spans(is_duplicate)

    def _pairs(self, shard: pa.Table, positions: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return a mask of the positions where neither rank is unique yet, and their rank pairs."""
        half_starts = positions, positions + self.offsets[0]
        if "ranks" in shard.column_names:
            ranks = RaggedArray.from_arrow(shard["ranks"], np.uint64).values
            ranked_positions = _reachable_positions(positions, self.offsets[:1])
            left, right = (
                ranks[np.searchsorted(ranked_positions, starts)]
                for starts in half_starts
            )
        else:
            windows = read_uint64_windows(self.part.symbols(shard))
            left, right = (
                _compute_initial_ranks(windows, starts, self.first_width)
                for starts in half_starts
            )
        is_unresolved = (left != _UNIQUE_RANK) & (right != _UNIQUE_RANK)
        return is_unresolved, left[is_unresolved], right[is_unresolved]

    def _buckets(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return arrays.hash_to_bucket(arrays.combine(right, left), self.buckets)


def _compute_initial_ranks(
    windows: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    """Use fingerprints of the first ``width`` bytes as initial ranks, which avoids a sort."""
    head = mask_low_bytes(windows[positions], width)
    tail = mask_low_bytes(windows[positions + 8], width - 8)
    return np.maximum(arrays.combine(head, tail), _UNIQUE_RANK + 1)


def _reachable_positions(positions: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return the sorted, distinct positions reachable by adding any subset of ``offsets``."""
    for offset in offsets:
        merged = np.sort(np.concatenate([positions, positions + offset]), kind="stable")
        positions = merged[arrays.changes(merged)]
    return positions


def _rank_pairs(pairs: np.ndarray) -> np.ndarray:
    groups = SortedGroups(pairs["left"], pairs["right"])
    is_tied = (groups.sizes > 1) | pairs["is_tied"][groups.first]
    return groups.spread(np.where(is_tied, np.cumsum(is_tied), _UNIQUE_RANK))


def _min_owner_per_pair(pairs: np.ndarray) -> np.ndarray:
    groups = SortedGroups(pairs["left"], pairs["right"])
    return groups.spread(groups.reduce(np.minimum, pairs["owner"]))


def _remove_byte_spans(texts: RaggedArray, spans: RaggedArray) -> tasks.Columns:
    kept_bytes = texts.values[suffixes.outside_spans_mask(texts, spans)]
    removed_counts = spans.sums(spans.values["end"] - spans.values["start"])
    deduped_texts = RaggedArray.of_lengths(kept_bytes, texts.lengths - removed_counts)
    return {"n_bytes": texts.lengths, "kept": deduped_texts.to_arrow()}
