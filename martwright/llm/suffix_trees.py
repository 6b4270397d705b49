"""Deduplicate repeated word sequences with a suffix tree partitioned by prefix.

Suffixes that share a prefix form a subtree that can be built independently (Mansour et al., 2011).
Prefixes start at one word and are extended while they match too many suffixes. Spark counts the
suffixes per prefix, then shuffles them into groups of subtrees that fit in memory.

An internal node at the threshold depth is a repeated window, and its leaves are the occurrences.
Deeper nodes cannot affect the result, so the trees are truncated at that depth. Consecutive leaves
of these nodes are merged into the maximal repeats to remove.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.llm import arrays, suffixes, tasks
from martwright.llm.arrays import SortedGroups, RaggedArray
from martwright.llm.exchange import ShardCoroutine, ShardExchange, run_exchanges
from martwright.llm.texts import WordSpans, rolling_hashes

# Subtrees are hash-partitioned into groups, which stay balanced if each subtree is relatively small.
_LARGEST_SUBTREES_PER_GROUP = 4


def remove_repeated_words(
    docs: DataFrame, min_words: int = 20, group_size: int | None = None
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier.

    "Earlier" means in a document with a smaller ID, or at a smaller offset in the same document.
    Windows are matched against the original input, not the text left after removal. Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` (word
    offsets, end exclusive) and ``text``, the remaining words joined by single spaces. Words are
    compared by 64-bit fingerprint. ``group_size`` is the number of suffixes held in memory at once;
    it affects only the execution plan, never the result.

    Null text has no words. Rows that share an ID are compared by offset as if they were a single
    document, so identical rows produce identical results. Null IDs sort last. Texts are never
    truncated, other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    windows = suffixes.WindowConfig(min_words, of_words=True, within_documents=True)
    selection = suffixes.select_suffixes(docs, windows)
    leaf_dtype = _leaf_dtype(min_words)
    group_size = group_size or tasks.max_task_bytes(spark) // leaf_dtype.itemsize
    limit = max(group_size // _LARGEST_SUBTREES_PER_GROUP, 1)
    frequent_prefixes = spark.sparkContext.broadcast(
        find_frequent_prefixes(selection, limit)
    )

    def find_repeated_spans(part: suffixes.Part) -> DataFrame:
        num_leaves = selection.suffixes // part.count
        num_groups = max(
            num_leaves // group_size + 1, spark.sparkContext.defaultParallelism
        )
        shard_fn = partial(
            _exchange_leaves, part=part, crowded=frequent_prefixes, groups=num_groups
        )
        exchange = ShardExchange(shard_fn, leaf_dtype, _has_earlier_leaf, bool)
        return run_exchanges(
            selection.shards(num_leaves * leaf_dtype.itemsize),
            [exchange],
            suffixes.SPANS_SCHEMA,
        )

    span_dfs = map(find_repeated_spans, selection.parts(leaf_dtype.itemsize))
    deduped_df = suffixes.remove_spans(
        docs, span_dfs, _remove_word_spans, "n_words long, text binary"
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", "spans", col("text").cast("string")
    )


def find_frequent_prefixes(
    selection: suffixes.SuffixSelection, limit: int
) -> list[np.ndarray]:
    """Return the prefixes shared by more than ``limit`` suffixes, by length from one word up.

    The result is small: like range partition bounds, it has at most a few per group for each length.
    """
    frequent_prefixes: list[np.ndarray] = []
    while (
        len(frequent_prefixes) + 1 < selection.windows.width
        and selection.suffixes > limit
    ):
        count_fn = partial(
            _count_prefixes,
            part=suffixes.Part(selection.windows),
            crowded=frequent_prefixes,
        )
        counts_df = tasks.map_blocks(
            selection.rows, count_fn, "prefix long, leaves long", "symbols"
        )
        totals_df = counts_df.groupBy("prefix").agg(F.sum("leaves").alias("leaves"))
        frequent_rows = (
            totals_df.where(col("leaves") > limit).select("prefix").collect()
        )
        if not frequent_rows:
            break
        frequent_prefixes.append(
            np.array([row.prefix for row in frequent_rows], np.int64).view(np.uint64)
        )
    return frequent_prefixes


def _assign_prefixes(
    words: np.ndarray, positions: np.ndarray, crowded: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's shortest infrequent prefix, and the indices of the fully extended ones."""
    prefixes = words[positions]
    active_idx = np.arange(len(positions))
    for length, frequent in enumerate(crowded, start=1):
        active_idx = active_idx[np.isin(prefixes[active_idx], frequent)]
        prefixes[active_idx] = arrays.combine(
            prefixes[active_idx], words[positions[active_idx] + length]
        )
    return prefixes, active_idx


def _count_prefixes(
    block: pa.RecordBatch, part: suffixes.Part, crowded: Sequence[np.ndarray]
) -> tasks.Columns:
    words = part.symbols(block)
    positions = part.suffixes(block).at
    distinct_idx = SortedGroups(
        rolling_hashes(words, part.windows.width)[positions]
    ).first
    prefixes, longest_idx = _assign_prefixes(words, positions[distinct_idx], crowded)
    values, counts = np.unique(prefixes[longest_idx], return_counts=True)
    return {"prefix": values.view(np.int64), "leaves": counts}


def _leaf_dtype(depth: int) -> np.dtype:
    """Return the leaf dtype: location and path (a short label per word, then the window's hash)."""
    return np.dtype([("owner", "i8"), ("start", "i4"), ("path", "u4", depth + 2)])


def _exchange_leaves(
    shard: pa.Table, part: suffixes.Part, crowded: Broadcast, groups: int
) -> ShardCoroutine:
    words = part.symbols(shard)
    indexed = part.suffixes(shard)
    depth = part.windows.width
    fingerprints = rolling_hashes(words, depth)[indexed.at]
    # Deduplicate windows before the shuffle, since only the first occurrence can be kept. This caps
    # the subtree of a very common passage, which no longer prefix could split, at one leaf per shard.
    by_window = SortedGroups(fingerprints)
    doc_ids, starts, is_duplicate = _find_first_occurrences(
        by_window, indexed.owner, indexed.start
    )
    positions = indexed.at[by_window.first]
    labels = words.astype(np.uint32)[positions[:, None] + np.arange(depth)]
    paths = np.hstack(
        [labels, fingerprints[by_window.first].view(np.uint32).reshape(-1, 2)]
    )
    prefixes, _ = _assign_prefixes(words, positions, crowded.value)
    leaves = arrays.records(_leaf_dtype(depth), doc_ids, starts, paths)
    has_earlier = yield leaves, arrays.hash_to_bucket(prefixes, groups)

    yield indexed.spans(is_duplicate | by_window.spread(has_earlier))


def find_full_depth_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the leaves under a full-depth internal node, and their node IDs.

    The trees are built top-down, one level at a time. The suffixes under each node are grouped by
    their next label; a suffix that is alone in its group is a leaf and is not expanded further.
    """
    leaves = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for labels in np.ascontiguousarray(paths.T):
        edges = SortedGroups(nodes << 32 | labels[leaves])
        children = edges.spread(np.where(edges.sizes > 1, np.arange(len(edges)), -1))
        leaves = leaves[children >= 0]
        nodes = children[children >= 0]
    return leaves, nodes


def _has_earlier_leaf(leaves: np.ndarray) -> np.ndarray:
    leaf_idx, nodes = find_full_depth_nodes(leaves["path"])
    has_earlier = np.zeros(len(leaves), bool)
    *_, has_earlier[leaf_idx] = _find_first_occurrences(
        SortedGroups(nodes), leaves["owner"][leaf_idx], leaves["start"][leaf_idx]
    )
    return has_earlier


def _find_first_occurrences(
    grouped: SortedGroups, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the doc ID and offset of each group's first occurrence, and a mask of the later ones."""
    first_doc_ids = grouped.reduce(np.minimum, doc_ids)
    starts = np.where(
        doc_ids == grouped.spread(first_doc_ids), starts, np.iinfo(np.int32).max
    )
    first_starts = grouped.reduce(np.minimum, starts)
    return first_doc_ids, first_starts, starts > grouped.spread(first_starts)


def _remove_word_spans(texts: RaggedArray, spans: RaggedArray) -> tasks.Columns:
    words = WordSpans.of(texts)
    deduped_texts = words.joined(suffixes.outside_spans_mask(words.starts, spans))
    return {"n_words": words.starts.lengths, "text": deduped_texts.to_arrow()}
