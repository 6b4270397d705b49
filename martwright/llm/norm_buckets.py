"""Exact maximum inner product search over vectors bucketed by norm (Teflioudi et al., 2015).

An inner product is the product of two norms and a cosine. Once a query has ``k`` results, it has a
minimum cosine that a bucket's vectors need to enter the top k: its *local threshold*. Above 1, the
bucket and all buckets with smaller norms are pruned. If the threshold is high, each of the query's
largest coordinates bounds the same coordinate of a match to a narrow interval. If it is low, only
norm-based pruning applies. The remaining candidates are scored exactly.

Spark sorts the vectors by norm into blocks of bounded size. The block with the largest norms sets
each query's initial threshold. Query blocks then search only the other blocks whose norms suffice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    from_json,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    transform,
    when,
)

from martwright.functions.columns import alias_columns
from martwright.llm import tasks
from martwright.llm.expressions import total
from martwright.operators.ranking import with_row_number, top_k

_BUCKET_SIZE = 256
_FOCUS_COORDINATES = 3
# Minimum local threshold at which the coordinate intervals are narrow enough for useful pruning.
_COORDINATE_THRESHOLD = 0.75
# Bounds are computed in floating point, so they are relaxed by more than any rounding error.
_SLACK = 1e-6
_LEAST = np.iinfo(np.int64).min
_MOST = np.iinfo(np.int64).max
_HIT_SCHEMA = "query long, query_id long, vec_id long, score long"


@dataclass(frozen=True)
class BlockSizes:
    """The number of vectors and queries per search call. Affects the plan, not the results."""

    vectors: int = 8_192
    queries: int = 4_096


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``; return null if any is null or not finite."""
    values = embedding.cast("array<double>")
    is_finite = forall(values, lambda value: F.abs(value) < float("inf"))
    return when(is_finite, transform(values, lambda value: floor(value * scale)))


def top_inner_products(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int = 5,
    block_sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id. Ties
    are broken by the smaller id, and a query with fewer than ``k`` candidates returns them all.

    Rows with a null id, vector or component are dropped. Duplicate rows count as separate queries
    or candidates. Shorter vectors, including empty ones, are zero-padded. Scores are clamped to the
    int64 range. Other columns are ignored, and empty input gives an empty result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    search = partial(_search_block, k=k)
    query_blocks_df, query_max_norms = _split_into_blocks(
        _usable(queries_df), ["vec_id"], block_sizes.queries
    )
    vector_blocks_df, max_norms = _split_into_blocks(
        _usable(vectors_df), [desc("norm"), "vec_id"], block_sizes.vectors
    )

    def search_block_pairs(probe_df: DataFrame, query_block_ids: Column) -> DataFrame:
        """Search each query's ``target`` block, replicating vector blocks to ``query_block_ids``."""
        replicated_df = vector_blocks_df.withColumn("guest", explode(query_block_ids))
        pair_key = col("block") * len(max_norms) + col("target")
        return tasks.map_cogroups(
            probe_df.withColumn("meeting", pair_key),
            replicated_df.withColumn(
                "meeting", col("guest") * len(max_norms) + col("block")
            ),
            "meeting",
            search,
            _HIT_SCHEMA,
        )

    unbounded_df = query_blocks_df.withColumns({"floor": lit(_LEAST), "target": lit(0)})
    all_query_block_ids = when(
        col("block") == 0, _index_range(0, lit(len(query_max_norms)))
    )
    hits_df = tasks.store(search_block_pairs(unbounded_df, all_query_block_ids), "hits")
    if len(max_norms) > 1 and query_max_norms:
        bounded_df = _with_score_thresholds(query_blocks_df, hits_df, k)
        reblocked_df, required_norms = _split_into_blocks(
            bounded_df, ["need"], block_sizes.queries, F.min("need")
        )
        # Query and vector blocks are both sorted, so each pairs with a prefix of the other side.
        vector_block_counts = np.searchsorted(
            -np.array(max_norms), -np.array(required_norms), side="right"
        )
        query_block_counts = np.searchsorted(required_norms, max_norms, side="right")
        probe_df = reblocked_df.withColumn(
            "target", explode(_index_range(1, _lookup_by_block(vector_block_counts)))
        )
        query_block_ids = when(
            col("block") > 0, _index_range(0, _lookup_by_block(query_block_counts))
        )
        hits_df = hits_df.union(search_block_pairs(probe_df, query_block_ids))
    ranked_df = top_k(hits_df, ["query"], [desc("score"), "vec_id"], k)
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _usable(rows: DataFrame) -> DataFrame:
    vector = col("vector").cast("array<long>")
    norm = sqrt(total(transform(vector, lambda value: F.pow(value, 2))))
    columns = alias_columns(vec_id=col("vec_id").cast("long"), vector=vector, norm=norm)
    numbered_df = (
        rows.select(*columns).dropna().withColumn("row", monotonically_increasing_id())
    )
    return tasks.store(numbered_df, "vectors")


def _split_into_blocks(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    block_size: int,
    agg_expr: Column | None = None,
) -> tuple[DataFrame, list[float]]:
    """Sort rows into blocks and also return one aggregate per block, by default its maximum norm."""
    numbered_df = with_row_number(rows.drop("block"), [], [*order_by, "row"])
    block = floor((col("rank") - 1) / block_size)
    blocks_df = tasks.store(
        numbered_df.withColumn("block", block).drop("rank"), "blocks"
    )
    block_stats_df = blocks_df.groupBy("block").agg(
        F.max("norm") if agg_expr is None else agg_expr
    )
    return blocks_df, [value for _, value in sorted(block_stats_df.collect())]


def _with_score_thresholds(asking: DataFrame, hits_df: DataFrame, k: int) -> DataFrame:
    """Add the minimum score (``floor``) and vector norm (``need``) required for a new hit."""
    kth_best = when(count("*") == k, F.min("score"))
    thresholds_df = hits_df.groupBy(col("query").alias("row")).agg(
        kth_best.alias("floor")
    )
    threshold = coalesce("floor", lit(_LEAST))
    required_norm = when(
        threshold > 0, threshold / col("norm") * (1 - _SLACK)
    ).otherwise(0.0)
    return asking.join(thresholds_df, "row", "left").withColumns(
        {"floor": threshold, "need": required_norm}
    )


def _index_range(start: int, stop: Column) -> Column:
    return when(stop > start, sequence(lit(start).cast("long"), stop.cast("long") - 1))


def _lookup_by_block(values: np.ndarray) -> Column:
    lookup_array = from_json(lit(str(values.tolist())), "array<long>")
    return lookup_array[col("block").cast("int")]


@dataclass(frozen=True)
class VectorBatch:
    """Integer vectors stored as matrix rows, with their ids and norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.Table, dim: int) -> VectorBatch:
        """Read vectors from an Arrow table, zero-padding them to ``dim`` components."""
        lists = rows["vector"].combine_chunks()
        values = np.zeros((len(rows), dim), np.int64)
        values[np.arange(dim) < lists.value_lengths().to_numpy()[:, None]] = (
            lists.flatten()
        )
        return cls(rows["vec_id"].to_numpy(), values, rows["norm"].to_numpy())

    def __getitem__(self, rows: slice | np.ndarray) -> VectorBatch:
        return VectorBatch(self.ids[rows], self.values[rows], self.norms[rows])

    def angles(self) -> np.ndarray:
        """Return the angle between each vector and each axis."""
        return np.arccos(
            np.clip(self.values / np.maximum(self.norms, 1)[:, None], -1, 1)
        )


def compute_candidate_mask(
    queries: VectorBatch, thresholds: np.ndarray, bucket: VectorBatch
) -> np.ndarray:
    """Return a mask of the (query, vector) pairs whose score could reach the query's threshold."""
    required_norms = np.where(
        thresholds > 0, thresholds / np.maximum(queries.norms, 1) * (1 - _SLACK), 0
    )
    mask = bucket.norms >= required_norms[:, None]
    local_thresholds = required_norms / max(bucket.norms.max(), 1)
    selective_queries = np.flatnonzero(
        (local_thresholds >= _COORDINATE_THRESHOLD) & (local_thresholds <= 1)
    )
    if len(selective_queries):
        # Two vectors' angles to an axis differ by no more than the angle between them.
        query_angles = queries[selective_queries].angles()
        bucket_angles = bucket.angles().T
        max_angles = np.arccos(local_thresholds[selective_queries])[:, None] + _SLACK
        for axis in np.argsort(-np.abs(query_angles - np.pi / 2)).T[
            :_FOCUS_COORDINATES
        ]:
            angle_diffs = np.abs(
                bucket_angles[axis]
                - query_angles[np.arange(len(query_angles)), axis, None]
            )
            mask[selective_queries] &= angle_diffs <= max_angles
    return mask


def _inner_products(queries: VectorBatch, candidates: VectorBatch) -> np.ndarray:
    """Compute exact inner products, using doubles for speed when they can hold the sums exactly."""
    if queries.norms.max() * candidates.norms.max() < 2.0**52:
        return (
            queries.values.astype(float) @ candidates.values.T.astype(float)
        ).astype(np.int64)
    exact = queries.values.astype(object) @ candidates.values.T.astype(object)
    return np.clip(exact, _LEAST, _MOST).astype(np.int64)


def _search_block(asking: pa.Table, block: pa.Table, k: int) -> tasks.Columns:
    """Scan a block's buckets by descending norm, raising each query's threshold as hits are found."""
    if not len(asking) or not len(block):
        return dict.fromkeys(("query", "query_id", "vec_id", "score"), [])
    lengths = (
        table["vector"].combine_chunks().value_lengths() for table in (asking, block)
    )
    dim = max(np.max(table_lengths.to_numpy(), initial=1) for table_lengths in lengths)
    queries = VectorBatch.from_arrow(asking, dim)
    vectors = VectorBatch.from_arrow(block.sort_by([("norm", "descending")]), dim)
    thresholds = asking["floor"].to_numpy().copy()
    top_hits = np.empty((3, 0), np.int64)
    for start in range(0, len(block), _BUCKET_SIZE):
        bucket = vectors[start : start + _BUCKET_SIZE]
        mask = compute_candidate_mask(queries, thresholds, bucket) & (
            queries.ids[:, None] != bucket.ids
        )
        rows, columns = (np.flatnonzero(mask.any(axis)) for axis in (1, 0))
        if not len(rows):
            continue
        scores = _inner_products(queries[rows], bucket[columns])
        row, column = np.nonzero(
            mask[rows][:, columns] & (scores >= thresholds[rows, None])
        )
        new_hits = rows[row], bucket.ids[columns[column]], scores[row, column]
        top_hits, ranks = _top_k_hits(np.hstack([top_hits, new_hits]), k)
        thresholds[top_hits[0, ranks == k - 1]] = top_hits[2, ranks == k - 1]
    query, vec_id, score = top_hits
    query_columns = {
        "query": asking["row"].to_numpy()[query],
        "query_id": queries.ids[query],
    }
    return {**query_columns, "vec_id": vec_id, "score": score}


def _top_k_hits(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` hits and 0-based ranks. Hits are (query, id, score) columns."""
    query, vec_id, score = hits
    hits = hits[:, np.lexsort([vec_id, ~score, query])]
    ranks = np.arange(len(query)) - np.searchsorted(hits[0], hits[0])
    return hits[:, ranks < k], ranks[ranks < k]
