"""Byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, identified by the preceding bits. Each decision
has a tree of contexts: the last byte, the last two bytes, and so on. Every node estimates the next
bit from its counts (Krichevsky and Trofimov, 1981) and mixes that estimate with its child's
prediction, weighted by how well each fits the training data. No fixed context length has to be
chosen, and the result is a valid probability distribution.

The tree is distributed. Spark counts the n-grams (a context plus the next byte) and partitions them
by the last two bytes of the context. Each such suffix defines a subtree whose size is bounded by
the alphabet, regardless of corpus size. Only the top two levels, at most 65,535 nodes, are
collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from martwright.functions.columns import sum_or_zero
from martwright.llm import arrays, exchange, tasks
from martwright.llm.arrays import SortedGroups, RaggedArray
from martwright.llm.texts import read_uint64_windows, mask_low_bytes, lower_ascii

# End-of-text marker that never occurs in UTF-8. It also pads the context of a text's first bytes.
END = 0xFF

_SPLIT_DEPTH = 2
_MAX_DEPTH = 7
_GRAM_COUNT_DTYPE = np.dtype([("gram", "u8"), ("count", "u4")])
_ROOT_FIELDS = "last_byte", "decision", "zeros", "ones", "evidence"
_SUBTREE_SCHEMA = """grams binary, chances binary,
    root array<struct<last_byte: int, decision: int, zeros: long, ones: long, evidence: double>>"""


def fit(texts_df: DataFrame, depth: int, size_bytes: int) -> exchange.ShardExchange:
    """Train on the rows of ``texts_df`` that are not ``held_out``.

    ``size_bytes`` is the total size of the texts. Returns a ``ShardExchange`` that computes code
    lengths in ``bits`` for any shard of those texts, including held-out rows.
    """
    if not _SPLIT_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(
            f"the depth must be {_SPLIT_DEPTH} to {_MAX_DEPTH} bytes, not {depth}"
        )
    spark = texts_df.sparkSession
    buckets = tasks.estimate_num_partitions(spark, size_bytes)
    block_bytes = tasks.max_task_bytes(spark) // 4
    count_fn = partial(_count_grams, depth=depth, buckets=buckets)
    partial_counts_df = tasks.map_blocks(
        texts_df, count_fn, exchange.PACKED_SCHEMA, block_bytes=block_bytes
    )
    counts_df = tasks.map_groups(
        partial_counts_df, "bucket", _merge_gram_counts, "gram long, count long"
    )

    subtree_key = (
        shiftrightunsigned("gram", 8 * (depth - _SPLIT_DEPTH)) % 256**_SPLIT_DEPTH
    )
    bucketed_df = counts_df.withColumn(
        "group", pmod(xxhash64(subtree_key), lit(buckets))
    )
    subtrees, metrics = tasks.store_with_metrics(
        tasks.map_groups(
            bucketed_df,
            "group",
            partial(_compute_subtree_weights, depth=depth),
            _SUBTREE_SCHEMA,
        ),
        "subtrees",
        bytes=sum_or_zero(length("grams")),
    )
    buckets += 2 * metrics["bytes"] // tasks.max_task_bytes(spark)
    code_length_fn = partial(
        _compute_code_lengths,
        depth=depth,
        crown=_compute_top_level_weights(subtrees),
        buckets=buckets,
    )
    code_lengths_df = tasks.map_blocks(
        subtrees.drop("root"),
        code_length_fn,
        "bucket long, gram long, bits double",
        "grams",
    )
    request_fn = partial(_request_code_lengths, depth=depth, buckets=buckets)
    return exchange.ShardExchange(
        request_fn, np.uint64, _lookup_code_lengths, np.float64, facts=code_lengths_df
    )


def _grams(table: pa.Table, depth: int) -> tuple[np.ndarray, RaggedArray]:
    """Return the sorted distinct n-grams and, for each text, the n-gram index at each byte."""
    texts = lower_ascii(RaggedArray.from_arrow(table["text"]))
    stream = np.insert(texts.values, np.repeat(texts.offsets, depth), END)
    # Only the first END marker between two texts is predicted; the rest are context padding.
    is_predicted = np.insert(
        np.ones(len(texts.values) + len(texts), bool),
        np.repeat(texts.offsets[1:] + np.arange(1, len(texts) + 1), depth - 1),
        False,
    )
    all_grams = mask_low_bytes(
        read_uint64_windows(stream)[: len(is_predicted)][is_predicted], depth + 1
    )
    encoded = pa.array(all_grams).dictionary_encode()
    unique_grams, inverse = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    gram_ids = inverse.astype(np.int32)[encoded.indices.to_numpy()]
    return unique_grams, RaggedArray.of_lengths(gram_ids, texts.lengths + 1)


def _count_grams(block: pa.RecordBatch, depth: int, buckets: int) -> tasks.Columns:
    """Count the n-grams in a batch's training rows.

    N-grams found only in held-out rows get a count of 0, so they receive a code length without
    affecting any estimate.
    """
    unique_grams, gram_ids = _grams(block, depth)
    is_training = np.repeat(~np.asarray(block["held_out"]), gram_ids.lengths)
    counts = np.bincount(gram_ids.values[is_training], minlength=len(unique_grams))
    return exchange.pack_records(
        arrays.records(_GRAM_COUNT_DTYPE, unique_grams, counts),
        _gram_to_bucket(unique_grams, buckets),
    )


def _merge_gram_counts(bucket: pa.Table) -> tasks.Columns:
    partial_counts = exchange.unpack_records(bucket, _GRAM_COUNT_DTYPE)
    groups = SortedGroups(partial_counts["gram"])
    totals = groups.reduce(np.add, partial_counts["count"].astype(np.int64))
    return {
        "gram": partial_counts["gram"][groups.first].view(np.int64),
        "count": totals,
    }


def _gram_to_bucket(grams: np.ndarray, buckets: int) -> np.ndarray:
    return arrays.hash_to_bucket(arrays.mix_hash64(grams), buckets)


def _get_bit_decisions(
    grams: np.ndarray, depth: int, bit_pos: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decision ID and bit value at ``bit_pos`` of each n-gram's predicted byte.

    The decision ID is a leading 1 followed by the byte's preceding bits.
    """
    prefixed_byte = (grams >> 8 * depth).astype(np.int64) | 0x100
    return prefixed_byte >> (8 - bit_pos), (prefixed_byte >> (7 - bit_pos) & 1).astype(
        bool
    )


@dataclass(frozen=True)
class _NodeLevel:
    """Tree nodes at one depth. ``evidence`` is the log weighted probability of a node's bits."""

    zeros: np.ndarray
    ones: np.ndarray
    evidence: np.ndarray
    own_weight: np.ndarray

    @classmethod
    def weigh(
        cls, zeros: np.ndarray, ones: np.ndarray, child_evidence: np.ndarray | None
    ) -> _NodeLevel:
        """Weight each node's KT estimate against the summed evidence of its children, if any."""
        kt_log_prob = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1.0)
        )
        kt_log_prob -= math.log(math.pi)
        if child_evidence is None:
            return cls(zeros, ones, kt_log_prob, np.ones(len(kt_log_prob)))
        log_total = np.logaddexp(kt_log_prob, child_evidence)
        return cls(
            zeros, ones, log_total - math.log(2), np.exp(kt_log_prob - log_total)
        )

    def predict(
        self, node_ids: np.ndarray, bit: np.ndarray, child_prob: np.ndarray
    ) -> np.ndarray:
        """Return each bit's probability, mixing its node's estimate with ``child_prob``."""
        zeros = self.zeros[node_ids]
        ones = self.ones[node_ids]
        weight = self.own_weight[node_ids]
        estimate = (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
        return weight * estimate + (1 - weight) * child_prob


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(
        map(math.lgamma, unique_values.tolist()), float, len(unique_values)
    )[inverse]


def _compute_subtree_weights(counted: pa.Table, depth: int) -> tasks.Columns:
    """Compute node weights bottom-up for a set of complete subtrees.

    Returns the subtree roots and each n-gram's eight bit probabilities at its root.
    """
    counted = counted.sort_by("gram")
    grams = counted["gram"].to_numpy().view(np.uint64)
    counts = counted["count"].to_numpy()
    contexts = mask_low_bytes(grams, depth)
    probs, roots = np.zeros((len(grams), 8)), []
    for bit_pos in range(8):
        decision, bit = _get_bit_decisions(grams, depth, bit_pos)
        # The oldest context byte is the least significant, so a right shift gives the parent's key.
        node_keys = decision.view(np.uint64) << 8 * depth | contexts
        node_ids = np.arange(len(grams))
        zeros = counts * ~bit
        ones = counts * bit
        evidence = None
        for _ in range(_SPLIT_DEPTH, depth + 1):
            unique_keys, parent_ids = np.unique(node_keys, return_inverse=True)
            child_evidence = (
                None if evidence is None else np.bincount(parent_ids, evidence)
            )
            level = _NodeLevel.weigh(
                np.bincount(parent_ids, zeros),
                np.bincount(parent_ids, ones),
                child_evidence,
            )
            node_keys = unique_keys >> 8
            node_ids = parent_ids[node_ids]
            zeros = level.zeros
            ones = level.ones
            evidence = level.evidence
            probs[:, bit_pos] = level.predict(node_ids, bit, probs[:, bit_pos])
        roots.append((node_keys & 0xFF, node_keys >> 8, zeros, ones, evidence))
    root_structs = pa.StructArray.from_arrays(
        list(map(np.concatenate, zip(*roots))), _ROOT_FIELDS
    )
    return {
        "grams": [grams.tobytes()],
        "chances": [probs.tobytes()],
        "root": pa.ListArray.from_arrays([0, len(root_structs)], root_structs),
    }


def _compute_top_level_weights(subtrees: DataFrame) -> tuple[_NodeLevel, _NodeLevel]:
    """Return the depth-1 nodes, indexed by last byte and decision, and the depth-0 nodes."""
    stat_cols = _ROOT_FIELDS[2:]
    node_id = (col("last_byte") * 256 + col("decision")).alias("node")
    roots_df = subtrees.select(inline("root"))
    node_totals = (
        roots_df.groupBy(node_id)
        .agg(*(F.sum(name).alias(name) for name in stat_cols))
        .toArrow()
    )
    sums = np.zeros((len(stat_cols), 256 * 256))
    sums[:, node_totals["node"].to_numpy()] = [
        node_totals[name].to_numpy() for name in stat_cols
    ]
    depth_one_level = _NodeLevel.weigh(*sums)
    child_stats = (
        getattr(depth_one_level, name).reshape(256, 256) for name in stat_cols
    )
    return depth_one_level, _NodeLevel.weigh(
        *(stat.sum(axis=0) for stat in child_stats)
    )


def _compute_code_lengths(
    subtrees: pa.RecordBatch,
    depth: int,
    crown: tuple[_NodeLevel, _NodeLevel],
    buckets: int,
) -> tasks.Columns:
    grams = RaggedArray.from_arrow(subtrees["grams"], np.uint64).values
    probs = RaggedArray.from_arrow(subtrees["chances"], np.float64).values.reshape(
        -1, 8
    )
    last_byte = (grams >> 8 * (depth - 1) & 0xFF).astype(np.int64)
    (depth_one_level, root_level), code_lengths = crown, np.zeros(len(grams))
    for bit_pos in range(8):
        decision, bit = _get_bit_decisions(grams, depth, bit_pos)
        prob = depth_one_level.predict(
            last_byte * 256 + decision, bit, probs[:, bit_pos]
        )
        code_lengths -= np.log2(root_level.predict(decision, bit, prob))
    return {
        "bucket": _gram_to_bucket(grams, buckets),
        "gram": grams.view(np.int64),
        "bits": code_lengths,
    }


def _request_code_lengths(
    shard: pa.Table, depth: int, buckets: int
) -> exchange.ShardCoroutine:
    unique_grams, gram_ids = _grams(shard, depth)
    code_lengths = yield unique_grams, _gram_to_bucket(unique_grams, buckets)
    yield {
        "bits": gram_ids.sums(code_lengths[gram_ids.values]),
        "n_bytes": gram_ids.lengths - 1,
    }


def _lookup_code_lengths(asked: np.ndarray, lengths: pa.Table) -> np.ndarray:
    lengths = lengths.sort_by("gram")
    indices = np.searchsorted(lengths["gram"].to_numpy(), asked.view(np.int64))
    return lengths["bits"].to_numpy()[indices]
