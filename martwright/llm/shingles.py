"""Per-document shingle sets, pruned to what a set similarity join needs.

A shingle that occurs in only one document adds to that set's size but not to any overlap. Spark
therefore computes each shingle's document frequency, and a set is stored as its size and its
*shared* shingles, rarest first. Sets with too few shared shingles to match any other are pruned.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm import arrays, tasks
from martwright.llm.arrays import SortedGroups, RaggedArray
from martwright.llm.exchange import (
    ShardCoroutine,
    ShardExchange,
    assign_shards,
    run_exchanges,
)
from martwright.llm.texts import (
    WordSpans,
    select_text_bytes,
    document_key,
    lower_ascii,
    hash_ngrams,
)

# Two similar sets share at least this many probe shingles, or their whole overlap if it is smaller.
PROBE_MATCHES = 4

_SHINGLE_COUNT_DTYPE = np.dtype([("shingle", "u4"), ("documents", "u1")])
_PROFILE_SCHEMA = """key struct<doc_id: long, hash: long>, size long,
    digest binary, tokens binary, probe array<long>, group long"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words, and the Jaccard similarity threshold in ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 1 to 100 percent"
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of each size has with any similar set."""
        return -(-self.percent * sizes // 100)

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Check whether sets with these sizes and this overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def profile_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize one profile per input row, with its ``key`` and the ``size`` of its shingle set.

    A set that may be similar to another also has a non-empty ``digest``, its shared ``tokens``, a
    ``probe`` prefix of those tokens that intersects the probe of any similar set (prefix filtering;
    Wang, Li and Feng, 2012), and a ``group`` key that similar sets are likely to share.
    """
    spark = docs.sparkSession
    texts = select_text_bytes(docs, key=document_key()).drop("doc_id")
    size_bytes, is_skewed = tasks.measure(texts, "key.doc_id")
    profile_shard = partial(
        _profile_shard,
        similarity=similarity,
        buckets=tasks.estimate_num_partitions(spark, 2 * size_bytes),
    )
    shards = assign_shards(
        texts,
        tasks.estimate_num_partitions(spark, 4 * size_bytes),
        "key",
        is_flooded=is_skewed,
    )
    profiles = run_exchanges(
        shards,
        [
            ShardExchange(
                profile_shard, _SHINGLE_COUNT_DTYPE, _log_document_frequency, np.uint8
            )
        ],
        _PROFILE_SCHEMA,
    )
    return tasks.store(profiles, "profiles")


def hash_shingles(texts: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle. Texts with 1 to ``width - 1`` words are padded to form one shingle."""
    words = WordSpans.of(lower_ascii(texts)).hashes()
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(
        words.values, np.repeat(words.offsets[1:], pad_lengths), arrays.GOLDEN
    )
    return hash_ngrams(
        RaggedArray.of_lengths(padded, words.lengths + pad_lengths), width
    )


def _log_document_frequency(uses: np.ndarray) -> np.ndarray:
    """Return ceil(log2(document frequency)) per shingle, which is 0 if only one document has it.

    Counts saturate, and shingles are keyed on only half of their hash. This can overestimate or
    underestimate a frequency, but the result is consistent across shards and a shared shingle is
    never reported as unique.
    """
    groups = SortedGroups(uses["shingle"])
    return groups.spread(
        np.frexp(groups.reduce(np.add, uses["documents"].astype(np.int64)) - 1)[1]
    )


def _profile_shard(
    shard: pa.Table, similarity: SimilarityConfig, buckets: int
) -> ShardCoroutine:
    shingles = hash_shingles(RaggedArray.from_arrow(shard["text"]), similarity.width)
    shingle_groups = SortedGroups(shingles.values)
    is_distinct = np.empty(len(shingles.values), bool)
    is_distinct[shingle_groups.order] = arrays.changes(
        shingles.rows[shingle_groups.order]
    )
    is_distinct[shingle_groups.first] = True
    distinct_hashes = shingles.values[shingle_groups.first]
    doc_counts = shingle_groups.reduce(np.add, is_distinct.astype(int))
    count_records = arrays.records(
        _SHINGLE_COUNT_DTYPE, distinct_hashes, np.minimum(doc_counts, 255)
    )
    responses = yield count_records, arrays.hash_to_bucket(distinct_hashes, buckets)

    log_doc_freq = shingle_groups.spread(responses)
    sizes = shingles.sums(is_distinct)
    is_shared = is_distinct & (log_doc_freq > 0)
    overlap_slack = shingles.sums(is_shared) - similarity.least_overlap(sizes)
    is_candidate = (sizes > 0) & (overlap_slack >= 0)
    in_candidate_doc = np.repeat(is_candidate, shingles.lengths)
    full_sets = shingles.where(is_distinct & in_candidate_doc)
    shared_sets = shingles.where(is_shared & in_candidate_doc)
    digests = np.column_stack(
        [
            full_sets.sums(full_sets.values),
            full_sets.sums(arrays.mix_hash64(full_sets.values)),
        ]
    )

    sort_keys = shared_sets.rows << 8 | log_doc_freq[is_shared & in_candidate_doc]
    order = np.lexsort([shared_sets.values, sort_keys])
    sort_keys = sort_keys[order]
    tokens = shared_sets.values[order].view(np.int64)
    probe_lengths = np.clip(overlap_slack + PROBE_MATCHES, 0, shared_sets.lengths)
    probes = tokens[arrays.concat_ranges(shared_sets.offsets[:-1], probe_lengths)]
    # The group key is the smallest hash among the probe's most frequent shingles. Sets with a very
    # common shingle in their probe thus fall into a few groups, while sets that contain it only
    # outside their probe do not.
    group_keys = np.zeros(len(shard), np.int64)
    group_keys[is_candidate] = tokens[
        np.searchsorted(
            sort_keys,
            sort_keys[(shared_sets.offsets[:-1] + probe_lengths - 1)[is_candidate]],
        )
    ]
    yield {
        "key": shard["key"],
        "size": sizes,
        "digest": RaggedArray.of_lengths(
            digests[is_candidate].ravel(), 2 * is_candidate
        ).to_arrow(),
        "tokens": RaggedArray(tokens, shared_sets.offsets).to_arrow(),
        "probe": pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(probe_lengths), probes
        ),
        "group": group_keys,
    }
