"""Exact Jaccard similarity join of documents using a token-group matrix (Li, Yu and Koudas, 2021).

Identical sets are deduplicated before the join. The distinct sets are partitioned into groups of
similar sets, each represented by the union of its members' tokens. A query's overlap with that
union is an upper bound on its overlap with any member, which allows pruning at two levels. First,
the matrix of the groups' probe tokens, a Spark table, gives each query's candidate groups
(``visits``). Second, each group is stored in blocks of bounded size, and a block is compared only
with the queries (``visitors``) that sufficiently overlap its full token union.

Connected components do not require the full edge list. Each query is first compared with only the
first block of its candidate groups, which connects most of even the largest near-duplicate cluster
in linear time. Only queries left outside a group's main component are compared with its other blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from martwright.functions.columns import alias_columns
from martwright.llm import components, tasks
from martwright.llm.arrays import RaggedArray
from martwright.llm.shingles import (
    PROBE_MATCHES,
    SimilarityConfig,
    profile_shingle_sets,
)
from martwright.llm.texts import document_key
from martwright.operators.ranking import top_k
from martwright.operators.skew import HotKeys, salted_join

# A set with more tokens than this occupies multiple slots in a block.
_TOKENS_PER_SLOT = 1_000

# Builds edges from a block's query IDs, member IDs and boolean similarity matrix.
_Linker = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def find_similar_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected ID).

    ASCII letters are lowercased. A text with too few words for a shingle uses its entire word
    sequence as one shingle. Shingles are compared by 64-bit fingerprint. ``block_size`` affects
    only the execution plan.

    Null or blank text has no shingles and matches nothing. Each row is a separate document, even if
    its ID is duplicated. ``component_id`` is null only if every ID in the component is null. Texts
    are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    leaders_df = _SimilarityIndex.build(docs, similarity, block_size).leaders()
    output_cols = alias_columns(
        n_shingles=col("size"), component_id=col("leader.doc_id")
    )
    return leaders_df.select("key.doc_id", *output_cols)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 256,
) -> DataFrame:
    """Keep the row with the smallest ID in each connected component, preserving all columns.

    Rows with the same ID and text are deduplicated to one row, even if the text is blank.
    """
    leaders_df = _SimilarityIndex.build(docs, similarity, block_size).leaders()
    tombstones_df = leaders_df.where(col("key") != col("leader")).select("key")
    keyed_df = docs.select(*alias_columns(key=document_key(), row=struct("*")))
    # A tombstone (null row) outranks its key's data rows, so one shuffle drops near and exact duplicates.
    combined_df = keyed_df.unionByName(tombstones_df, allowMissingColumns=True)
    is_data_row = col("row").isNotNull()
    return (
        top_k(combined_df, ["key"], [is_data_row], 1).where(is_data_row).select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 256,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and the mapping from documents to sets.

    The first DataFrame has ``set_id`` and a smaller ``other_set_id``. The second has ``doc_id`` and
    ``set_id`` for every document that may have a near or exact duplicate. The number of pairs is
    quadratic in cluster size, so prefer ``find_similar_components`` unless every pair is needed.
    """
    index = _SimilarityIndex.build(docs, similarity, block_size)
    edges_df = index.open(index.visits, _all_edges, first_block_only=False)
    return edges_df.toDF("set_id", "other_set_id"), index.members().select(
        "key.doc_id", "set_id"
    )


@dataclass(frozen=True)
class _SimilarityIndex:
    """Materialized index of row profiles, distinct sets, group blocks and each set's candidate groups."""

    similarity: SimilarityConfig
    block_size: int
    profiles: DataFrame
    sets: DataFrame
    visits: DataFrame
    hot_groups: HotKeys
    blocks: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, similarity: SimilarityConfig, block_size: int
    ) -> _SimilarityIndex:
        profiles_df = profile_shingle_sets(docs, similarity)
        distinct_df = (
            profiles_df.where(length("digest") > 0)
            .drop("key")
            .dropDuplicates(["digest"])
        )
        sets_df = tasks.store(
            distinct_df.withColumn("set_id", monotonically_increasing_id()), "sets"
        )
        candidates_df = tasks.store(
            _find_candidate_groups(sets_df, similarity), "visits"
        )
        hot_groups = HotKeys.of(candidates_df, ["group"])
        blocks_df = tasks.store(
            _assign_blocks(sets_df, sets_df, hot_groups, block_size), "blocks"
        )
        return cls(
            similarity,
            block_size,
            profiles_df,
            sets_df,
            candidates_df,
            hot_groups,
            blocks_df,
        )

    def open(
        self, candidates_df: DataFrame, linker: _Linker, first_block_only: bool
    ) -> DataFrame:
        """Compare block-sized query batches with their candidate groups' blocks and return edges."""
        queries_df = candidates_df.join(self.sets.select("set_id", "tokens"), "set_id")
        batches_df = _assign_blocks(
            queries_df, candidates_df, self.hot_groups, self.block_size
        ).select("group", *alias_columns(party=col("block"), visitors=col("sets")))
        blocks_df = self.blocks.where("block = 0") if first_block_only else self.blocks
        # Enumerate (batch, block) pairs before joining the large payloads, then spread them across tasks.
        batch_counts_df = _count_blocks_per_group(
            candidates_df, self.block_size
        ).withColumnRenamed("blocks", "parties")
        blocks_df = self._by_group(blocks_df, batch_counts_df, "block")
        blocks_df = blocks_df.withColumn("party", _explode_range("parties"))
        if first_block_only:
            batches_df = batches_df.withColumn("block", lit(0))
        else:
            with_counts_df = self._by_group(
                batches_df, _count_blocks_per_group(self.sets, self.block_size), "party"
            )
            batches_df = with_counts_df.withColumn("block", _explode_range("blocks"))
        block_pairs_df = batches_df.join(blocks_df, ["group", "block", "party"]).select(
            "visitors", "sets"
        )
        verify_fn = partial(
            _verify_candidates, similarity=self.similarity, linker=linker
        )
        return tasks.map_blocks(
            block_pairs_df, verify_fn, "node long, parent long", sized_by=None
        )

    def roots(self) -> DataFrame:
        """Map each connected set to its component's smallest set ID, in ``components.roots`` format."""
        roots_df = components.roots(
            self.open(self.visits, _spanning_edges, first_block_only=True)
        )
        if self.blocks.where("block > 0").isEmpty():
            return roots_df
        unresolved_df = tasks.store(self._stray_visits(roots_df), "visits")
        if unresolved_df.isEmpty():
            return roots_df
        extra_edges_df = self.open(
            unresolved_df, _spanning_edges, first_block_only=False
        )
        return components.roots(roots_df.union(extra_edges_df))

    def _stray_visits(self, roots_df: DataFrame) -> DataFrame:
        """Return the candidates in multi-block groups that could still merge two components.

        The first pass can miss an edge only if both endpoints are in multi-block groups. Unless they
        are already connected, one of them is outside the main component of its own group or of the
        other endpoint's group.
        """
        large_groups_df = (
            _count_blocks_per_group(self.sets, self.block_size)
            .where("blocks > 1")
            .select("group")
        )
        candidates_df = self._by_group(self.visits, large_groups_df, "set_id")
        with_roots_df = tasks.store(_with_roots(candidates_df, roots_df), "visits")
        root_counts_df = (
            with_roots_df.where("group = home").groupBy("group", "root").count()
        )
        main_roots_df = root_counts_df.groupBy("group").agg(
            F.max(struct("count", "root"))["root"].alias("main")
        )
        home_roots_df = main_roots_df.toDF("home", "home_main")
        joined_df = salted_join(
            self._by_group(with_roots_df, main_roots_df, "set_id"),
            home_roots_df,
            ["home"],
            spread_by=["set_id"],
            hot=self.hot_groups.renamed("home"),
        )
        return joined_df.where("root <> main OR root <> home_main").select(
            *self.visits.columns
        )

    def _by_group(
        self, df: DataFrame, lookup_df: DataFrame, salt_col: str
    ) -> DataFrame:
        return salted_join(
            df, lookup_df, ["group"], spread_by=[salt_col], hot=self.hot_groups
        )

    def members(self) -> DataFrame:
        """Return the ``key``, ``size`` and ``set_id`` of each row whose set is indexed."""
        indexed_df = self.profiles.where(length("digest") > 0).select(
            "key", "size", "digest"
        )
        set_ids_df = self.sets.select("digest", "set_id")
        return salted_join(indexed_df, set_ids_df, ["digest"], spread_by=["key"]).drop(
            "digest"
        )

    def leaders(self) -> DataFrame:
        """Return each row's ``key``, ``size`` and ``leader``, the key of its component's canonical row."""
        members_df = tasks.store(_with_roots(self.members(), self.roots()), "members")
        min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
        leaders_df = members_df.groupBy("root").agg(min_key.alias("leader"))
        with_leaders_df = salted_join(
            members_df, leaders_df, ["root"], spread_by=["key"]
        )
        singletons_df = self.profiles.where(length("digest") == 0).select(
            "key", "size", "key"
        )
        return with_leaders_df.select("key", "size", "leader").union(singletons_df)


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _with_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        roots_df.select(col("node").alias("set_id"), "parent"), "set_id", "left"
    )
    return joined_df.withColumn("root", coalesce("parent", "set_id")).drop("parent")


def _find_candidate_groups(
    sets_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each set with its own group (``home``) and each ``group`` sharing enough probe tokens."""
    token = explode("probe").alias("token")
    matrix_df = sets_df.select("group", token).distinct()
    queries_df = sets_df.select("set_id", "size", col("group").alias("home"), token)
    min_matches = least(
        ceil(col("size") * similarity.percent / 100), lit(PROBE_MATCHES)
    )
    cross_group_df = (
        salted_join(queries_df, matrix_df, ["token"], spread_by=["set_id"])
        .where("group <> home")
        .groupBy("set_id", "size", "home", "group")
        .count()
        .where(col("count") >= min_matches)
    )
    return cross_group_df.drop("count").union(
        sets_df.select("set_id", "size", "group", "group")
    )


def _count_blocks_per_group(df: DataFrame, block_size: int) -> DataFrame:
    num_slots = F.sum(ceil(col("size") / _TOKENS_PER_SLOT))
    return df.groupBy("group").agg(ceil(num_slots / block_size).alias("blocks"))


def _assign_blocks(
    sets_df: DataFrame, sizes_df: DataFrame, hot_groups: HotKeys, block_size: int
) -> DataFrame:
    """Hash-partition each group's sets into blocks. ``sizes_df`` has the same rows, without tokens."""
    block_counts_df = _count_blocks_per_group(sizes_df, block_size).where("blocks > 1")
    with_counts_df = salted_join(
        sets_df,
        block_counts_df,
        ["group"],
        "left",
        spread_by=["set_id"],
        hot=hot_groups,
    )
    block = pmod(xxhash64("set_id"), coalesce("blocks", lit(1))).alias("block")
    sets = collect_list(struct("set_id", "size", "tokens"))
    return with_counts_df.groupBy("group", block).agg(sets.alias("sets"))


@dataclass(frozen=True)
class _SetBatch:
    """An in-memory batch of sets: their IDs, full sizes and shared tokens."""

    ids: np.ndarray
    sizes: np.ndarray
    tokens: RaggedArray

    @classmethod
    def each_of(cls, set_lists: pa.ListArray) -> list[_SetBatch]:
        ids, sizes, tokens = set_lists.flatten().flatten()
        ids, sizes, tokens = (
            ids.to_numpy(),
            sizes.to_numpy(),
            RaggedArray.from_arrow(tokens, np.int64),
        )
        bounds = (set_lists.offsets.to_numpy() - set_lists.offsets[0].as_py()).tolist()
        return [
            cls(ids[rows], sizes[rows], tokens[rows])
            for rows in map(slice, bounds, bounds[1:])
        ]

    def bitmaps(self, vocabulary: np.ndarray) -> np.ndarray:
        """Encode each set as a bitmap over the sorted ``vocabulary``, packed into 64-bit words."""
        columns = np.searchsorted(vocabulary[:-1], self.tokens.values)
        in_vocabulary = vocabulary[columns] == self.tokens.values
        bits = np.zeros((len(self.ids), -(-len(vocabulary) // 64) * 64), bool)
        bits[self.tokens.rows[in_vocabulary], columns[in_vocabulary]] = True
        return np.packbits(bits, axis=1).view(np.uint64)


def _verify_candidates(
    meetings: pa.RecordBatch, similarity: SimilarityConfig, linker: _Linker
) -> tasks.Columns:
    edges = [np.empty((2, 0), np.int64)]
    for queries, members in zip(*map(_SetBatch.each_of, meetings.columns)):
        vocabulary = np.unique(members.tokens.values)
        query_bitmaps = queries.bitmaps(vocabulary)
        member_bitmaps = members.bitmaps(vocabulary)
        max_overlap = np.bitwise_count(query_bitmaps).sum(axis=1, dtype=np.int64)
        is_candidate = similarity.holds(
            max_overlap, queries.sizes, np.maximum(max_overlap, members.sizes.min())
        )
        is_similar = np.zeros((len(query_bitmaps), len(member_bitmaps)), bool)
        for i in np.flatnonzero(is_candidate):
            overlaps = np.bitwise_count(member_bitmaps & query_bitmaps[i]).sum(
                axis=1, dtype=np.int64
            )
            is_similar[i] = similarity.holds(overlaps, queries.sizes[i], members.sizes)
        edges.append(np.stack(linker(queries.ids, members.ids, is_similar)))
    node, parent = np.hstack(edges)
    return {"node": node[node > parent], "parent": parent[node > parent]}


def _all_edges(
    visitors: np.ndarray, members: np.ndarray, is_similar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = np.nonzero(is_similar)
    return visitors[rows], members[columns]


def _spanning_edges(
    visitors: np.ndarray, members: np.ndarray, is_similar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge per set, to the smallest set ID reachable within this (batch, block) pair."""
    sentinel = np.iinfo(np.int64).max
    query_labels, member_labels = visitors, members
    while True:
        query_labels = np.minimum(
            query_labels, np.where(is_similar, member_labels, sentinel).min(axis=1)
        )
        new_labels = np.minimum(
            member_labels,
            np.where(is_similar, query_labels[:, None], sentinel).min(axis=0),
        )
        if np.array_equal(new_labels, member_labels):
            return np.concatenate([visitors, members]), np.concatenate(
                [query_labels, member_labels]
            )
        member_labels = new_labels
