"""Select the suffixes to index for repeat detection, and remove the repeated spans found.

A *window* is the first ``width`` symbols of a suffix. Its *seed* is its minimizer (Roberts et al.,
2004): the substring of three fifths of that length with the smallest hash. Equal windows have equal
seeds. Consecutive windows that share the same seed occurrence form a *run*. Comparing each seed's
runs across the corpus keeps the index sparse without missing any repeats:

- If the seed occurs nowhere else, the run's windows are unique and are not indexed.
- If all of the seed's runs have identical content, their windows repeat together (``in_step``), so
  only the run's first suffix is indexed. The same applies if any run in a much earlier document has
  identical content.
- Otherwise, every suffix in the run is indexed.

The index always decides which occurrence comes first, and therefore what is removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, length

from martwright.functions.columns import sum_or_zero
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
    find_hot_ids,
    read_uint64_windows,
    mask_low_bytes,
    rolling_hashes,
)
from martwright.operators.skew import salted_join

KEY_SCHEMA = "key struct<doc_id: long, hash: long>"
SPANS_SCHEMA = f"{KEY_SCHEMA}, spans binary"
SPAN_LIST_SCHEMA = "spans array<struct<start: long, end: long>>"

# An era is one of 256 equal-width doc ID ranges. It fits in one byte and orders most document pairs.
_SEED_DTYPE = np.dtype([("seed", "u4"), ("reading", "u8"), ("era", "u1")])
_RUN_MATCH_DTYPE = np.dtype([("kind", "u1"), ("first_era", "u1")])
_RUN_DTYPE = np.dtype(
    [("start", "i4"), ("windows", "u2"), ("in_step", "?"), ("lot", "u1")]
)
_SPAN_DTYPE = np.dtype([("start", "i4"), ("end", "i4")])
_UNIQUE, _IN_STEP, _MIXED = range(3)

_LOTS = _ERAS = 256
_MAX_WIDTH = 65_535
_CACHED_SYMBOLS = 1 << 16


@dataclass(frozen=True)
class WindowConfig:
    """Repeat criteria: ``width`` words or bytes, matched in any document or only in other ones."""

    width: int
    of_words: bool
    within_documents: bool

    def __post_init__(self) -> None:
        if not 1 <= self.width <= _MAX_WIDTH:
            raise ValueError(
                f"a repeat must be 1 to {_MAX_WIDTH} symbols long, not {self.width}"
            )

    @property
    def seed_width(self) -> int:
        """Seed length: long enough to rarely match by chance, short enough for windows to share."""
        return max(3 * self.width // 5, 1)

    def symbols(self, texts: RaggedArray) -> RaggedArray:
        """Return the texts as word fingerprints if ``of_words`` is set, otherwise as bytes."""
        return WordSpans.of(texts).hashes() if self.of_words else texts

    def seeds(self, symbols: np.ndarray) -> np.ndarray:
        """Return the fingerprint of the candidate seed at each position."""
        if self.of_words:
            return rolling_hashes(symbols, self.seed_width)
        limb_width = min(self.seed_width, 8)
        limbs = arrays.mix_hash64(
            mask_low_bytes(read_uint64_windows(symbols), limb_width)
        )
        return rolling_hashes(limbs, self.seed_width, limb_width)


@dataclass(frozen=True)
class IndexedSuffixes:
    """The indexed suffixes of a batch of documents, ordered by document and offset."""

    keys: pa.StructArray
    row: np.ndarray
    start: np.ndarray
    # Offset of the suffix in the stored symbols, which omit text not covered by any run.
    at: np.ndarray
    # Number of symbols to remove if the suffix's window is a repeat.
    reach: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The document ID of each suffix."""
        return _get_owner_ids(self.keys)[self.row]

    def spans(self, is_repeat: np.ndarray) -> tasks.Columns:
        """Return the merged spans covered by the repeated suffixes, per document."""
        row_idx = self.row[is_repeat]
        starts = self.start[is_repeat]
        spans = _merge_spans(
            row_idx, starts, starts + self.reach[is_repeat], len(self.keys)
        )
        return {"key": self.keys, "spans": spans.to_arrow()}


@dataclass(frozen=True)
class Part:
    """A hash partition of the seeds. Equal windows share a part, so parts are indexed sequentially."""

    windows: WindowConfig
    number: int = 0
    count: int = 1

    def symbols(self, table: pa.Table) -> np.ndarray:
        """Return the stored symbols for a batch of selected documents."""
        dtype = np.uint64 if self.windows.of_words else np.uint8
        return RaggedArray.from_arrow(table["symbols"], dtype).values

    def suffixes(self, table: pa.Table) -> IndexedSuffixes:
        """Return this partition's suffixes for a batch of selected documents."""
        stored_runs = RaggedArray.from_arrow(table["runs"], _RUN_DTYPE)
        run_offsets = arrays.lengths_to_offsets(
            _stored_lengths(stored_runs, self.windows.width)
        )
        run_idx = np.flatnonzero(
            stored_runs.values["lot"].astype(int) % self.count == self.number
        )
        runs = stored_runs.values.take(run_idx)
        window_counts = runs["windows"].astype(np.int64)
        suffix_counts = np.where(runs["in_step"], 1, window_counts)
        return IndexedSuffixes(
            keys=pa.table(table)["key"].combine_chunks(),
            row=np.repeat(stored_runs.rows[run_idx], suffix_counts),
            start=arrays.concat_ranges(runs["start"], suffix_counts),
            at=arrays.concat_ranges(run_offsets[run_idx], suffix_counts),
            reach=np.repeat(
                self.windows.width + window_counts - suffix_counts, suffix_counts
            ),
        )


@dataclass(frozen=True)
class SuffixSelection:
    """Materialized ``key``, ``runs`` and ``symbols`` of the documents with suffixes to index."""

    windows: WindowConfig
    rows: DataFrame
    suffixes: int
    stored_bytes: int
    corpus_bytes: int
    is_flooded: bool

    def shards(self, working_bytes: float) -> DataFrame:
        """Assign the rows to enough shards to hold the stored data plus ``working_bytes``."""
        num_shards = tasks.estimate_num_partitions(
            self.rows.sparkSession, working_bytes + self.stored_bytes
        )
        return assign_shards(self.rows, num_shards, "key", is_flooded=self.is_flooded)

    def parts(self, bytes_per_suffix: int) -> list[Part]:
        """Return enough partitions to keep each one's shuffle files within the corpus size."""
        max_shuffle_bytes = max(
            self.corpus_bytes, tasks.max_task_bytes(self.rows.sparkSession) * 8
        )
        num_parts = min(
            self.suffixes * bytes_per_suffix // max_shuffle_bytes + 1, _LOTS
        )
        return [Part(self.windows, part_id, num_parts) for part_id in range(num_parts)]


def select_suffixes(docs: DataFrame, windows: WindowConfig) -> SuffixSelection:
    """Select the suffixes whose windows may repeat. See the module docstring for the algorithm."""
    spark = docs.sparkSession
    texts_df = select_text_bytes(docs, key=document_key()).drop("doc_id")
    corpus_bytes, is_skewed = tasks.measure(texts_df, "key.doc_id")
    min_id, max_id = texts_df.agg(F.min("key.doc_id"), F.max("key.doc_id")).first()
    era_bounds = np.linspace(min_id or 0, max_id or 0, _ERAS - 1)
    num_buckets = tasks.estimate_num_partitions(spark, 2 * corpus_bytes)
    shard_fn = partial(
        _select_runs, windows=windows, era_bounds=era_bounds, buckets=num_buckets
    )
    selected_df = run_exchanges(
        assign_shards(
            texts_df,
            tasks.estimate_num_partitions(spark, 4 * corpus_bytes),
            "key",
            is_flooded=is_skewed,
        ),
        [ShardExchange(shard_fn, _SEED_DTYPE, _compare_runs, _RUN_MATCH_DTYPE)],
        f"{KEY_SCHEMA}, runs binary, symbols binary, suffixes long",
    )
    stored_df, metrics = tasks.store_with_metrics(
        selected_df.where("suffixes > 0"),
        "suffixes",
        suffixes=sum_or_zero("suffixes"),
        stored_bytes=sum_or_zero(length("runs") + length("symbols")),
    )
    stored_df = stored_df.drop("suffixes")
    return SuffixSelection(
        windows, stored_df, corpus_bytes=corpus_bytes, is_flooded=is_skewed, **metrics
    )


def _get_owner_ids(keys: pa.StructArray) -> np.ndarray:
    """Return the document IDs, replacing nulls with the maximum int64 so that they sort last."""
    return keys.field("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()


def _find_runs(symbols: RaggedArray, windows: WindowConfig) -> tuple[np.ndarray, ...]:
    """Return per-document run counts and each run's start, window count, seed and content hashes."""
    seeds = windows.seeds(symbols.values)
    seeds_per_window = windows.width - windows.seed_width + 1
    # Pack the position into the low 32 bits so the min also gives the argmin; leftmost wins ties.
    minimizers = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
    num_compared = 1
    while num_compared < seeds_per_window:
        step = min(num_compared, seeds_per_window - num_compared)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_compared = num_compared + step

    is_run_start = arrays.changes(minimizers)
    is_run_start[symbols.offsets[symbols.offsets < len(minimizers)]] = True
    starts = np.flatnonzero(is_run_start[: len(symbols.values)])
    starts_by_doc = RaggedArray(starts, np.searchsorted(starts, symbols.offsets))
    row_idx = starts_by_doc.rows
    ends = np.minimum(
        np.append(starts[1:], len(minimizers)),
        symbols.offsets[row_idx + 1] - windows.width + 1,
    )
    is_nonempty = ends > starts
    starts, row_idx, window_counts = (
        starts[is_nonempty],
        row_idx[is_nonempty],
        (ends - starts)[is_nonempty],
    )

    # Hash a run's content by tiling it with candidate seeds; the last tile overlaps the previous one.
    last_offsets = window_counts + seeds_per_window - 2
    tile_counts = -(-last_offsets // windows.seed_width) + 1
    tile_offsets = np.minimum(
        arrays.concat_ranges(0, tile_counts) * windows.seed_width,
        np.repeat(last_offsets, tile_counts),
    )
    tile_hashes = arrays.mix_hash64(
        seeds[np.repeat(starts, tile_counts) + tile_offsets]
        + tile_offsets.view(np.uint64) * arrays.GOLDEN
    )
    run_hashes = RaggedArray.of_lengths(tile_hashes, tile_counts).sums(tile_hashes)
    run_seeds = seeds[(minimizers[starts] & np.uint64(0xFFFFFFFF)).view(np.int64)]
    return (
        starts_by_doc.sums(is_nonempty),
        starts - symbols.offsets[row_idx],
        window_counts,
        arrays.mix_hash64(run_seeds),
        run_hashes,
    )


def _select_runs(
    shard: pa.Table, windows: WindowConfig, era_bounds: np.ndarray, buckets: int
) -> ShardCoroutine:
    symbols = windows.symbols(RaggedArray.from_arrow(shard["text"]))
    blocks = arrays.slices(symbols.lengths, _CACHED_SYMBOLS)
    block_results = zip(*(_find_runs(symbols[block], windows) for block in blocks))
    runs_per_doc, starts, window_counts, seeds, run_hashes = map(
        np.concatenate, block_results
    )
    row_idx = np.repeat(np.arange(len(symbols)), runs_per_doc)
    eras = np.searchsorted(
        era_bounds, _get_owner_ids(shard["key"].combine_chunks())
    ).astype(np.uint8)[row_idx]

    # Send one request per seed, or two if the seed repeats within this shard. If its runs already
    # differ locally, send a content hash that matches no run.
    by_seed = SortedGroups(seeds)
    differs_locally = by_seed.varies(run_hashes)
    repeats_locally = (
        by_seed.sizes > 1 if windows.within_documents else by_seed.varies(row_idx)
    )
    distinct_seeds = seeds[by_seed.first]
    seed_records = arrays.records(
        _SEED_DTYPE,
        distinct_seeds,
        run_hashes[by_seed.first] + differs_locally,
        eras[by_seed.first],
    )
    request_idx = np.concatenate(
        [np.arange(len(by_seed)), np.flatnonzero(repeats_locally)]
    )
    responses = yield seed_records.take(request_idx), arrays.hash_to_bucket(
        distinct_seeds[request_idx], buckets
    )

    seed_kinds, seed_first_eras = (
        responses[name][: len(by_seed)] for name in _RUN_MATCH_DTYPE.names
    )
    run_kinds = by_seed.spread(
        np.where(differs_locally & (seed_kinds != _UNIQUE), _MIXED, seed_kinds)
    )
    mixed_idx = np.flatnonzero(run_kinds == _MIXED)
    global_first_eras = by_seed.spread(
        np.where(differs_locally, _ERAS - 1, seed_first_eras)
    )[mixed_idx]
    first_eras = np.minimum(
        global_first_eras,
        _min_era_per_fingerprint(run_hashes[mixed_idx], eras[mixed_idx]),
    )
    run_kinds[mixed_idx[first_eras < eras[mixed_idx]]] = _IN_STEP

    selected_idx = np.flatnonzero(run_kinds != _UNIQUE)
    is_in_step = run_kinds[selected_idx] == _IN_STEP
    run_records = arrays.records(
        _RUN_DTYPE,
        starts[selected_idx],
        window_counts[selected_idx],
        is_in_step,
        seeds[selected_idx] % _LOTS,
    )
    runs = RaggedArray.of_rows(run_records, row_idx[selected_idx], len(symbols))
    lengths = _stored_lengths(runs, windows.width)
    run_symbols = symbols.values[
        arrays.concat_ranges(
            symbols.offsets[row_idx[selected_idx]] + starts[selected_idx], lengths
        )
    ]
    yield {
        "key": shard["key"],
        "runs": runs.to_arrow(),
        "symbols": RaggedArray.of_lengths(run_symbols, runs.sums(lengths)).to_arrow(),
        "suffixes": runs.sums(np.where(is_in_step, 1, window_counts[selected_idx])),
    }


def _compare_runs(asked: np.ndarray) -> np.ndarray:
    by_seed = SortedGroups(asked["seed"])
    kinds = np.select(
        [by_seed.sizes == 1, by_seed.varies(asked["reading"])],
        [_UNIQUE, _MIXED],
        _IN_STEP,
    )
    responses = arrays.records(
        _RUN_MATCH_DTYPE, by_seed.spread(kinds.astype(np.uint8)), _ERAS - 1
    )
    mixed_idx = np.flatnonzero(responses["kind"] == _MIXED)
    responses["first_era"][mixed_idx] = _min_era_per_fingerprint(
        asked["reading"][mixed_idx], asked["era"][mixed_idx]
    )
    return responses


def _min_era_per_fingerprint(run_hashes: np.ndarray, eras: np.ndarray) -> np.ndarray:
    """For each run, return the earliest era among the runs with the same content hash."""
    by_hash = SortedGroups(run_hashes)
    return by_hash.spread(by_hash.reduce(np.minimum, eras))


def _stored_lengths(runs: RaggedArray, width: int) -> np.ndarray:
    """Return each run's length in symbols, truncated at the next run in the same document."""
    packed_starts = (runs.rows << 32) + runs.values["start"]
    lengths = runs.values["windows"].astype(np.int64) + width - 1
    lengths[:-1] = np.minimum(lengths[:-1], np.diff(packed_starts))
    return lengths


def _merge_spans(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> RaggedArray:
    """Merge overlapping or adjacent spans. The input must be sorted by row and start."""
    row_base = row_idx << 32
    running_max_end = np.maximum.accumulate(row_base + ends)
    first_idx = np.flatnonzero(row_base + starts > np.append(-1, running_max_end[:-1]))
    spans = arrays.records(
        _SPAN_DTYPE, starts[first_idx], np.maximum.reduceat(ends, first_idx)
    )
    return RaggedArray.of_rows(spans, row_idx[first_idx], num_rows)


def remove_spans(
    docs: DataFrame,
    span_dfs: Iterable[DataFrame],
    remove_fn: Callable[[RaggedArray, RaggedArray], tasks.Columns],
    schema: str,
) -> DataFrame:
    """Materialize each partition's spans sequentially, then remove them all with ``remove_fn``.

    Returns ``doc_id``, the merged ``spans``, their total length ``n_removed``, and the columns in
    ``schema``.
    """
    stored_dfs = [
        tasks.store(df.where(length("spans") > 0), "spans") for df in span_dfs
    ]
    doc_spans_df = (
        reduce(DataFrame.union, stored_dfs)
        .groupBy("key")
        .agg(collect_set("spans").alias("sets"))
    )

    def process_block(block: pa.RecordBatch) -> tasks.Columns:
        partial_spans = RaggedArray.from_arrow(block["sets"].flatten(), _SPAN_DTYPE)
        sets_per_doc = block["sets"].value_lengths().fill_null(0).to_numpy()
        row_idx = np.repeat(np.arange(len(block)), sets_per_doc)[partial_spans.rows]
        sorted_spans = partial_spans.values.take(
            np.lexsort([partial_spans.values["start"], row_idx])
        )
        spans = _merge_spans(
            row_idx, sorted_spans["start"], sorted_spans["end"], len(block)
        )
        starts, ends = (
            spans.values[name].astype(np.int64) for name in _SPAN_DTYPE.names
        )
        structs = pa.StructArray.from_arrays([starts, ends], _SPAN_DTYPE.names)
        return {
            "doc_id": block["doc_id"],
            "spans": pa.ListArray.from_arrays(spans.offsets, structs),
            "n_removed": spans.sums(ends - starts),
            **remove_fn(RaggedArray.from_arrow(block["text"]), spans),
        }

    keyed_df = select_text_bytes(docs, key=document_key())
    hot_keys = find_hot_ids(docs).renamed("key.doc_id")
    joined_df = salted_join(
        keyed_df, doc_spans_df, ["key"], "left", spread_by=["key"], hot=hot_keys
    ).drop("key")
    return tasks.map_blocks(
        joined_df,
        process_block,
        f"doc_id long, {SPAN_LIST_SCHEMA}, n_removed long, {schema}",
    )


def outside_spans_mask(symbols: RaggedArray, spans: RaggedArray) -> np.ndarray:
    """Return a mask that is True for each symbol outside all of its document's spans."""
    starts = spans.values["start"]
    ends = spans.values["end"]
    keep_mask = np.ones(len(symbols.values), bool)
    keep_mask[
        arrays.concat_ranges(symbols.offsets[spans.rows] + starts, ends - starts)
    ] = False
    return keep_mask
