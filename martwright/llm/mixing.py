"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source enqueues its documents in random order, once per allowed epoch. A document's virtual
finish time is its queue's cumulative word count, including the document itself, divided by the
source's weight. The mix merges all queues by finish time and truncates at the budget. Every prefix
of the mix thus respects the weights, and an exhausted source's unused share goes to the others.

Only sizes are sorted, never texts. Cumulative sums run over equal-sized range partitions, so
neither a large source nor a large number of sources ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)

from martwright.functions.columns import alias_columns, sum_or_zero
from martwright.llm.texts import document_key, find_hot_ids, text_or_empty, split_words
from martwright.operators.ranking import with_row_number, with_group_sums
from martwright.operators.skew import HotKeys, salted_join
from martwright.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class MixPolicy:
    """Configuration for mixing sources.

    Sources are sorted by code point, nulls last, and assigned ``weights`` round-robin. The budget
    is ``budget_share`` times the word count of the corpus.
    """

    weights: Sequence[float] = (5, 2, 1)
    budget_share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.weights, default=0) <= 0
            or self.budget_share < 0
            or self.max_repeats < 1
        ):
            raise ValueError(
                "weights and repeats must be positive, and the budget not negative"
            )


@dataclass(frozen=True)
class CorpusMix:
    """A deterministic plan of how many times each document in a corpus is sampled.

    Null is treated as a regular source. A null or blank text has size 0 and is never sampled. Rows
    with the same id, source and text share a queue entry and are sampled equally often; ids may be
    null or duplicated. Finish-time ties are broken by hash. Documents are never truncated. Other
    columns are ignored or passed through, and empty input gives an empty mix.
    """

    docs: DataFrame
    entries: DataFrame

    @classmethod
    def plan(cls, docs_df: DataFrame, policy: MixPolicy = MixPolicy()) -> CorpusMix:
        """Plan the mix for documents with ``doc_id``, ``text`` and ``source`` columns."""
        sizes_df, metrics = materialize_with_metrics(
            docs_df.select(
                _queue_entry().alias("entry"),
                size(split_words(text_or_empty())).alias("size"),
            )
            .groupBy("entry", col("size").cast("long").alias("size"))
            .agg(count("*").alias("rows"))
            .withColumns(
                {"queue": col("entry.queue"), "words": col("size") * col("rows")}
            ),
            "sizes",
            words=sum_or_zero("words"),
        )
        budget = policy.budget_share * metrics["words"]
        sources_df = _compute_source_targets(sizes_df, policy, budget)
        hot_keys = HotKeys.of(sizes_df, ["queue"])
        weighted_df = materialize(
            salted_join(
                sizes_df, sources_df, ["queue"], spread_by=["entry"], hot=hot_keys
            ),
            "weighted",
        )
        copies_df = (
            _schedule_entries(weighted_df, policy, budget)
            .groupBy("entry")
            .agg(count("*").alias("copies"))
        )
        return cls(
            docs_df, weighted_df.join(copies_df, "entry", "left").fillna(0, ["copies"])
        )

    def report(self) -> DataFrame:
        """Return each input row's ``size`` in words, sampled ``copies`` and words ``taken``, along
        with its ``source`` and that source's ``source_size`` and ``target``."""
        exploded_df = self.entries.withColumn("row", explode(sequence(lit(1), "rows")))
        return exploded_df.select(
            "entry.document.doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * col("copies")).alias("taken"),
            "queue.source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all its columns, once per sampled copy."""
        sampled_df = self.entries.where("copies > 0").select("entry", "copies")
        keyed_df = self.docs.select(
            *alias_columns(entry=_queue_entry(), row=struct("*"))
        )
        hot_keys = find_hot_ids(self.docs).renamed("entry.document.doc_id")
        joined_df = salted_join(
            keyed_df, sampled_df, ["entry"], spread_by=["entry"], hot=hot_keys
        )
        return joined_df.select(inline(array_repeat("row", col("copies").cast("int"))))


def _queue_entry() -> Column:
    """Build a queue entry's join key. Structs make the join null-safe for ids and sources."""
    queue = struct(col("source").cast("string").alias("source"))
    return struct(*alias_columns(queue=queue, document=document_key()))


def _compute_source_targets(
    sizes_df: DataFrame, policy: MixPolicy, budget: float
) -> DataFrame:
    """Return each ``queue`` with its ``source_size``, ``weight`` and ``target``.

    The target is the queue's share of the budget in the fluid model, where documents are divisible.
    """
    source_sizes_df = sizes_df.groupBy("queue").agg(F.sum("words").alias("source_size"))
    ranked_df = with_row_number(
        source_sizes_df, [], [col("queue.source").asc_nulls_last()]
    )
    weights = lit([float(weight) for weight in policy.weights])
    weight = weights[((col("rank") - 1) % len(policy.weights)).cast("int")]
    sources_df = materialize(
        ranked_df.select("queue", "source_size", weight.alias("weight")), "sources"
    )

    # Assuming that only the preceding queues are exhausted gives a lower bound on the end time,
    # which is exact where the assumption holds. The maximum bound is therefore the true end time.
    weight, supply = col("weight"), policy.max_repeats * col("source_size")
    running_sums = {"supplied": supply, "weighed": weight}
    cumulative_df = with_group_sums(
        sources_df, [], [supply / weight, "queue"], running_sums, {"all_weight": weight}
    )
    remaining_budget = budget - (col("supplied") - supply)
    end_time_bound = remaining_budget / (col("all_weight") - col("weighed") + weight)
    end_time = cumulative_df.agg(F.max(end_time_bound)).first()[0] or 0.0
    return sources_df.withColumn(
        "target", least(supply.cast("double"), weight * end_time)
    )


def _schedule_entries(
    weighted_df: DataFrame, policy: MixPolicy, budget: float
) -> DataFrame:
    """Return one row per sampled copy. The last is included if at least half fits the budget."""
    words = col("words")
    epoch = explode(sequence(lit(1), lit(policy.max_repeats))).alias("epoch")
    epochs_df = weighted_df.where(words > 0).select(
        "entry", "queue", "weight", words, epoch
    )
    shuffled_df = epochs_df.withColumn(
        "lot", xxhash64(lit(policy.seed), "epoch", "entry")
    )
    queued_df = with_group_sums(
        shuffled_df, ["queue"], ["epoch", "lot", "entry"], {"queued": words}
    )
    finish_time = col("queued") / col("weight")
    finish_times_df = materialize(
        queued_df.select("entry", "lot", words, finish_time.alias("finish")), "finishes"
    )
    merged_df = with_group_sums(
        finish_times_df, [], ["finish", "lot", "entry"], {"spent": words}
    )
    return merged_df.where(col("spent") - words / 2 <= budget)
