"""Score texts with language models trained on the corpus itself."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from martwright.functions.columns import is_true, alias_columns, sum_or_zero
from martwright.llm import arrays, context_tree, tasks
from martwright.llm.arrays import SortedGroups, RaggedArray
from martwright.llm.exchange import (
    ShardCoroutine,
    ShardExchange,
    assign_shards,
    run_exchanges,
)
from martwright.llm.texts import WordSpans, select_text_bytes, lower_ascii

_WORD_COUNT_DTYPE = np.dtype([("word", "u8"), ("count", "u4")])
_WORD_TOTAL_DTYPE = np.dtype([("count", "i8"), ("is_first", "?")])
_DOC_STATS_SCHEMA = """doc_id long, held_out boolean, n_bytes long, bits double,
    words long, known_words long, new_words long, log_counts double"""


def score_texts(docs_df: DataFrame, held_out: Column, depth: int = 4) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score every row, after ASCII lower-casing.

    ``score`` is the log10 probability of the text plus an end-of-text (EOS) token under a context
    tree of ``depth`` bytes, and ``bits_per_byte`` is the mean code length, counting EOS.
    ``base_score`` is a baseline: the log10 probability of the words plus EOS under a unigram model
    with add-one smoothing. The output also has the text's ``n_tokens``, how many of those are in
    the vocabulary (``n_known``), and the corpus's ``train_tokens``. Neither model is pruned or
    broadcast; both stay partitioned into buckets that the shards query.

    A null text is treated as empty and scored as EOS only. A null ``held_out`` is treated as false.
    Every row is counted and returned, even with a null or duplicate id. Texts are never truncated,
    other columns are ignored, and empty input gives an empty result. With no training data, every
    byte costs eight bits.
    """
    spark = docs_df.sparkSession
    texts_df = select_text_bytes(docs_df, held_out=is_true(held_out))
    size, is_flooded = tasks.measure(texts_df, "doc_id")
    num_shards = tasks.estimate_num_partitions(spark, 4 * size)
    is_train = ~col("held_out")
    request_fn = partial(
        _request_word_counts, buckets=tasks.estimate_num_partitions(spark, size)
    )
    exchanges = [
        context_tree.fit(texts_df, depth, size),
        ShardExchange(
            request_fn, _WORD_COUNT_DTYPE, _aggregate_word_counts, _WORD_TOTAL_DTYPE
        ),
    ]
    sharded_df = assign_shards(
        texts_df, num_shards, "doc_id", "text", is_flooded=is_flooded
    )
    doc_stats_df, metrics = tasks.store_with_metrics(
        run_exchanges(sharded_df, exchanges, _DOC_STATS_SCHEMA),
        "scores",
        ends=count_if(is_train),
        words=sum_or_zero("words", where=is_train),
        vocabulary=sum_or_zero("new_words"),
    )
    eos_in_vocab = int(metrics["ends"] > 0)
    train_tokens = metrics["words"] + metrics["ends"]
    vocab_size = metrics["vocabulary"] + eos_in_vocab
    n_tokens = col("words") + 1
    log_counts = col("log_counts") + math.log10(metrics["ends"] + 1)
    return doc_stats_df.select(
        "doc_id",
        "held_out",
        *alias_columns(
            n_tokens=n_tokens,
            n_known=col("known_words") + eos_in_vocab,
            train_tokens=lit(train_tokens).cast("long"),
            base_score=log_counts
            - n_tokens * math.log10(train_tokens + vocab_size + 1),
            score=-col("bits") * math.log10(2),
            bits_per_byte=col("bits") / (col("n_bytes") + 1),
        ),
    )


def _request_word_counts(shard: pa.Table, buckets: int) -> ShardCoroutine:
    words = WordSpans.of(lower_ascii(RaggedArray.from_arrow(shard["text"]))).hashes()
    is_train = np.repeat(~np.asarray(shard["held_out"]), words.lengths)
    groups = SortedGroups(words.values)
    distinct_words = words.values[groups.first]
    counts = groups.reduce(np.add, is_train.astype(np.int64))
    totals = yield arrays.records(
        _WORD_COUNT_DTYPE, distinct_words, counts
    ), arrays.hash_to_bucket(distinct_words, buckets)

    is_new = np.zeros(len(words.values), bool)
    is_new[groups.first] = totals["is_first"]
    yield {
        "doc_id": shard["doc_id"],
        "held_out": shard["held_out"],
        "words": words.lengths,
        "known_words": words.sums(groups.spread(totals["count"] > 0)),
        "new_words": words.sums(is_new),
        "log_counts": words.sums(groups.spread(np.log10(totals["count"] + 1))),
    }


def _aggregate_word_counts(uses: np.ndarray) -> np.ndarray:
    """Sum counts by word, flagging one request per vocabulary word so that it is counted once."""
    groups = SortedGroups(uses["word"])
    totals = groups.reduce(np.add, uses["count"].astype(np.int64))
    is_first = np.zeros(len(uses), bool)
    is_first[groups.first] = totals > 0
    return arrays.records(_WORD_TOTAL_DTYPE, groups.spread(totals), is_first)
