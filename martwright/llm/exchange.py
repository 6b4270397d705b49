"""Join every word, shingle or suffix of a corpus with its corpus-wide aggregates.

Exploding these keys into Spark rows would take many times the size of the corpus, and a hot key
would send all its rows to one task. Instead, documents are hash-partitioned into *shards* and keys
into *buckets*, with enough of both for each to fit in memory. The join takes three shuffles:

1. Each shard sends requests for its distinct keys, packed into one row per bucket.
2. Each bucket receives all requests for its keys and returns responses in request order.
3. Each shard receives its responses and recomputes its requests to match them up.

Key positions are never shuffled, and even the hottest key reaches its bucket only once per shard.
A shard's request order does not depend on its row order, so any task can be safely retried.
"""

from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from martwright.llm.arrays import RaggedArray, changes
from martwright.llm.tasks import Columns, Schema, map_cogroups, map_groups, store

PACKED_SCHEMA = "bucket long, records binary"
_MESSAGE_SCHEMA = f"shard long, {PACKED_SCHEMA}"

# Yields its requests and their buckets, receives the responses, then yields the result columns.
ShardCoroutine = Generator[tuple[np.ndarray, np.ndarray] | Columns, np.ndarray, None]


@dataclass(frozen=True)
class ShardExchange:
    """A request/response exchange between shards and buckets.

    ``answer`` receives all requests for a bucket and returns one response per request. If ``facts``,
    a DataFrame with a ``bucket`` column, is set, it also receives that bucket's rows from it.
    """

    ask: Callable[[pa.Table], ShardCoroutine]
    question_type: DTypeLike
    answer: Callable[..., np.ndarray]
    answer_type: DTypeLike
    facts: DataFrame | None = None


def assign_shards(
    df: DataFrame, num_shards: int, *key_cols: str, is_flooded: bool
) -> DataFrame:
    """Add a ``shard`` column. Duplicate texts have different ids, so they spread across shards.

    Heavily duplicated rows may share an id too, so with ``is_flooded`` rows are sharded by position.
    That assignment is materialized, because a retried task might read its rows in a different order.
    """
    row_hash = (
        xxhash64(monotonically_increasing_id()) if is_flooded else xxhash64(*key_cols)
    )
    sharded_df = df.withColumn("shard", pmod(row_hash, lit(num_shards)))
    return store(sharded_df, "shards") if is_flooded else sharded_df


def pack_records(records: np.ndarray, buckets: np.ndarray) -> Columns:
    """Pack records into one row per non-empty bucket, preserving their order within each."""
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(changes(buckets[order]))
    rows = RaggedArray(records.take(order), np.append(starts, len(order)))
    return {"bucket": buckets[order[starts]], "records": rows.to_arrow()}


def unpack_records(packed: pa.Table, dtype: DTypeLike) -> np.ndarray:
    """Flatten packed rows into a single array of records."""
    return RaggedArray.from_arrow(packed["records"], dtype).values


def run_exchanges(
    sharded_df: DataFrame, exchanges: Sequence[ShardExchange], schema: Schema
) -> DataFrame:
    """Run each exchange on every shard and combine their result columns."""
    response_dfs = [
        _compute_responses(sharded_df, exchange).withColumn("topic", lit(topic))
        for topic, exchange in enumerate(exchanges)
    ]
    handlers = [(exchange.ask, exchange.answer_type) for exchange in exchanges]

    def apply_responses(shard: pa.Table, received: pa.Table) -> Columns:
        columns = {}
        for topic, (request_fn, response_dtype) in enumerate(handlers):
            by_bucket = received.filter(pc.equal(received["topic"], topic)).sort_by(
                "bucket"
            )
            coroutine = request_fn(shard)
            _, buckets = next(coroutine)
            responses = np.empty(len(buckets), response_dtype)
            responses[np.argsort(buckets, kind="stable")] = unpack_records(
                by_bucket, response_dtype
            )
            columns |= coroutine.send(responses)
        return columns

    return map_cogroups(
        sharded_df,
        reduce(DataFrame.union, response_dfs),
        "shard",
        apply_responses,
        schema,
    )


def _compute_responses(sharded_df: DataFrame, exchange: ShardExchange) -> DataFrame:
    request_fn = exchange.ask
    request_dtype = exchange.question_type
    response_fn = exchange.answer
    response_dtype = exchange.answer_type

    def build_requests(shard: pa.Table) -> Columns:
        packed = pack_records(*next(request_fn(shard)))
        return {
            "shard": np.full(len(packed["bucket"]), shard["shard"][0].as_py()),
            **packed,
        }

    def build_responses(bucket: pa.Table, *facts: pa.Table) -> Columns:
        # Sort so that responses are deterministic across task retries.
        bucket = bucket.sort_by("shard")
        requests = RaggedArray.from_arrow(bucket["records"], request_dtype)
        responses = RaggedArray(
            np.asarray(response_fn(requests.values, *facts), response_dtype),
            requests.offsets,
        )
        return {
            "shard": bucket["shard"],
            "bucket": bucket["bucket"],
            "records": responses.to_arrow(),
        }

    requests_df = map_groups(sharded_df, "shard", build_requests, _MESSAGE_SCHEMA)
    if exchange.facts is None:
        return map_groups(requests_df, "bucket", build_responses, _MESSAGE_SCHEMA)
    return map_cogroups(
        requests_df, exchange.facts, "bucket", build_responses, _MESSAGE_SCHEMA
    )
