"""Utilities for configuring and starting streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from martwright.session import (
    get_fixed_partition_count,
    scoped_defaults,
    scoped_settings,
)

# Late rows must never be dropped, so state is never evicted and has to be stored off-heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """The target table, checkpoint location and trigger interval of a streaming job.

    A job restarted with the same ``checkpoint``, a shared directory, resumes where it left off.
    With an ``interval`` such as ``"5 minutes"``, it runs until stopped. Without one, it terminates
    after processing all available input.
    """

    target: str
    checkpoint: str
    interval: str | None = None

    def start(
        self, rows: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start an update-mode query that passes each micro-batch and its ID to ``process_batch``.

        Spark replays the last batch after a failure, so ``process_batch`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        spark = rows.sparkSession
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_fixed_partition_count(spark))
        }
        with scoped_settings(spark, shuffle_conf), scoped_defaults(
            spark, _ROCKSDB_STATE_CONF
        ):
            return (
                rows.writeStream.outputMode("update")
                .foreachBatch(process_batch)
                .trigger(**trigger)
                .start(checkpointLocation=self.checkpoint)
            )


def deduplicate_within_arrow_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows by ``key`` within each Arrow batch, without a shuffle.

    Unlike its batch counterpart, streaming ``dropDuplicates`` shuffles every duplicate to the task
    that holds the key's state. Running this first reduces skew from heavily duplicated keys.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return df.mapInArrow(keep_first_per_key, df.schema)


def tagged_union(streams: Sequence[DataFrame]) -> DataFrame:
    """Union streams by name, keeping all columns and adding a zero-based source index, ``feed``."""
    tagged_dfs = [
        stream.withColumn("feed", lit(index)) for index, stream in enumerate(streams)
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch while it is written to multiple tables, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
