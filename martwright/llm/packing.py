"""Pack document pieces into as few fixed-length training sequences as possible.

Spark randomly partitions the pieces into pools of bounded size, and each pool is packed by linear
grouping. Every pool has the corpus's length distribution, so packing pools independently adds less
than one extra sequence in thousands, and no source or length can skew a task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from martwright.functions.columns import alias_columns
from martwright.llm import arrays, linear_grouping, tasks


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 2048, pool_size: int = 20_000
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and a contiguous, zero-based ``offset``.

    Existing columns with either name are replaced, and all others are passed through. Duplicate
    rows are packed separately, and rows of equal length are interchangeable. Empty input gives an
    empty result. Raises ``ValueError`` if a length is null, negative or greater than ``capacity``.
    """
    length = col("length").cast("long")
    keyed_df = pieces_df.drop("sequence_id", "offset").select(
        *alias_columns(
            row=struct("*"), length=length, lot=xxhash64(monotonically_increasing_id())
        )
    )
    stored_df, metrics = tasks.store_with_metrics(
        keyed_df,
        "pieces",
        rows=count("*"),
        fitting=count_if(length.between(0, capacity)),
    )
    if num_invalid := metrics["rows"] - metrics["fitting"]:
        raise ValueError(f"{num_invalid} pieces have no length from 0 to {capacity}")
    num_pools = metrics["rows"] // pool_size + 1
    pooled_df = stored_df.withColumn("pool", pmod("lot", lit(num_pools)))
    schema = stored_df.select(
        "row", *alias_columns(sequence_id=length, offset=length)
    ).schema
    pack_fn = partial(_pack_pool, capacity=capacity, pools=num_pools)
    return tasks.map_groups(pooled_df, "pool", pack_fn, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        *alias_columns(
            ids=aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)),
            doc_ids=pieces["doc_id"],
            offsets=pieces["offset"],
        )
    )


def _pack_pool(pool: pa.Table, capacity: int, pools: int) -> tasks.Columns:
    # Sort so that sequences are deterministic across task retries.
    hash_order = np.argsort(pool["lot"].to_numpy())
    lengths = pool["length"].to_numpy()[hash_order]
    bins = linear_grouping.assign_bins(lengths, capacity)
    bin_order = np.argsort(bins, kind="stable")
    bins = bins[bin_order]
    pool_offsets = arrays.lengths_to_offsets(lengths[bin_order])[:-1]
    return {
        "row": pool["row"].take(hash_order[bin_order]),
        "sequence_id": bins * pools + pool["pool"][0].as_py(),
        "offset": pool_offsets - pool_offsets[np.searchsorted(bins, bins)],
    }
