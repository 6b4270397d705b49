"""Streaming job that builds the wide feature mart from independent input streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, first, getbit, lit, when
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.features.marts import cast_report_date
from martwright.sources.layout import Field, Layout, infer_fields
from martwright.sources.schemas import PAIR_WEEK_KEY
from martwright.streaming.runner import StreamRun, cached, tagged_union
from martwright.streaming.sinks import LiveTable, build_pushdown_filter

_FEEDS_SEEN_MASK = Field(
    "feeds_seen", "int", "Bit n is set if feed n, the base being 0, had the key"
)


def start_wide_features(
    base: DataFrame,
    *groups: DataFrame,
    run: StreamRun,
    keys: Sequence[str] = PAIR_WEEK_KEY,
) -> StreamingQuery:
    """Maintain one wide row per key in ``base``, merging in each feature group as it arrives.

    A stream-stream outer join would require a watermark and drop late groups. Instead, partial
    rows are stored in the output table and hidden until their base row arrives. Each micro-batch
    looks up only its own report dates. The table is sorted by report date, so Parquet pages for
    other weeks are skipped.

    Each stream's attributes are packed into one struct, so absent streams take no space in a row.
    """
    keys, streams = list(keys), [cast_report_date(stream) for stream in (base, *groups)]
    attribute_dfs = [stream.drop(*keys) for stream in streams]
    fields = [
        field
        for df in (streams[0].select(keys), *attribute_dfs)
        for field in infer_fields(df)
    ]
    comment = "Weekly attributes of employee pairs, from all feeds"
    layout = Layout(comment, [*fields, _FEEDS_SEEN_MASK], sort_by=["report_dt"])
    sink = LiveTable(run.target, layout, keys)

    structs = {
        f"feed_{index}": F.struct(df.columns) for index, df in enumerate(attribute_dfs)
    }
    is_present = {
        name: getbit("feeds_seen", lit(bit)) == 1 for bit, name in enumerate(structs)
    }
    existing_structs = [
        when(is_present[name], struct).alias(name) for name, struct in structs.items()
    ]
    first_non_null_aggs = [
        first(name, ignorenulls=True).alias(name) for name in structs
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            existing_df = (
                sink.before(batch_df.sparkSession, batch_id)
                .where(
                    build_pushdown_filter(batch_df, "report_dt")
                    & build_pushdown_filter(batch_df, keys[0])
                )
                .join(batch_df.select(keys), keys, "left_semi")
                .select(*keys, *existing_structs, "feeds_seen")
            )
            merged_df = (
                batch_df.unionByName(existing_df)
                .groupBy(keys)
                .agg(*first_non_null_aggs, bit_or("feeds_seen").alias("feeds_seen"))
                .select(*keys, *(f"{name}.*" for name in structs), "feeds_seen")
            )
            sink.apply(
                merged_df.withColumn("is_withdrawn", ~is_present["feed_0"]), batch_id
            )

    union_df = tagged_union(
        [
            stream.select(*keys, structs[name].alias(name))
            for stream, name in zip(streams, structs)
        ]
    )
    with_bitmask_df = union_df.withColumn("feeds_seen", expr("shiftleft(1, feed)"))
    return run.start(with_bitmask_df.drop("feed"), process_batch)
