"""As-of (point-in-time) joins between events and snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    get,
    sequence,
    sort_array,
    struct,
    unix_date,
)

from martwright.operators.skew import HotKeys, salted_join


def as_of_join(
    events: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    *,
    event_time: str,
    snapshot_date: str,
    max_age_days: int,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each event to the latest snapshot for its key that is 1 to ``max_age_days`` days old.

    Snapshot columns are null if there is no match. ``snapshots`` must be unique by key and date.

    Dates are grouped into buckets of ``max_age_days``. A snapshot applies to at most two buckets,
    and a bucket has fewer than ``2 * max_age_days`` snapshots per key. This allows an equi-join on
    key and bucket against a small array of candidates, without sorting each key's events by time.
    """
    if max_age_days < 1:
        raise ValueError(
            f"snapshots must be allowed to be a day old, not {max_age_days}"
        )
    value_cols = [
        name for name in snapshots.columns if name not in (*keys, snapshot_date)
    ]

    def to_bucket(day: Column) -> Column:
        return floor(unix_date(day) / max_age_days)

    covered_buckets = sequence(
        to_bucket(date_add(snapshot_date, 1)),
        to_bucket(date_add(snapshot_date, max_age_days)),
    )
    newest_first = sort_array(
        collect_list(struct(snapshot_date, *value_cols)), asc=False
    )
    candidates = (
        snapshots.withColumn("_block", explode(covered_buckets))
        .groupBy(*keys, "_block")
        .agg(newest_first.alias("_candidates"))
    )

    event_date = col(event_time).cast("date")
    valid_snapshots = F.filter(
        "_candidates",
        lambda snapshot: datediff(event_date, snapshot[snapshot_date]).between(
            1, max_age_days
        ),
    )
    joined = salted_join(
        events.withColumn("_block", to_bucket(event_date)),
        candidates,
        [*keys, "_block"],
        "left",
        spread_by=spread_by,
        hot=hot,
    )
    return joined.withColumn("_match", get(valid_snapshots, 0)).select(
        *events.columns, "_match.*"
    )
