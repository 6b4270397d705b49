"""Clean the interaction log and aggregate it by pair and week."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from martwright.functions.columns import is_true, sum_or_zero
from martwright.operators.series import aggregate_weekly
from martwright.sources.schemas import PAIR_KEY

# Interaction types that are counted separately, mapped to the label used in their column names.
COUNTED_TYPES = {
    "meeting": "meetings",
    "call": "calls",
    "like": "likes",
    "department": "department",
}

_REQUIRED_COLUMNS = [*PAIR_KEY, "interaction_dttm"]


def is_call() -> Column:
    """Return whether the interaction type is exactly ``call``."""
    return col("interaction_type") == "call"


def is_not_self_interaction() -> Column:
    """Return whether the interaction is between two different employees."""
    return col("user_id") != col("object_id")


def drop_incomplete_rows(interactions: DataFrame) -> DataFrame:
    """Drop rows with a null employee ID or interaction timestamp. Duplicates are not removed."""
    return interactions.dropna(subset=_REQUIRED_COLUMNS)


def deduplicate_interactions(interactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate complete interactions, keeping the ID, pair key, timestamp and ``extra_columns``.

    Rows with the same ID are exact duplicates, so deduplicating on all columns is equivalent to
    deduplicating on the ID. It lets Spark use a hash aggregate, whereas picking one row per ID
    would require a sort. Streams keep the deduplication key in state, so they use only the ID.
    """
    df = drop_incomplete_rows(interactions).select(
        "interaction_id", *_REQUIRED_COLUMNS, *extra_columns
    )
    return df.dropDuplicates(["interaction_id"] if df.isStreaming else None)


def weekly_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions for one pair and week, keyed by output column name."""
    type_col = col("interaction_type")
    duration = col("duration_sec")
    return {
        "num_interactions": count("*"),
        **{
            f"num_{label}": count_if(type_col == name)
            for name, label in COUNTED_TYPES.items()
        },
        "num_other": count_if(~is_true(type_col.isin(*COUNTED_TYPES))),
        "call_seconds": sum_or_zero(duration, where=is_call() & (duration > 0)),
        "max_call_dttm": F.max(when(is_call(), col("interaction_dttm"))),
    }


def build_weekly_rollup(
    interactions: DataFrame, only: Collection[str] = (), *, has_repeats: bool = True
) -> DataFrame:
    """Compute all ``weekly_aggregates``, or those named in ``only``, per directed pair and week.

    Pass ``has_repeats=False`` if the input comes from ``deduplicate_interactions``.
    """
    if has_repeats:
        interactions = deduplicate_interactions(
            interactions, "interaction_type", "duration_sec"
        )
    aggregates = weekly_aggregates()
    selected = {name: aggregates[name] for name in only or aggregates}
    return aggregate_weekly(interactions, PAIR_KEY, "interaction_dttm", **selected)
