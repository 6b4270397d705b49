"""Change detection between two versions of a table that has one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when


def get_changed_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``source`` rows that are new or differ from ``target``, comparing values null-safely.

    ``action`` is ``inserted`` or ``updated``, and the ``old`` struct holds the ``target`` values.
    """
    values = struct(*(name for name in source.columns if name not in keys))
    joined = source.join(target.select(*keys, values.alias("old")), list(keys), "left")
    action = when(col("old").isNull(), "inserted").otherwise("updated")
    return joined.where(~values.eqNullSafe(col("old"))).withColumn("action", action)


def get_membership_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all keys with their latest values and a ``change`` of added, kept or removed."""
    values = struct(*(name for name in after.columns if name not in keys))
    old, new = col("_old"), col("_new")
    change = when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("kept")
    return (
        before.select(*keys, values.alias("_old"))
        .join(after.select(*keys, values.alias("_new")), list(keys), "full")
        .withColumn("_newest", coalesce(new, old))
        .select(*keys, "_newest.*", change.alias("change"))
    )
