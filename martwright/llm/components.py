"""Connected components, optimized for mostly star-shaped graphs such as duplicate clusters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from martwright.llm import tasks


def roots(edges_df: DataFrame) -> DataFrame:
    """Return the smallest node in each ``node``'s component as its ``parent``. Roots are omitted.

    Each edge points from a ``node`` to a smaller ``parent``. Each iteration links a node's parents
    to the smallest of them and shortcuts every edge to its grandparent (Liu and Tarjan, 2019).
    Stars converge immediately, and chains halve in length. Both sides of the join are materialized,
    so adaptive query execution can split the skewed partition of a parent with most of the edges.
    """
    min_parent_expr = F.min("parent").over(Window.partitionBy("node"))
    min_parent = col("least")
    grandparent = coalesce("above", "parent")
    while True:
        materialized_df = tasks.store(
            edges_df.distinct().withColumn("least", min_parent_expr), "links"
        )
        grandparents_df = (
            materialized_df.where("parent = least")
            .select("node", "least")
            .toDF("parent", "above")
        )
        joined_df = materialized_df.join(grandparents_df, "parent", "left")
        if joined_df.where(least(min_parent, grandparent) < col("parent")).isEmpty():
            return materialized_df.drop("least")
        edges_df = joined_df.select(
            explode(array("node", greatest(min_parent, grandparent))).alias("node"),
            least(min_parent, grandparent).alias("parent"),
        ).where("node > parent")
