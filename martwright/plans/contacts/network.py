"""Graph analytics on the contact network: suggestions, components, PageRank and communities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, lit

from martwright.functions.weeks import ReportingPeriod
from martwright.operators import graph
from martwright.operators.neighbours import HUB_DEGREE, top_k_common_neighbours
from martwright.plans.contacts.log import (
    drop_incomplete_rows,
    deduplicate_interactions,
    is_not_self_interaction,
)
from martwright.sources.scratch import materialize


def _build_undirected_edges(interactions: DataFrame) -> DataFrame:
    """Build symmetric contact edges, with ``is_mutual`` set if each side contacted the other."""
    user = col("user_id")
    colleague = col("object_id")
    pairs = (
        drop_incomplete_rows(interactions)
        .groupBy(
            least(user, colleague).alias("src"), greatest(user, colleague).alias("dst")
        )
        .agg((bool_or(user < colleague) & bool_or(user > colleague)).alias("is_mutual"))
    )
    return graph.symmetrize_edges(materialize(pairs, "acquaintances"))


def _build_weighted_edges(interactions: DataFrame) -> DataFrame:
    """Build directed edges weighted by interaction count, excluding self-loops."""
    return (
        deduplicate_interactions(interactions.where(is_not_self_interaction()))
        .groupBy(col("user_id").alias("src"), col("object_id").alias("dst"))
        .agg(count("*").alias("weight"))
    )


def suggest_contacts(
    interactions: DataFrame, k: int = 10, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return each employee's top ``k`` non-contacts, ranked by number of shared mutual contacts."""
    edges = _build_undirected_edges(interactions)
    suggestions = top_k_common_neighbours(
        edges.where("is_mutual"), edges, k, hub_degree
    )
    return suggestions.select("src", "dst", "rank", "shared").toDF(
        "user_id", "object_id", "suggestion_rank", "shared_contacts"
    )


def groups(interactions: DataFrame, period: ReportingPeriod) -> DataFrame:
    """Find the connected components of the mutual-contact graph for a period.

    Employees without a mutual contact form singleton groups.
    """
    edges = _build_undirected_edges(
        interactions.where(period.contains("interaction_dttm"))
    )
    nodes = edges.select(col("src").alias("node")).distinct()
    components = graph.connected_components(edges.where("is_mutual"))
    return nodes.join(components, "node", "left").select(
        col("node").alias("employee_id"),
        coalesce("group_id", "node").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def compute_influence_scores(
    interactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each employee's PageRank, with edges weighted by interaction count."""
    scores = graph.page_rank(_build_weighted_edges(interactions), iterations, damping)
    return scores.withColumnRenamed("node", "employee_id")


def circles(interactions: DataFrame) -> DataFrame:
    """Return each employee's community, identified by its smallest member ID, and its size."""
    edges = graph.symmetrize_edges(_build_weighted_edges(interactions))
    communities = graph.detect_communities(edges).select(
        "node", "group_id", "group_size"
    )
    return communities.toDF("employee_id", "community_id", "community_size")
