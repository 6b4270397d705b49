"""Exact top-k common neighbours for graphs with high-degree nodes (hubs).

Generating all pairs of a node's neighbours is quadratic in its degree, so it is done only for
non-hub nodes. Hubs use an inverted index instead: each *hub list* maps a set of hubs to the nodes
adjacent to all of them, sorted by id. All nodes in a list share at least those hubs, and ties are
broken by lowest id. A node with no other common neighbours can therefore reach the top k only
from the first few positions of a list, so only those positions are read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    getbit,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from martwright.functions.columns import ColumnLike
from martwright.operators.ranking import with_group_counts, top_k
from martwright.operators.skew import HotKeys, salted_join
from martwright.sources.scratch import materialize, materialize_with_metrics

HUB_DEGREE = 256

# A node is indexed under every non-empty subset of up to this many of its highest-degree hubs.
_MAX_SUBSET_HUBS = 6

# Positions are generated in blocks, so that no array grows to the size of a hub's neighbourhood.
_POSITIONS_PER_BLOCK = 10_000


def find_two_hop_paths(edges: DataFrame) -> DataFrame:
    """Return one row per path ``one`` - middle - ``other``, with the middle node's ``degree``.

    The middle node is the ``src`` of both edges; ``one`` and ``other`` are structs of their
    remaining columns. The output is quadratic in degree, so the caller must filter out
    high-degree sources first.
    """
    neighbour = struct(*(name for name in edges.columns if name != "src"))
    return (
        edges.groupBy("src")
        .agg(collect_list(neighbour).alias("around"))
        .select(
            size("around").alias("degree"), explode("around").alias("one"), "around"
        )
        .select("degree", "one", explode("around").alias("other"))
        .where(col("one.dst") != col("other.dst"))
    )


def join_first_n_entries(
    queries: DataFrame, entries: DataFrame, keys: list[str]
) -> DataFrame:
    """Join each query row to the first ``need`` entries with the same keys, ordered by ``place``.

    Only frequently requested positions are salted, so the rest of a long list is never replicated.
    """
    block_starts = sequence(lit(1), "need", lit(_POSITIONS_PER_BLOCK))
    block = sequence("place", least("need", col("place") + _POSITIONS_PER_BLOCK - 1))
    positions = queries.withColumn("place", explode(block_starts)).withColumn(
        "place", explode(block)
    )
    return salted_join(positions, entries, [*keys, "place"], spread_by=queries.columns)


def split_hub_edges(
    edges: DataFrame, hub_degree: int, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Return the edges from non-hub nodes, and the ``hubs`` array of each ``src`` adjacent to a hub.

    A hub is a node with more than ``hub_degree`` edges. The array holds structs of each hub's
    ``degree`` and id, sorted in descending order.
    """
    degrees = edges.groupBy("src").agg(count("*").alias("degree"))
    hubs = materialize(degrees.where(col("degree") > hub_degree), "hubs")
    joined = salted_join(edges, hubs, ["src"], "left", spread_by=["dst"], hot=hot_keys)
    sorted_hubs = sort_array(
        collect_list(struct("degree", col("src").alias("hub"))), asc=False
    )
    node_hubs = (
        joined.dropna(subset=["degree"])
        .groupBy("dst")
        .agg(sorted_hubs)
        .toDF("src", "hubs")
    )
    return joined.where(col("degree").isNull()).drop("degree"), node_hubs


def build_hub_lists(nodes: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Index each node under every set of its ``hubs`` that it has in ``common`` with another node.

    Returns a materialized DataFrame with the node's position in the sorted list (``place``) and
    the list's ``size``. The sets are all non-empty subsets of a node's highest-degree hubs, plus
    its actual intersections with nodes that share one of its lower-degree hubs. This avoids
    generating pairs through the most connected hubs.
    """
    top_hubs = F.slice("hubs", 1, _MAX_SUBSET_HUBS)
    masks = sequence(lit(1), F.pow(lit(2), size(top_hubs)).cast("int") - 1)
    subset = F.filter(top_hubs, lambda _, index: getbit("mask", index) == 1)
    subsets = (
        nodes.withColumn("mask", explode(masks))
        .withColumn("common", subset)
        .drop("mask")
    )

    overflow_nodes = nodes.where(size("hubs") > _MAX_SUBSET_HUBS)
    overflow_hub = explode(array_except("hubs", top_hubs))
    by_overflow_hub = (
        overflow_nodes.select("hubs").distinct().withColumn("hub", overflow_hub)
    )
    hub_sets = nodes.select(col("hubs").alias("others")).distinct()
    by_any_hub = hub_sets.withColumn("hub", explode("others"))
    intersections = (
        salted_join(by_any_hub, by_overflow_hub, ["hub"], spread_by=["others"])
        .select("hubs", array_intersect("hubs", "others").alias("common"))
        .distinct()
    )
    entries = subsets.unionByName(
        salted_join(overflow_nodes, intersections, ["hubs"], spread_by=["src"])
    )
    all_rows = lit(True)
    ranked = with_group_counts(
        entries.drop("hubs"),
        ["common"],
        order_by,
        {"place": all_rows},
        {"size": all_rows},
    )
    return materialize(ranked, "lists")


def _candidates_via_hubs(queries: DataFrame) -> DataFrame:
    """Pair each query node with the first nodes of its hub lists and each list's hub count.

    If a single list has at least ``need`` entries, lists with fewer hubs cannot provide a better
    candidate and are pruned.
    """
    hub_lists = build_hub_lists(queries, ["src"])
    hub_count = size("common")
    thresholds = (
        hub_lists.where("size >= need")
        .groupBy("src")
        .agg(F.max(hub_count).alias("enough"))
    )
    joined = salted_join(hub_lists, thresholds, ["src"], "left", spread_by=["common"])
    eligible_lists = joined.where(hub_count >= coalesce("enough", lit(0)))
    candidates = join_first_n_entries(
        eligible_lists.select("src", "common", least("need", "size").alias("need")),
        hub_lists.select("common", "place", col("src").alias("dst")),
        ["common"],
    )
    return candidates.select("src", "dst", hub_count.alias("via_hubs"))


def _candidates_via_non_hubs(
    non_hub_edges: DataFrame, queries: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return one row per two-hop path through a non-hub, with its endpoints' shared hub count."""
    node_hubs = queries.select(col("src").alias("dst"), "hubs")
    edges_with_hubs = salted_join(
        non_hub_edges,
        node_hubs,
        ["dst"],
        "left",
        spread_by=["src"],
        hot=hot_keys.renamed("dst"),
    )
    return find_two_hop_paths(edges_with_hubs).select(
        col("one.dst").alias("src"),
        "other.dst",
        lit(1).alias("via_others"),
        array_size(array_intersect("one.hubs", "other.hubs")).alias("via_hubs"),
    )


def top_k_common_neighbours(
    edges: DataFrame, excluded: DataFrame, k: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """For each ``src``, rank the top ``k`` ``dst`` nodes by their number of ``shared`` neighbours.

    ``edges`` must contain every edge once in each direction, and ``excluded`` holds the directed
    pairs to omit from the result. Both are scanned several times, so pass materialized DataFrames.
    ``hub_degree`` affects only performance, never the result.
    """
    edges = edges.select("src", "dst")
    excluded = excluded.select("src", "dst")
    hot_keys = HotKeys.of(edges, ["src"])
    non_hub_edges, node_hubs = split_hub_edges(edges, hub_degree, hot_keys)
    # Fetch extra entries, since a list may start with the query node and all of its exclusions.
    limits = excluded.groupBy("src").agg((count("*") + k + 1).alias("need"))
    queries, metrics = materialize_with_metrics(
        node_hubs.join(limits, "src", "left").fillna(k + 1, "need"),
        "askers",
        rows=count("*"),
    )
    candidates = _candidates_via_non_hubs(non_hub_edges, queries, hot_keys)
    if metrics["rows"]:
        candidates = candidates.unionByName(
            _candidates_via_hubs(queries), allowMissingColumns=True
        )
    shared_count = (F.sum("via_others") + F.max("via_hubs")).alias("shared")
    scored = (
        candidates.fillna(0).where("src <> dst").groupBy("src", "dst").agg(shared_count)
    )
    allowed = scored.join(excluded, ["src", "dst"], "left_anti")
    return top_k(allowed, ["src"], [desc("shared"), "dst"], k)
