"""Tests comparing graph operators with pure Python reference implementations on small graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from martwright.operators import graph
from martwright.operators.neighbours import (
    join_first_n_entries,
    build_hub_lists,
    top_k_common_neighbours,
)
from martwright.plans.contacts.queries import contact_communities
from tests.events import recorded
from tests.support import collect_sorted_rows, run_duckdb


def create_undirected_edges(spark, pairs, weight_fn=lambda src, dst: 1):
    rows = [(src, dst, weight_fn(src, dst)) for src, dst in pairs]
    return graph.symmetrize_edges(
        spark.createDataFrame(rows, "src long, dst long, weight long")
    )


def build_adjacency(pairs):
    neighbours = defaultdict(set)
    for src, dst in pairs:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return neighbours


def create_star_graph(spark, num_leaves: int):
    return spark.range(1, num_leaves + 1).selectExpr("0L AS src", "id AS dst")


def test_connected_components_on_long_chain_large_star_and_pair(spark, as_if_large):
    chain = random.Random(2).sample(range(-300, -100), 200)
    small_edges = create_undirected_edges(
        spark, [*zip(chain, chain[1:], strict=False), (-1, -2)]
    ).drop("weight")
    edges = small_edges.union(graph.symmetrize_edges(create_star_graph(spark, 25_000)))
    result_df = (
        graph.connected_components(edges).groupBy("group_id", "group_size").count()
    )
    assert collect_sorted_rows(result_df) == [
        (-300, 200, 200),
        (-2, 2, 2),
        (0, 25_001, 25_001),
    ]


def test_page_rank_matches_python_reference(spark):
    weights = {(1, 2): 3, (1, 3): 1, (2, 3): 2, (3, 1): 1, (4, 3): 5, (2, 5): 1}
    scores = dict.fromkeys(range(1, 6), 1 / 5)
    for _ in range(4):
        next_scores = dict.fromkeys(scores, (0.15 + 0.85 * scores[5]) / 5)
        for (src, dst), weight in weights.items():
            out_weight = sum(
                value for (source, _), value in weights.items() if source == src
            )
            next_scores[dst] += 0.85 * scores[src] * weight / out_weight
        scores = next_scores
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = spark.createDataFrame(rows, "src long, dst long, weight long")
    assert dict(
        collect_sorted_rows(graph.page_rank(edges, iterations=4))
    ) == pytest.approx(scores)


def test_page_rank_conserves_score_at_salted_hub(spark, as_if_large):
    edges = graph.symmetrize_edges(create_star_graph(spark, 25_000)).withColumn(
        "weight", lit(1)
    )
    scores = dict(collect_sorted_rows(graph.page_rank(edges, iterations=2)))
    first_iteration_hub_score = (0.15 + 0.85 * 25_000) / 25_001
    assert scores.pop(0) == pytest.approx(
        0.15 / 25_001 + 0.85 * (1 - first_iteration_hub_score)
    )
    assert max(scores.values()) == pytest.approx(min(scores.values()))


def test_community_detection_recovers_teams_with_shared_hub(spark):
    rng = random.Random(3)
    teams = [range(start, start + 12) for start in range(0, 72, 12)]
    pairs = {
        pair for team in teams for pair in combinations(team, 2) if rng.random() < 0.7
    }
    pairs |= {tuple(sorted(rng.sample(range(72), 2))) for _ in range(30)}
    pairs |= {(member, 99) for member in range(72)}
    edges = create_undirected_edges(
        spark, pairs, lambda src, dst: 5 if src // 12 == dst // 12 else 1
    )
    actual = dict(
        collect_sorted_rows(graph.detect_communities(edges), "node", "group_id")
    )
    assert actual.pop(99) is not None
    assert actual == {member: team[0] for team in teams for member in team}


def load_contact_weights(data_dir: str) -> dict[int, Counter]:
    sql = """SELECT user_id, object_id, count(DISTINCT interaction_id) AS n FROM interactions
             WHERE user_id <> object_id AND interaction_dttm IS NOT NULL
             GROUP BY ALL ORDER BY ALL"""
    weights = defaultdict(Counter)
    for row in run_duckdb(data_dir, sql).to_pylist():
        weights[row["user_id"]][row["object_id"]] += row["n"]
        weights[row["object_id"]][row["user_id"]] += row["n"]
    return weights


def aggregate_weights_by_group(
    weights: dict[int, Counter], group_by_node: dict[int, int]
) -> dict[int, Counter]:
    group_weights = defaultdict(Counter)
    for src, neighbours in weights.items():
        for dst, weight in neighbours.items():
            group_weights[group_by_node[src]][group_by_node[dst]] += weight
    return group_weights


def compute_modularity(groups: dict[int, Counter]) -> float:
    total = sum(weights.total() for weights in groups.values())
    return sum(
        weights[group] / total - (weights.total() / total) ** 2
        for group, weights in groups.items()
    )


def compute_greedy_modularity(weights: dict[int, Counter]) -> float:
    """Return the modularity reached by greedy pairwise merging (Clauset, Newman and Moore, 2004)."""
    total = sum(neighbours.total() for neighbours in weights.values())
    while True:
        volume = {src: neighbours.total() for src, neighbours in weights.items()}
        gain, src, dst = max(
            (weight - volume[src] * volume[dst] / total, src, dst)
            for src, neighbours in weights.items()
            for dst, weight in neighbours.items()
            if src < dst
        )
        if gain <= 0:
            return compute_modularity(weights)
        weights = aggregate_weights_by_group(
            weights, {node: node for node in weights} | {dst: src}
        )


def compute_community_modularity(spark, data_dir: str) -> float:
    rows = collect_sorted_rows(contact_communities(spark, data_dir))
    community_by_employee = {employee: community for employee, community, _ in rows}
    assert {row[1:] for row in rows} == set(
        Counter(community_by_employee.values()).items()
    )
    return compute_modularity(
        aggregate_weights_by_group(
            load_contact_weights(data_dir), community_by_employee
        )
    )


def test_community_modularity_is_close_to_greedy_baseline(spark, sample_dir):
    baseline = compute_greedy_modularity(load_contact_weights(sample_dir))
    assert compute_community_modularity(spark, sample_dir) >= 0.97 * baseline


def test_community_modularity_is_well_above_chance(spark, large_sample_dir):
    assert compute_community_modularity(spark, large_sample_dir) > 0.6


@pytest.mark.parametrize("hub_degree", [0, 5, 12, 1000])
def test_common_neighbours_are_exact_for_any_hub_threshold(spark, hub_degree):
    rng = random.Random(4)
    pairs = {tuple(sorted(rng.sample(range(90), 2))) for _ in range(110)}
    edge_probability = {100: 0.9, 101: 0.5, 102: 0.3, 103: 0.2}
    pairs |= {
        (node, hub)
        for hub in edge_probability
        for node in range(hub)
        if rng.random() < edge_probability[hub]
    }
    extra_exclusions = {tuple(sorted(rng.sample(range(12), 2))) for _ in range(25)}
    adjacency = build_adjacency(pairs)
    excluded_by_node = build_adjacency(pairs | extra_exclusions)

    expected = []
    for node in sorted(adjacency):
        candidates = adjacency.keys() - excluded_by_node[node] - {node}
        ranking = sorted(
            (-len(adjacency[node] & adjacency[dst]), dst) for dst in candidates
        )
        top_k = enumerate(ranking[:3], start=1)
        expected += [
            (node, rank, dst, -neg_count)
            for rank, (neg_count, dst) in top_k
            if neg_count
        ]
    excluded_edges = create_undirected_edges(spark, pairs | extra_exclusions)
    result_df = top_k_common_neighbours(
        create_undirected_edges(spark, pairs), excluded_edges, 3, hub_degree
    )
    assert collect_sorted_rows(result_df, "src", "rank", "dst", "shared") == expected


def test_join_first_n_entries_returns_each_position_once_across_blocks(spark):
    requests_df = spark.createDataFrame([(1, 25_000), (2, 3)], "src long, need long")
    entries_df = spark.range(1, 30_000).toDF("place")
    grouped = join_first_n_entries(requests_df, entries_df, []).groupBy("src")
    stats_df = grouped.agg(count("*"), count_distinct("place"), F.max("place"))
    assert collect_sorted_rows(stats_df) == [(1, 25_000, 25_000, 25_000), (2, 3, 3, 3)]


def test_two_hubs_linked_to_all_nodes_do_not_cause_join_explosion(spark):
    # Enumerating all pairs of the hubs' neighbours would produce five billion rows.
    star_edges = create_star_graph(spark, 50_000)
    edges = graph.symmetrize_edges(
        star_edges.union(star_edges.withColumn("src", lit(-1)))
    )
    result_df = top_k_common_neighbours(edges, edges, 2).where("src IN (0, 1, 40000)")
    assert collect_sorted_rows(result_df, "src", "dst", "shared") == [
        (0, -1, 50_000),
        (1, 2, 2),
        (1, 3, 2),
        (40_000, 1, 2),
        (40_000, 2, 2),
    ]


def test_shuffled_rows_scale_linearly_with_hub_degree(spark, as_if_large):
    def count_shuffled_rows(degree: int) -> int:
        edges = graph.symmetrize_edges(create_star_graph(spark, degree))
        with recorded(spark) as metrics:
            assert top_k_common_neighbours(edges, edges, 1).count() == degree
        return metrics.shuffled_rows

    assert count_shuffled_rows(40_000) < 11 * count_shuffled_rows(4_000)


def test_distinct_hub_sets_with_common_hubs_do_not_cause_join_explosion(
    spark, as_if_large
):
    rng, num_nodes = random.Random(5), 1_500
    global_hubs = [(num_nodes, -hub) for hub in range(1, 4)]
    rows = [
        (
            node,
            global_hubs
            + sorted(
                ((3, hub) for hub in rng.sample(range(num_nodes), 5)), reverse=True
            ),
        )
        for node in range(num_nodes)
    ]
    members_df = spark.createDataFrame(
        rows, "src long, hubs array<struct<degree: long, hub: long>>"
    )
    with recorded(spark) as metrics:
        hub_lists_df = build_hub_lists(members_df, ["src"])
    assert max(metrics.rows_out("Join")) < num_nodes**2 / 10

    entries = collect_sorted_rows(hub_lists_df.where("src < 60"), "src", "common")
    actual = {(node, frozenset(hubs)) for node, hubs in entries}
    expected = {
        (node, frozenset(hubs) & set(other_hubs))
        for node, hubs in rows[:60]
        for _, other_hubs in rows
    }
    assert expected <= actual


def test_community_detection_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_MOVES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        graph.detect_communities(create_undirected_edges(spark, [(1, 2), (3, 4)]))
