"""Recommend colleagues whom an employee has not contacted yet.

Candidates are scored on three features: common neighbours, whether they have contacted the
employee, and popularity (in-degree). The weights are learned by link prediction: features from an
earlier snapshot of the contact graph are fitted to the contacts made since.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    xxhash64,
)

from martwright.functions.times import time_literal
from martwright.models.fitting import fit_to_convergence
from martwright.operators.graph import symmetrize_edges
from martwright.operators.neighbours import (
    HUB_DEGREE,
    join_first_n_entries,
    build_hub_lists,
    split_hub_edges,
    find_two_hop_paths,
)
from martwright.operators.ranking import with_row_number, top_k
from martwright.operators.skew import HotKeys, salted_join
from martwright.plans.contacts.log import drop_incomplete_rows, is_not_self_interaction
from martwright.sources.scratch import materialize, materialize_with_metrics

_EDGE_KEYS = ["src", "dst"]
# Number of employees randomly sampled as negatives for each new contact.
_NEGATIVES_PER_POSITIVE = 50

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureWeights:
    """Feature weights for scoring. The defaults are used only when no model can be fitted."""

    common: float = 1.0
    contacted_them: float = 1.0
    popularity: float = 0.1

    def score(self) -> Column:
        """Return the weighted sum of the features."""
        common, contacted_them, popularity = _feature_columns()
        return (
            self.common * common
            + self.contacted_them * contacted_them
            + self.popularity * popularity
        )


def _feature_columns() -> list[Column]:
    return [log1p("common"), col("contacted_them").cast("double"), log1p("admirers")]


def _common_neighbour_weight(degree: Column) -> Column:
    """Return an Adamic-Adar style weight that decreases with degree but is always positive.

    It is scaled by 1e6 to an integer so that sums are order-independent and ties are deterministic.
    """
    return floor(1e6 / log1p(degree))


@dataclass(frozen=True)
class _ContactGraph:
    """A point-in-time snapshot of the directed contact graph.

    ``edges`` has one row per directed (``src``, ``dst``) pair. ``people`` has one row per vertex
    (``src``) with its in-degree (``admirers``), in-degree rank (``place``), and adjacent ``hubs``.
    """

    edges: DataFrame
    ordinary_links: DataFrame
    people: DataFrame
    size: int
    hot: HotKeys

    @classmethod
    def of(cls, edges: DataFrame, hot_keys: HotKeys, hub_degree: int) -> _ContactGraph:
        undirected_edges = materialize(symmetrize_edges(edges).distinct(), "links")
        non_hub_edges, adjacent_hubs = split_hub_edges(
            undirected_edges, hub_degree, hot_keys
        )
        endpoints = edges.select(
            posexplode(array(*_EDGE_KEYS)).alias("is_target", "src")
        )
        in_degrees = endpoints.groupBy("src").agg(F.sum("is_target").alias("admirers"))
        ranked = with_row_number(
            in_degrees, [], [desc("admirers"), "src"], rank="place"
        )
        vertices, metrics = materialize_with_metrics(
            ranked.join(adjacent_hubs, "src", "left"), "people", rows=count("*")
        )
        return cls(edges, non_hub_edges, vertices, metrics["rows"], hot_keys)

    def by_popularity(self) -> DataFrame:
        """Return every vertex as ``dst`` with its popularity rank (``place``)."""
        return self.people.select(col("src").alias("dst"), "place")

    def described(self, candidates: DataFrame) -> DataFrame:
        """Compute exact features for uncontacted pairs, flagging ``candidates`` as ``is_proposed``.

        The result also includes every pair with a non-hub common neighbour or an incoming contact.
        """
        paths = find_two_hop_paths(self.ordinary_links).select(
            col("one.dst").alias("src"),
            "other.dst",
            _common_neighbour_weight(col("degree")).alias("common"),
        )
        combined = candidates.withColumn("proposed", lit(1))
        incoming = (
            self.edges.select("dst", "src")
            .toDF(*_EDGE_KEYS)
            .withColumn("incoming", lit(1))
        )
        for df in (paths, incoming, self.edges.withColumn("outgoing", lit(1))):
            combined = combined.unionByName(df, allowMissingColumns=True)
        pairs = (
            combined.groupBy(_EDGE_KEYS)
            .agg(
                coalesce(F.sum("common"), lit(0)).alias("common"),
                count("incoming").alias("contacted_them"),
                count("outgoing").alias("contacted"),
                (count("proposed") > 0).alias("is_proposed"),
            )
            .where("contacted = 0 AND src <> dst")
        )
        src_attrs = self.people.select("src", col("hubs").alias("own_hubs"))
        dst_attrs = self.people.select(col("src").alias("dst"), "hubs", "admirers")
        pairs = salted_join(pairs, src_attrs, ["src"], spread_by=["dst"], hot=self.hot)
        pairs = salted_join(
            pairs, dst_attrs, ["dst"], spread_by=["src"], hot=self.hot.renamed("dst")
        )
        common_with_hubs = aggregate(
            array_intersect("own_hubs", "hubs"),
            col("common"),
            lambda acc, hub: acc + _common_neighbour_weight(hub["degree"]),
        )
        return pairs.withColumn("common", coalesce(common_with_hubs, "common") / 1e6)

    def most_popular(self, users: DataFrame) -> DataFrame:
        """Return each user's top ``need`` candidates by popularity, overall and per shared hub set."""
        hub_neighbours = self.people.dropna(subset=["hubs"]).select(
            "src", "hubs", "admirers"
        )
        hub_lists = build_hub_lists(hub_neighbours, [desc("admirers"), "src"])
        list_limits = salted_join(
            hub_lists, users, ["src"], spread_by=["common"], hot=self.hot
        )
        hub_candidates = join_first_n_entries(
            list_limits.select("src", "common", least("need", "size").alias("need")),
            hub_lists.select("common", "place", col("src").alias("dst")),
            ["common"],
        )
        global_candidates = join_first_n_entries(users, self.by_popularity(), [])
        return global_candidates.select(_EDGE_KEYS).union(
            hub_candidates.select(_EDGE_KEYS)
        )


def _fit_weights(train_graph: _ContactGraph, new_edges: DataFrame) -> FeatureWeights:
    """Fit a logistic regression that separates new contacts from sampled negatives."""
    draws = new_edges.withColumn(
        "draw", explode(lit(list(range(_NEGATIVES_PER_POSITIVE))))
    )
    sampled_rank = (
        pmod(xxhash64(*_EDGE_KEYS, "draw"), lit(max(train_graph.size, 1))) + 1
    )
    negatives = draws.select("src", sampled_rank.alias("place")).join(
        train_graph.by_popularity(), "place"
    )
    labelled_pairs = (
        train_graph.described(new_edges.union(negatives.select(_EDGE_KEYS)))
        .where("is_proposed")
        .join(new_edges.withColumn("made", lit(1.0)), _EDGE_KEYS, "left")
    )
    label = coalesce("made", lit(0.0)).alias("label")
    train_df, metrics = materialize_with_metrics(
        labelled_pairs.groupBy(
            array(*_feature_columns()).alias("signals"), label
        ).count(),
        "examples",
        labels=collect_set("label"),
    )
    if len(metrics["labels"]) < 2:
        _log.warning(
            "the replayed weeks lack new contacts or missed ones; using default weights"
        )
        return FeatureWeights()
    estimator = LogisticRegression(weightCol="count", regParam=1e-4)
    model = fit_to_convergence(
        estimator, train_df.withColumn("features", array_to_vector("signals"))
    )
    # Keep weights positive: candidate pruning assumes the score increases with every feature.
    return FeatureWeights(
        *(max(round(float(weight), 2), 0.01) for weight in model.coefficients)
    )


def recommend_colleagues(
    interactions: DataFrame,
    trained_before: date,
    k: int = 10,
    label_window_weeks: int = 13,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return the top ``k`` uncontacted colleagues for each user active before ``trained_before``.

    Candidates who share only the same set of hubs with a user, or no neighbours at all, differ only
    in popularity. So besides candidates with another non-zero feature, it is enough to score the
    most popular of each such group, as many as the user has contacts plus ``k``. The hub threshold
    ``hub_degree`` therefore affects performance but never the result.
    """
    is_before_cutoff = col("interaction_dttm") < time_literal(trained_before)
    first_contacts = materialize(
        drop_incomplete_rows(interactions)
        .where(is_before_cutoff & is_not_self_interaction())
        .groupBy(col("user_id").alias("src"), col("object_id").alias("dst"))
        .agg(F.min("interaction_dttm").alias("first_dttm")),
        "first-contacts",
    )
    is_historical = col("first_dttm") < time_literal(
        trained_before - timedelta(weeks=label_window_weeks)
    )
    hot_keys = HotKeys.of(symmetrize_edges(first_contacts), ["src"])
    train_graph = _ContactGraph.of(
        first_contacts.where(is_historical).select(_EDGE_KEYS), hot_keys, hub_degree
    )
    weights = _fit_weights(
        train_graph, first_contacts.where(~is_historical).select(_EDGE_KEYS)
    )

    graph = _ContactGraph.of(first_contacts.select(_EDGE_KEYS), hot_keys, hub_degree)
    users = graph.edges.groupBy("src").agg((count("*") + k + 1).alias("need"))
    scored = graph.described(graph.most_popular(users)).select(
        *_EDGE_KEYS, weights.score().alias("score")
    )
    recommendations = top_k(scored, ["src"], [desc("score"), "dst"], k).join(
        users, "src", "left_semi"
    )
    return recommendations.select("src", "rank", "dst", "score").toDF(
        "user_id", "recommendation_rank", "object_id", "score"
    )
