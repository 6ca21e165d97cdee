"""Community detection.

Votes are aggregated per label before they are compared, so a hub's neighbours are never all shuffled to one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from arcwalk.functions.hashing import hash_to_uniform
from arcwalk.operators.edges import symmetrize_edges, links
from arcwalk.plans.adjacency import Adjacency
from arcwalk.plans.concurrency import run_concurrently
from arcwalk.plans.joins import lookup, with_ends
from arcwalk.plans.scratch import (
    SizedFrame,
    MaterializedTable,
    materialize,
    materialize_with_cleanup,
)
from arcwalk.plans.settings import hot_key_rows

_SWEEPS_PER_LEVEL = 4
_FINAL_SWEEPS = 2


def label_propagation_communities(edges: DataFrame, steps: int = 10) -> DataFrame:
    """Run label propagation over mutual edges, returning ``id``, ``community`` and ``community_size``.

    Only vertices with a mutual edge are included, each initially labelled with its own id. In every step, all vertices
    synchronously adopt the most frequent label among themselves and their mutual neighbours; ties go to the smallest.
    """
    mutual_edges = symmetrize_edges(
        materialize(links(edges).where("forward AND backward").select("src", "dst"))
    )
    start = (
        mutual_edges.frame.selectExpr("src AS id")
        .distinct()
        .withColumn("community", col("id"))
    )
    top_label = expr("min(struct(-count, community)).community AS community")
    with Adjacency.of(mutual_edges) as graph:

        def update_labels(state: DataFrame) -> DataFrame:
            return (
                graph.spread(state)
                .groupBy("id", "community")
                .count()
                .groupBy("id")
                .agg(top_label)
            )

        members = materialize(graph.repeat(start, update_labels, steps))
    sizes = members.frame.groupBy("community").agg(F.count("*").alias("community_size"))
    return lookup(members.frame, members.derive(sizes), ["community"]).select(
        "id", "community", "community_size"
    )


def louvain_communities(
    edges: DataFrame, *, min_gain: float = 0.1, seed: int = 0
) -> DataFrame:
    """Run the Louvain method, returning each vertex's ``id``, ``community`` (smallest member id) and ``community_size``.

    Vertices move to the neighbouring community with the highest modularity gain, then each community is contracted
    into one vertex. This repeats until a level's relative modularity gain is at most ``min_gain`` (Blondel et al.,
    2008). A final refinement pass lets individual vertices move again. Edge direction is ignored, except that a
    mutual pair has weight 2.
    """
    pairs = materialize(_weighted_links(edges), weight=F.sum("weight"))
    strengths = (
        symmetrize_edges(pairs)
        .frame.groupBy(col("src").alias("id"))
        .agg(F.sum("weight").alias("strength"))
    )
    base_level = _LouvainLevel.of(
        pairs.frame.where("weight > 0"), strengths, 2.0 * (pairs.metrics["weight"] or 1)
    )
    level = base_level
    members = base_level.nodes.select("id", "id AS community")
    while level.links.rows:
        labels = level.settle(
            level.nodes.frame.withColumn("community", col("id")),
            _SWEEPS_PER_LEVEL,
            seed,
        )
        next_level = level.coarsen(labels)
        gain = next_level.modularity - level.modularity
        if gain > 0:
            remapped = lookup(
                members.frame,
                labels.select("id AS community", "community AS next"),
                ["community"],
            )
            level = next_level
            members = members.derive(remapped.selectExpr("id", "next AS community"))
        if gain <= min_gain * abs(next_level.modularity):
            break
    members = base_level.settle(
        members.frame.join(base_level.nodes.hinted, "id"), _FINAL_SWEEPS, seed
    )
    stats = members.frame.groupBy("community").agg(
        F.min("id").alias("name"), F.count("*").alias("community_size")
    )
    members_with_stats = lookup(members.frame, members.derive(stats), ["community"])
    return members_with_stats.selectExpr("id", "name AS community", "community_size")


def modularity(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row with the ``modularity`` of an ``id`` to ``community`` assignment.

    Edges are weighted as in :func:`louvain_communities`.
    """
    labeled = with_ends(
        materialize(_weighted_links(edges)).frame,
        materialize(members.select("id", "community")),
    )
    community_weights = (
        labeled.selectExpr(
            "explode(array(src_community, dst_community)) AS community",
            "double(weight) AS weight",
            "src_community = dst_community AS inside",
        )
        .groupBy("community")
        .agg(
            F.sum("weight").alias("volume"), expr("sum(IF(inside, weight, 0)) AS kept")
        )
    )
    return community_weights.selectExpr(
        "try_divide(sum(kept), sum(volume)) - try_divide(sum(volume * volume), pow(sum(volume), 2)) AS modularity"
    )


def _weighted_links(edges: DataFrame) -> DataFrame:
    return links(edges).selectExpr(
        "src", "dst", "bigint(forward) + bigint(backward) AS weight"
    )


def _candidate_communities(messages: DataFrame) -> DataFrame:
    """Aggregate messages into one row per node and candidate community.

    ``pull`` is the total weight of the node's links into the community, ``size`` is the total strength of its members,
    and ``home`` is true for the node's current community.
    """
    return messages.groupBy("id", "community").agg(
        expr("coalesce(sum(weight), 0) AS pull"),
        F.max("strength").alias("strength"),
        expr("bool_or(weight IS NULL) AS home"),
        F.max("size").alias("size"),
    )


@dataclass(frozen=True)
class _LouvainLevel:
    """One level of the Louvain hierarchy: a graph in which each node represents a community.

    Attributes:
        links: ``src``, ``dst`` and ``weight``, one row per adjacent pair.
        nodes: ``id`` and ``strength``, the total weighted degree of the original vertices in the node.
        volume: The sum of all strengths.
    """

    links: MaterializedTable
    nodes: MaterializedTable
    volume: float

    @classmethod
    def of(
        cls, weighted_links: DataFrame, nodes: DataFrame, volume: float
    ) -> _LouvainLevel:
        """Materialize both tables and collect the metrics needed for :attr:`modularity`."""
        strength = col("strength")
        tables = run_concurrently(
            nodes.sparkSession,
            lambda: materialize(weighted_links, cut=F.sum(2 * col("weight") / volume)),
            lambda: materialize(
                nodes,
                by_chance=F.sum((strength / volume) ** 2),
                strongest=F.max(strength),
            ),
        )
        return cls(*tables, volume)

    @property
    def modularity(self) -> float:
        """The modularity of the community assignment that this level represents."""
        return (
            1
            - (self.links.metrics["cut"] or 0)
            - (self.nodes.metrics["by_chance"] or 0)
        )

    def settle(self, start: DataFrame, sweeps: int, seed: int) -> MaterializedTable:
        """Run ``sweeps`` rounds of local moves and return the ``community`` of each ``id``.

        Updates are synchronous, so two nodes could swap communities indefinitely. To prevent this, a move to a
        community that is no larger is accepted with probability 0.5. Messages are shuffled once, by receiving node;
        only messages to hubs are pre-aggregated per community.
        """
        arcs = symmetrize_edges(self.links)
        threshold = hot_key_rows(arcs.frame.sparkSession)
        hubs = SizedFrame(
            self.nodes.frame.where(col("strength") > threshold),
            int(self.volume // threshold),
        )
        has_hubs = (self.nodes.metrics["strongest"] or 0) > threshold
        if has_hubs:
            arcs = arcs.derive(
                lookup(
                    arcs.frame,
                    hubs.select("id AS dst", "strength AS hub"),
                    ["dst"],
                    "left",
                )
            )
        sweep_counter = count(1)
        with Adjacency.of(arcs) as graph:

            def run_sweep(state: DataFrame) -> DataFrame:
                members = materialize(state)
                sizes = members.frame.groupBy("community").agg(
                    F.sum("strength").alias("size")
                )
                messages = graph.spread(
                    lookup(members.frame, members.derive(sizes), ["community"])
                )
                receiver_strength = expr(
                    f"IF(moved, {'hub' if has_hubs else 'NULL'}, strength) AS strength"
                )
                messages = messages.select(
                    "id", "community", "size", "weight", receiver_strength
                )
                non_hub = _candidate_communities(
                    messages.where(f"nvl(strength, 0) <= {threshold}").repartition("id")
                )
                best = self._best(
                    non_hub.withColumn(
                        "strength", F.max("strength").over(Window.partitionBy("id"))
                    )
                )
                if has_hubs:
                    best = best.union(
                        self._best(
                            _candidate_communities(
                                messages.where(col("strength") > threshold)
                            )
                        )
                    )
                is_sampled = (
                    hash_to_uniform(
                        "id", lit(next(sweep_counter)), "strength", seed=seed
                    )
                    < 0.5
                )
                should_move = (col("best.size") > col("size")) | is_sampled
                community = when(should_move, col("best.community")).otherwise(
                    col("community")
                )
                return best.select("id", "strength", community.alias("community"))

            return materialize_with_cleanup(
                lambda: graph.advance(start, run_sweep, sweeps).select(
                    "id", "community"
                )
            )

    def _best(self, options: DataFrame) -> DataFrame:
        """Return each node's ``best`` candidate by modularity gain, with its current ``community`` and its ``size``."""
        gain = f"pull - strength / {self.volume}D * (size - IF(home, strength, 0))"
        return options.groupBy("id").agg(
            expr(f"max(struct({gain}, home, community, size)) AS best"),
            expr("max(IF(home, community, NULL)) AS community"),
            expr("max(IF(home, size, NULL)) AS size"),
            F.max("strength").alias("strength"),
        )

    def coarsen(self, labels: SizedFrame) -> _LouvainLevel:
        """Build the next level by contracting each community into one node."""
        inter_community_links = (
            with_ends(self.links.frame, labels)
            .where("src_community <> dst_community")
            .groupBy(
                least("src_community", "dst_community").alias("src"),
                greatest("src_community", "dst_community").alias("dst"),
            )
            .agg(F.sum("weight").alias("weight"))
        )
        nodes = (
            self.nodes.frame.join(labels.hinted, "id")
            .groupBy("community")
            .agg(F.sum("strength"))
        )
        return _LouvainLevel.of(
            inter_community_links, nodes.toDF("id", "strength"), self.volume
        )
