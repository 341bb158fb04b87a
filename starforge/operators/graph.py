"""Iterative graph algorithms built on joins and aggregations. Checkpoints in shared scratch space truncate lineage."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.balance import hot_threshold
from starforge.operators.joins import lookup, salted_lookup
from starforge.operators.keys import add_unique_key
from starforge.session import get_shuffle_partitions
from starforge.storage import cached, materialize, release

_STEPS_PER_CHECKPOINT = 4
_TRANSITIONS_PER_TASK = 25_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list, where ``root`` is the component's minimum node.

    Root nodes have no row of their own. Uses the alternating large-star/small-star algorithm (Kiveris et
    al., 2014): iterations grow logarithmically with path length, and no task holds an entire component.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        large_star_edges = materialize(_large_star(edges))
        previous_edges = edges
        edges = materialize(_small_star(large_star_edges))
        release(previous_edges, large_star_edges)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour."""
    joined = salted_lookup(edges, _min_neighbours(edges), [("root", "node")], ["least"])
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = salted_lookup(edges, _min_neighbours(edges), ["node"], ["least"], "inner")
    larger_endpoint = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        larger_endpoint.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "name"))
    degrees = endpoints.groupBy("name").agg(
        F.min("end").alias("end"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank as ``(node, score)``, with each score's relative error at most ``tolerance``.

    ``nodes`` has a unique ``node`` column; ``edges`` has ``source``, ``target`` and a positive ``weight``,
    and is read several times. The random walk follows an edge with probability ``damping``; otherwise,
    or at a dangling node, it teleports to a random node.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    out_totals = edges.groupBy("source").agg(
        F.sum("weight").alias("total"), F.count("*").alias("degree")
    )
    vertices = materialize(
        add_unique_key(
            lookup(nodes, out_totals, [("node", "source")], ["total", "degree"]), "id"
        )
    )
    num_nodes, num_edges, link_mass = vertices.agg(
        F.count("*"), F.sum("degree"), F.count("total") * damping
    ).first()
    if num_nodes == 0:
        return nodes.withColumn("score", F.lit(0.0))

    # Scores solve score = teleport + inflow(score). Any constant teleport term gives the ranks up to scale;
    # one that preserves the total converges fastest. Once an iteration changes no score by more than
    # e * teleport, each score's relative error is at most e, or 2e after normalization.
    scores = vertices.select("id", "degree", F.lit(1.0).alias("score"))
    teleport = 1 - link_mass / num_nodes
    score = F.col("score")
    num_partitions = min(
        math.ceil((num_nodes + (num_edges or 0)) / _TRANSITIONS_PER_TASK),
        get_shuffle_partitions(nodes.sparkSession),
    )
    indexed_edges = salted_lookup(
        edges, vertices, [("target", "node")], ["id"], "inner"
    )
    indexed_edges = materialize(indexed_edges.select("source", "weight", "id"))
    with cached(
        _build_transition_matrix(vertices, indexed_edges, damping).repartition(
            num_partitions, "from_id", "part"
        )
    ) as transitions:
        while True:
            previous_scores = scores
            for _ in range(_STEPS_PER_CHECKPOINT):
                scores = _propagate_scores(transitions, scores, teleport)
            scores = materialize(scores)
            release(previous_scores)
            total_mass, link_mass, max_delta = scores.agg(
                F.sum(score),
                F.sum(F.when(F.col("degree") > 0, damping * score).otherwise(0)),
                F.max(F.abs(score - F.col("before"))),
            ).first()
            if max_delta <= teleport * tolerance / (2 + tolerance):
                release(indexed_edges)
                return vertices.join(scores, "id").select(
                    "node", (score / total_mass).alias("score")
                )
            teleport = (total_mass - link_mass) / num_nodes


def _edge_bucket_count(spark: SparkSession) -> Column:
    """Return a node's edge bucket count. A task gets several buckets, so each is well below the hot key threshold."""
    return F.greatest(F.ceil(5 * F.col("degree") / hot_threshold(spark)), F.lit(1))


def _build_transition_matrix(
    vertices: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Build the damped transition probabilities from edges that carry their target's ``id``.

    Each node's edges are bucketed to spread high-degree nodes across tasks. Every node also gets a
    zero-weight self-loop that holds its ``degree`` and keeps the node in each iteration's result.
    """
    source_cols = [F.col("id").alias("from_id"), "total", "degree"]
    indexed_edges = salted_lookup(
        edges, vertices, [("source", "node")], source_cols, "inner"
    )
    transitions = indexed_edges.select(
        "from_id",
        F.pmod(F.xxhash64("id"), _edge_bucket_count(vertices.sparkSession)).alias(
            "part"
        ),
        "id",
        (damping * F.col("weight") / F.col("total")).alias("share"),
    )
    self_loops = vertices.select(F.col("id").alias("from_id"), "id", "degree").fillna(0)
    return transitions.unionByName(
        self_loops.withColumns({"part": F.lit(0), "share": F.lit(0.0)}),
        allowMissingColumns=True,
    )


def _propagate_scores(
    transitions: DataFrame, scores: DataFrame, teleport: float
) -> DataFrame:
    """Run one PageRank iteration. Only the scores are shuffled; the cached transitions keep their partitioning."""
    bucket = F.explode(
        F.sequence(F.lit(0), _edge_bucket_count(scores.sparkSession) - 1)
    )
    replicated_scores = scores.select(
        F.col("id").alias("from_id"), bucket.alias("part"), "score"
    )
    return (
        transitions.join(replicated_scores.hint("shuffle_hash"), ["from_id", "part"])
        .groupBy("id")
        .agg(
            (F.sum(F.col("share") * F.col("score")) + teleport).alias("score"),
            F.max(F.when(F.col("degree").isNotNull(), F.col("score"))).alias("before"),
            F.max("degree").alias("degree"),
        )
    )
