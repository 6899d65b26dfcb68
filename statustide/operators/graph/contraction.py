"""Connected components and community detection by iterative graph contraction.

Each level maps every ``vertex`` to a ``leader``, and the next level runs on the contracted graph of leaders.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statustide.operators.graph.adjacency import symmetrize_edges, message_passing
from statustide.operators.joins import fits_broadcast, lookup_join
from statustide.operators.stored import Stored, materialize

HOPS_PER_LEVEL = 4
MIN_RELATIVE_GAIN = 0.01


def _contract_edges(edges: DataFrame, leaders: Stored) -> DataFrame:
    for endpoint in ("source", "target"):
        lookup = leaders.select(F.col("vertex").alias(endpoint), "leader", "degree")
        edges = (
            lookup_join(edges, lookup, [endpoint], size="degree")
            .withColumnRenamed("leader", f"{endpoint}_leader")
            .drop("degree")
        )
    return edges.drop("source", "target").withColumnsRenamed(
        {"source_leader": "source", "target_leader": "target"}
    )


def _resolve_leaders(members: DataFrame, levels: Sequence[Stored]) -> DataFrame:
    for level in levels:
        successors = level.select(
            F.col("vertex").alias("leader"), F.col("leader").alias("successor")
        )
        members = lookup_join(members, successors, ["leader"], "left")
        members = members.select(
            "vertex", F.coalesce("successor", "leader").alias("leader")
        )
    return members


def _label_groups(levels: Sequence[Stored]) -> DataFrame:
    """Label each first-level vertex with its final ``group`` (the smallest member id) and the group's ``size``."""
    # Resolve from the smallest level to the largest so that each large level is joined only once.
    later_levels: list[Stored] = []
    for level in reversed(levels[1:]):
        later_levels = (
            [level, *later_levels]
            if fits_broadcast(level)
            else [materialize(_resolve_leaders(level.rows, later_levels))]
        )
    members = materialize(_resolve_leaders(levels[0].rows, later_levels)).rows
    groups = members.groupBy("leader").agg(
        F.min("vertex").alias("group"), F.count("*").alias("size")
    )
    return lookup_join(members, materialize(groups), ["leader"], size="size").select(
        "vertex", "group", "size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` of the undirected ``edges`` with its component's smallest id (``group``) and ``size``.

    Each vertex picks the lowest-hash vertex within a few hops as its leader, with the hash reseeded per level. This
    shrinks any graph by a constant factor, so even a long path needs only O(log n) levels.
    """
    levels: list[Stored] = []
    graph = None
    remaining_edges = symmetrize_edges(edges)
    while True:
        # Add self-loops so that each vertex receives its own label along with those of its neighbours.
        with_self_loops = remaining_edges.selectExpr(
            "source", "explode(array(source, target)) AS target"
        ).distinct()
        graph = materialize(with_self_loops, replacing=graph, edges=F.count("*"))
        if levels and not graph.metrics["edges"]:
            return _label_groups(levels)
        min_hash_leader = F.min_by(
            "leader", F.struct(F.xxhash64("leader", F.lit(len(levels))), "leader")
        ).alias("leader")
        messages = graph.rows.selectExpr("target AS vertex", "source AS leader")
        with message_passing(graph) as send:
            for _ in range(HOPS_PER_LEVEL - 1):
                messages = send(messages.groupBy("vertex").agg(min_hash_leader))
            levels.append(
                materialize(
                    messages.groupBy("vertex").agg(
                        min_hash_leader, F.count("*").alias("degree")
                    )
                )
            )
        remaining_edges = _contract_edges(graph.rows, levels[-1]).where(
            "source != target"
        )


def _choose_leaders(edges: DataFrame, vertices: Stored) -> DataFrame:
    """Assign each vertex to the neighbour with the most significant modularity gain, if it has higher ``strength``.

    Dividing the gain by its standard deviation under the null model prevents hubs from absorbing all their neighbours
    (Noack and Rotta, "Multi-level Algorithms for Modularity Clustering", SEA 2009).
    """
    for endpoint in ("source", "target"):
        lookup = vertices.select(
            F.col("vertex").alias(endpoint),
            F.col("strength").alias(f"{endpoint}_strength"),
            "degree",
        )
        edges = lookup_join(edges, lookup, [endpoint], size="degree").drop("degree")
    expected_weight = (
        F.col("source_strength") * F.col("target_strength") / vertices.metrics["total"]
    )
    gain = F.when(F.col("source") == F.col("target"), 0.0).otherwise(
        (F.col("weight") - expected_weight) / F.sqrt(expected_weight)
    )
    should_merge = (gain > 0) & F.expr(
        "(target_strength, target) > (source_strength, source)"
    )
    candidate_leader = F.when(should_merge, F.col("target")).otherwise(F.col("source"))
    return edges.groupBy(F.col("source").alias("vertex")).agg(
        F.max_by(candidate_leader, F.struct(gain, "target")).alias("leader"),
        F.count("*").alias("degree"),
    )


def modularity_communities(edges: Stored) -> DataFrame:
    """Detect communities by modularity, returning the same schema as ``connected_components``.

    ``edges`` must list every edge, with its ``weight``, once in each direction. Contraction stops once a level's
    relative modularity gain is at most ``MIN_RELATIVE_GAIN``; a level that reduces modularity is discarded.
    """
    total_strength = F.sum("strength")
    modularity_expr = (
        F.sum("inside") / total_strength
        - F.sum(F.col("strength") ** 2) / total_strength**2
    )
    levels: list[Stored] = []
    graph = edges.select("source", "target", "weight")
    modularity = -1.0
    while True:
        strengths = graph.rows.groupBy(F.col("source").alias("vertex")).agg(
            F.sum("weight").cast("double").alias("strength"),
            F.sum(F.expr("IF(source = target, weight, 0)")).alias("inside"),
            F.count("*").alias("degree"),
        )
        vertices = materialize(
            strengths,
            total=total_strength,
            modularity=F.coalesce(modularity_expr, F.lit(modularity)),
        )
        gain = vertices.metrics["modularity"] - modularity
        modularity = vertices.metrics["modularity"]
        if not levels:
            singletons = vertices.select("vertex", F.col("vertex").alias("leader"))
        if gain <= MIN_RELATIVE_GAIN * abs(modularity):
            return _label_groups((levels[:-1] if gain < 0 else levels) or [singletons])
        levels.append(materialize(_choose_leaders(graph.rows, vertices)))
        grouped_edges = _contract_edges(graph.rows, levels[-1]).groupBy(
            "source", "target"
        )
        graph = materialize(
            grouped_edges.agg(F.sum("weight").alias("weight")), replacing=graph
        )
