"""Weighted PageRank."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statustide.operators.graph.adjacency import message_passing
from statustide.operators.joins import lookup_join
from statustide.operators.stored import Stored, materialize

CHECKPOINT_INTERVAL = 7


def _build_transitions(edges: DataFrame, teleport_id: str, damping: float) -> Stored:
    """Build the transition table: the ``share`` of a source's score that each target receives per iteration.

    A virtual teleport vertex holds the mass to distribute uniformly in the next iteration, including the damped
    scores of dangling vertices. Each iteration is then one join and one sum, with no global aggregation.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, DOUBLE(weight), target, 0D) AS (vertex, weight)"
    )
    vertices = materialize(
        endpoints.groupBy("vertex").agg(
            F.sum("weight").alias("outflow"), F.count("*").alias("degree")
        ),
        count=F.count("*"),
    )
    sources = vertices.select(F.col("vertex").alias("source"), "outflow", "degree")
    targets = vertices.select(F.col("vertex").alias("target"), "outflow", "degree")

    direct_edges = lookup_join(edges, sources, ["source"], size="degree").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    teleport_edges = targets.rows.withColumns(
        {
            "source": F.lit(teleport_id),
            "share": F.lit(1 / max(vertices.metrics["count"], 1)),
        }
    )
    all_edges = lookup_join(
        direct_edges, targets, ["target"], size="degree"
    ).unionByName(teleport_edges)

    dangling_transition = F.struct(
        F.lit(teleport_id).alias("target"), (damping * F.col("share")).alias("share")
    )
    transitions = F.array(
        F.struct("target", "share"), F.when(F.col("outflow") == 0, dangling_transition)
    )
    # A zero-weight self-loop keeps the teleport vertex in every iteration, even with no dangling vertices.
    self_loop = edges.sparkSession.range(1).select(
        F.lit(teleport_id), F.lit(teleport_id), F.lit(0.0)
    )
    return materialize(
        all_edges.select("source", F.inline(transitions))
        .where("target IS NOT NULL")
        .union(self_loop)
    )


def pagerank(edges: Stored, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Return each ``vertex``'s ``score`` after ``steps`` power iterations, starting from uniform scores that sum to 1.

    Vertex ids must be strings and edges must have a positive ``weight``. A dangling vertex (one with no outgoing
    edges) distributes its score uniformly over all vertices.
    """
    teleport_id = f"pool-{uuid.uuid4().hex}"
    is_teleport = F.col("vertex") == teleport_id
    new_score = F.sum(F.col("score") * F.col("share")) + F.when(
        is_teleport, 1 - damping
    ).otherwise(0.0)
    transitions = _build_transitions(edges.rows, teleport_id, damping)

    # Start with all mass on the teleport vertex; one extra iteration produces the uniform initial scores.
    scores = edges.rows.sparkSession.range(1).select(
        F.lit(teleport_id).alias("vertex"), F.lit(1.0).alias("score")
    )
    checkpoint = None
    with message_passing(transitions) as send:
        for remaining_steps in reversed(range(steps + 1)):
            scores = send(scores).groupBy("vertex").agg(new_score.alias("score"))
            if remaining_steps % CHECKPOINT_INTERVAL == 0:
                checkpoint = materialize(scores, replacing=checkpoint)
                scores = checkpoint.rows
    transitions.release()
    return scores.where(~is_teleport)
