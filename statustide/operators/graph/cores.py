"""Core numbers: how deep in a graph each vertex lies.

Every vertex holds an upper bound of its core number and, for each k up to that bound, its ``support``: how many
neighbours have a bound of k or more. Only a vertex whose bound falls tells its neighbours, and only those
recompute theirs (Montresor, De Pellegrini and Miorandi, "Distributed k-Core Decomposition", 2013).
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statustide.operators.graph.adjacency import MessageSender, message_passing
from statustide.operators.graph.contraction import connected_components
from statustide.operators.joins import lookup_join
from statustide.operators.stored import Stored, materialize, temporary_tables

CHECKPOINT_INTERVAL = 3
STORES_BEFORE_SHORTCUTS = 12

_SUPPORT_DELTA_SQL = "aggregate(changes, 0L, (total, change) -> total + IF(change.level > below, change.count, 0))"
_NEW_SUPPORT_SQL = f"filter(transform(support, (held, below) -> held + {_SUPPORT_DELTA_SQL}), (held, below) -> held > below)"


def _compute_initial_bounds(send: MessageSender, bounds: DataFrame) -> DataFrame:
    """Lower each bound to the greatest k such that k neighbours have a bound of k or more."""
    # A hub's neighbours are tallied by bound before they meet, and a graph has few distinct bounds.
    tallies = send(bounds).groupBy("vertex", "core").count()
    at_least = F.sum("count").over(Window.partitionBy("vertex").orderBy(F.desc("core")))
    reachable = tallies.select("vertex", F.least("core", at_least).alias("core"))
    return reachable.groupBy("vertex").agg(F.max("core").alias("core"))


def _tighten(send: MessageSender, vertices: DataFrame) -> DataFrame:
    """Let each vertex whose ``core`` is not yet the ``announced`` one move its vote, and update those that hear it."""
    heard = send(
        vertices.where("core != announced").select("vertex", "core", "announced")
    )
    votes = heard.selectExpr(
        "vertex", "stack(2, core, 1, announced, -1) AS (level, count)"
    ).where("level > 0")
    tallies = votes.groupBy("vertex", "level").agg(F.sum("count").alias("count"))
    changes = tallies.groupBy("vertex").agg(
        F.collect_list(F.struct("level", "count")).alias("changes")
    )
    support = f"IF(changes IS NULL, support, {_NEW_SUPPORT_SQL})"
    # As the result of a generator, the support is computed once however many later steps refer to it.
    updated = vertices.join(changes, "vertex", "left").withColumn(
        "support", F.explode(F.array(F.expr(support)))
    )
    return updated.selectExpr(
        "vertex", "size(support) AS core", "core AS announced", "support"
    )


def _find_cascade_vertices(send: MessageSender, bounds: Stored) -> DataFrame:
    """Each ``vertex`` whose bound would fall in a chain reaction, one vertex per step.

    A vertex with no supporter to spare falls when a neighbour of equal bound does. So a connected set of such
    vertices falls entirely if one of them already lacks support.
    """
    heard = send(bounds.rows.withColumnRenamed("core", "source_core")).select(
        "vertex", "source", "source_core"
    )
    supports = materialize(lookup_join(heard, bounds, ["vertex"]))
    spare = F.count_if(F.col("source_core") >= F.col("core")) - F.max("core")
    tight = materialize(
        supports.rows.groupBy("vertex").agg(spare.alias("spare")).where("spare <= 0")
    )

    level = supports.rows.where("source_core = core AND source < vertex").select(
        "source", "vertex"
    )
    level = lookup_join(level, tight, ["vertex"], "semi").withColumnRenamed(
        "vertex", "target"
    )
    chains = connected_components(
        lookup_join(
            level, tight.select(F.col("vertex").alias("source")), ["source"], "semi"
        )
    )
    doomed = materialize(
        chains.join(tight.rows.where("spare < 0"), "vertex").select("group").distinct()
    )
    return lookup_join(chains, doomed, ["group"], "semi").select("vertex")


def _apply_cascades(send: MessageSender, vertices: Stored) -> Stored:
    """Lower all doomed bounds at once."""
    with temporary_tables() as tables:
        falling = _find_cascade_vertices(
            send, vertices.select("vertex", "core")
        ).withColumn("fall", F.lit(1))
        lowered = vertices.rows.join(falling, "vertex", "left").withColumn(
            "core", F.expr("core - zeroifnull(fall)")
        )
        lowered = lowered.selectExpr(
            "vertex", "core", "announced", "slice(support, 1, core) AS support"
        )
        return tables.keep(materialize(lowered, replacing=vertices))


def core_numbers(edges: Stored) -> DataFrame:
    """Each ``vertex``'s ``degree`` and ``core``: the greatest k of a subgraph of least degree k that holds it.

    ``edges`` lists every edge once in each direction. Degrees bound the core numbers from above, and the
    bounds are tightened until none moves, at which point they are exact.
    """
    degrees = edges.rows.groupBy(F.col("source").alias("vertex")).agg(
        F.count("*").alias("degree")
    )
    with message_passing(edges) as send:
        bounds = _compute_initial_bounds(
            send, degrees.withColumnRenamed("degree", "core")
        ).selectExpr("vertex", "INT(core) core")
        saved = materialize(
            bounds.selectExpr(
                "*", "0 AS announced", "array_repeat(0L, core) AS support"
            )
        )
        for stores in count(1):
            vertices = saved.rows
            for _ in range(CHECKPOINT_INTERVAL):
                vertices = _tighten(send, vertices)
            saved = materialize(
                vertices,
                replacing=saved,
                moving=F.count_if(F.expr("core != announced")),
            )
            if not saved.metrics["moving"]:
                return degrees.join(saved.rows.select("vertex", "core"), "vertex")
            if stores >= STORES_BEFORE_SHORTCUTS:
                saved = _apply_cascades(send, saved)
