"""Message passing over edges that are broadcast or partitioned once and reused across supersteps."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statustide.operators.joins import HotKeys, fits_broadcast
from statustide.operators.stored import Stored
from statustide.session import session_settings

# Stored edge bytes per task: large enough to amortize task startup, small enough to fit in memory.
MIN_TASK_BYTES = 2**18
MAX_TASK_BYTES = 2**26

# Takes one row per ``vertex`` and emits a copy per outgoing edge, with ``vertex`` set to the edge's target.
MessageSender = Callable[[DataFrame], DataFrame]


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single scan."""
    attribute_cols = [
        name for name in edges.columns if name not in ("source", "target")
    ]
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *attribute_cols
    )


def _get_superstep_settings(edges: Stored) -> dict[str, str]:
    """Return settings that fix the shuffle partitions and disable AQE, as each superstep moves the same known volume."""
    cores = edges.rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2, min(cores, edges.size // MIN_TASK_BYTES), edges.size // MAX_TASK_BYTES
    )
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        # Lets all supersteps reuse the same compiled codegen class.
        "spark.sql.codegen.useIdInClassName": "false",
    }


@contextmanager
def message_passing(edges: Stored) -> Iterator[MessageSender]:
    """Yield a function that sends vertex values along ``edges``.

    Small edge tables are broadcast. Larger ones are partitioned by source and cached, with high-degree vertices
    salted across several partitions, so that each superstep shuffles the vertex values but never the edges.
    """
    can_broadcast = fits_broadcast(edges)
    hot_keys = (
        HotKeys(["source"], {})
        if can_broadcast
        else HotKeys.find(edges.rows.groupBy("source").count(), ["source"], "count")
    )

    with session_settings(edges.rows.sparkSession, _get_superstep_settings(edges)):
        if can_broadcast:
            prepared_edges = F.broadcast(edges.rows)
        else:
            prepared_edges = (
                hot_keys.scatter(edges.rows)
                .repartition(*hot_keys.join_keys)
                .sortWithinPartitions(*hot_keys.join_keys)
            )
            prepared_edges.persist()

        def send(values: DataFrame) -> DataFrame:
            senders = hot_keys.replicate(values.withColumnRenamed("vertex", "source"))
            return senders.join(prepared_edges, hot_keys.join_keys).withColumnRenamed(
                "target", "vertex"
            )

        try:
            yield send
        finally:
            prepared_edges.unpersist()
