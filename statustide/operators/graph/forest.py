"""Root resolution for parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statustide.operators.joins import lookup_join
from statustide.operators.stored import materialize


def find_roots(links: DataFrame) -> DataFrame:
    """Follow each unique ``vertex`` along non-null ``parent`` links to its root, the ancestor with no link of its own.

    Returns the root as ``end``, the root's child on the path as ``last``, and the distance to the root as ``steps``.
    Vertices that lead into a cycle are dropped. Pointer jumping doubles the jump length on each iteration, so a
    chain of n links takes about log2(n) iterations.
    """
    paths = materialize(
        links.selectExpr(
            "vertex", "vertex AS last", "parent AS end", "1L AS steps", "false AS done"
        ),
        open=F.count("*"),
    )
    prev_unresolved_count = None
    # If an iteration resolves no path, none of that length or longer exists, so the rest lead into cycles.
    while paths.metrics["open"] not in (0, prev_unresolved_count):
        prev_unresolved_count = paths.metrics["open"]
        ancestor_paths = paths.select(
            F.col("vertex").alias("end"),
            F.struct("last", "end", "steps", "done").alias("up"),
        )
        extended = lookup_join(
            paths.rows.where("NOT done"), ancestor_paths, ["end"], "left"
        ).selectExpr(
            "vertex",
            "coalesce(up.last, last) AS last",
            "coalesce(up.end, end) AS end",
            "steps + coalesce(up.steps, 0) AS steps",
            "coalesce(up.done, true) AS done",
        )
        paths = materialize(
            extended.unionByName(paths.rows.where("done")),
            replacing=paths,
            open=F.count_if(~F.col("done")),
        )
    return paths.rows.where("done").drop("done")
