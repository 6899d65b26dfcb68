"""Reply latency and thread reconstruction. Input statuses must be deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.operators.graph.forest import find_roots
from statustide.operators.joins import lookup_join
from statustide.operators.ordered import exact_median
from statustide.operators.stored import materialize
from statustide.sources.archive import read_unique_statuses


def measure_reply_latency(statuses: DataFrame) -> DataFrame:
    """Compute the reply count, distinct repliers, and minimum and median delay in milliseconds per parent status.

    Self-replies are excluded. A reply timestamped before its parent is counted, but its delay is null.
    """
    posts = materialize(
        statuses.select("status_id", "parent_id", "author_id", "created_at")
    )
    parents = posts.select(
        F.col("status_id").alias("parent_id"),
        F.struct("author_id", "created_at").alias("parent"),
    )
    with_parents = lookup_join(
        posts.rows.where("parent_id != status_id"), parents, ["parent_id"]
    )
    replies = materialize(
        with_parents.where("(author_id = parent.author_id) IS NOT TRUE").selectExpr(
            "parent_id AS status_id",
            "parent.author_id",
            "author_id AS replier_id",
            "IF(created_at >= parent.created_at, try_subtract(created_at, parent.created_at), NULL) AS delay",
        ),
        replacing=posts,
    ).rows
    counts = replies.groupBy("status_id", "author_id").agg(
        F.count("*").alias("replies"),
        F.count_distinct("replier_id").alias("repliers"),
        F.min("delay").alias("first_delay"),
    )
    medians = exact_median(replies, ["status_id"], "delay").withColumnRenamed(
        "median", "median_delay"
    )
    return counts.join(medians, "status_id", "left")


def reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply counts and latency for archived statuses, excluding self-replies."""
    return measure_reply_latency(read_unique_statuses(spark, data_dir))


def build_threads(statuses: DataFrame) -> DataFrame:
    """Return each status's thread root, depth and thread size; ``broken`` means the root's parent is missing.

    These columns are null for statuses whose reply chain leads into a cycle.
    """
    posts = materialize(statuses.select("status_id", "parent_id"))
    is_reply = F.col("parent_id").isNotNull()
    roots = posts.where(~is_reply).select(
        F.col("status_id").alias("end"), F.lit(True).alias("found")
    )
    paths = find_roots(
        posts.rows.where(is_reply).selectExpr(
            "status_id AS vertex", "parent_id AS parent"
        )
    )
    resolved_replies = lookup_join(paths, roots, ["end"], "left").selectExpr(
        "vertex AS status_id",
        "IF(found, end, last) AS root_id",
        "INT(IF(found, steps, steps - 1)) AS depth",
        "found IS NULL AS broken",
    )
    root_posts = roots.rows.selectExpr(
        "end AS status_id", "end AS root_id", "0 AS depth", "false AS broken"
    )
    members = materialize(resolved_replies).rows.unionByName(root_posts)
    sizes = materialize(
        members.groupBy("root_id")
        .agg(F.count("*").alias("thread_size"))
        .where("thread_size > 1")
    )
    threads = lookup_join(
        members, sizes, ["root_id"], "left", size="thread_size"
    ).fillna(1, "thread_size")
    return posts.rows.join(threads, "status_id", "left").select(
        "status_id", "root_id", "depth", "thread_size", "broken"
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the archive's conversation threads by tracing each reply to its root status."""
    return build_threads(read_unique_statuses(spark, data_dir))
