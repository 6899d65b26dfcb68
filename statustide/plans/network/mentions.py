"""Mention graph analyses. Self-mentions and null IDs are ignored; graphs are built from deduplicated statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.functions.columns import distinct_ids, most_frequent
from statustide.functions.time import utc_date
from statustide.operators.graph.adjacency import symmetrize_edges
from statustide.operators.graph.contraction import connected_components
from statustide.operators.graph.cores import core_numbers
from statustide.operators.graph.pagerank import pagerank
from statustide.operators.ranking import top_k
from statustide.operators.stored import materialize
from statustide.sources.archive import read_statuses, read_unique_statuses


def rank_mentioned_accounts(statuses: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` accounts per day by distinct mentioning authors, with their most frequent screen name."""
    # Emit one row per named mention, plus one null-name row per distinct ID to count each status once.
    named = "filter(zip_with(mention_ids, mentions, (id, name) -> (id AS id, name AS name)), m -> m.name IS NOT NULL)"
    unnamed = (
        "transform(array_distinct(mention_ids), id -> (id AS id, STRING(NULL) AS name))"
    )
    rows = statuses.selectExpr(
        "event_time",
        "author_id",
        f"inline(concat({named}, {unnamed})) AS (account_id, name)",
    )
    day = utc_date("event_time").alias("day")
    mentioner = F.expr("IF(name IS NULL, author_id, NULL)").alias("mentioner")
    mention_counts = (
        rows.where("account_id != author_id")
        .groupBy(day, "account_id", "name", mentioner)
        .count()
    )
    accounts = mention_counts.groupBy("day", "account_id").agg(
        most_frequent("name", "count").alias("screen_name"),
        F.count("mentioner").alias("authors"),
        F.sum(F.when(F.col("name").isNull(), F.col("count"))).alias("statuses"),
    )
    top_accounts = top_k(
        accounts, ["day"], [F.desc("authors"), F.desc("statuses"), "account_id"], k
    )
    return top_accounts.select(
        "day", "rank", "account_id", "screen_name", "authors", "statuses"
    )


def top_mentioned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 accounts per day by distinct mentioning authors, regardless of screen name changes."""
    return rank_mentioned_accounts(read_statuses(spark, data_dir))


def _aggregate_account_pairs(statuses: DataFrame) -> DataFrame:
    """Return one row per account pair (``source`` < ``target``) with ``forward`` and ``back`` mention statistics.

    Both directions are aggregated in one shuffle, so finding reciprocal edges needs no self-join.
    """
    mentions = statuses.select(
        "author_id",
        "created_at",
        F.explode(distinct_ids("mention_ids")).alias("mentioned_id"),
    ).where("author_id != mentioned_id")
    directions = {
        "forward": "author_id < mentioned_id",
        "back": "author_id > mentioned_id",
    }
    timestamps = {
        name: F.when(F.expr(condition), F.col("created_at"))
        for name, condition in directions.items()
    }
    return mentions.groupBy(
        F.least("author_id", "mentioned_id").alias("source"),
        F.greatest("author_id", "mentioned_id").alias("target"),
    ).agg(
        *(
            F.struct(
                F.count(ts).alias("statuses"),
                F.min(ts).alias("first_at"),
                F.max(ts).alias("last_at"),
            ).alias(name)
            for name, ts in timestamps.items()
        )
    )


def build_mention_edges(statuses: DataFrame) -> DataFrame:
    """Build directed edges with a status count, first and last timestamps, and the reverse count (``returned``)."""
    directed_edges = _aggregate_account_pairs(statuses).selectExpr(
        "stack(2, source, target, forward, back.statuses, target, source, back, forward.statuses)"
        " AS (source_id, target_id, sent, returned)"
    )
    return directed_edges.where("sent.statuses > 0").select(
        "source_id", "target_id", "sent.*", "returned"
    )


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive's weighted, directed mention graph, including reciprocal mention counts."""
    return build_mention_edges(read_unique_statuses(spark, data_dir))


def rank_accounts(statuses: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank ``score`` and distinct ``mentioners``, weighting edges by status count."""
    mentions = build_mention_edges(statuses)
    edges = materialize(
        mentions.selectExpr(
            "source_id AS source", "target_id AS target", "statuses AS weight"
        )
    )
    in_degrees = edges.rows.groupBy(F.col("target").alias("vertex")).count()
    ranked = pagerank(edges, iterations).join(in_degrees, "vertex", "left")
    return ranked.selectExpr(
        "vertex AS account_id", "score", "zeroifnull(count) AS mentioners"
    )


def mention_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by influence in the mention graph, instead of by a follower threshold."""
    return rank_accounts(read_unique_statuses(spark, data_dir))


def group_mutual_mentions(statuses: DataFrame) -> DataFrame:
    """Return the connected component and degree (``ties``) of each account in the mutual mention graph."""
    mutual_pairs = _aggregate_account_pairs(statuses).where(
        "forward.statuses > 0 AND back.statuses > 0"
    )
    edges = materialize(mutual_pairs.select("source", "target")).rows
    degrees = symmetrize_edges(edges).groupBy(F.col("source").alias("vertex")).count()
    components = connected_components(edges).join(degrees, "vertex")
    return components.selectExpr(
        "vertex AS account_id",
        "group AS group_id",
        "size AS group_size",
        "count AS ties",
    )


def mutual_mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the archive's mutual mention graph."""
    return group_mutual_mentions(read_unique_statuses(spark, data_dir))


def find_network_cores(statuses: DataFrame) -> DataFrame:
    """Compute each account's ``degree`` and exact ``core_number`` in the undirected mention graph."""
    cores = core_numbers(
        materialize(
            symmetrize_edges(
                _aggregate_account_pairs(statuses).select("source", "target")
            )
        )
    )
    return cores.selectExpr(
        "vertex AS account_id", "degree", "INT(core) AS core_number"
    )


def mention_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a k-core decomposition to separate the mention graph's dense core from its periphery."""
    return find_network_cores(read_unique_statuses(spark, data_dir))
