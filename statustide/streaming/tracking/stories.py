"""Online clustering of statuses into evolving stories.

Each status is represented as a vector of its content words and hashtags. Terms are weighted by rarity (IDF) and
boosted while they surge (He et al., "Bursty Feature Representation for Clustering Text Streams", SDM 2007). A story
is represented by the centroid of its statuses. Statuses with the same lead term (their highest-weighted surging
term) form a candidate story, which is accepted unless that term already maps to another story. Each status is then
assigned to the most similar of the stories its terms map to, if it meets the similarity threshold. Unassigned
statuses are buffered until their hour ends and re-evaluated when one of their terms surges, so a story includes
the statuses that started it regardless of the trigger interval.

All times are arrival times, so late or wrongly dated statuses do not affect them.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.columns import collect_in_rank_order, with_null_sentinel
from statustide.functions.text import topical_terms
from statustide.functions.time import HOUR_SECONDS, period_index
from statustide.operators.joins import join_null_safe, lookup_join
from statustide.operators.ranking import first_per_key, top_k
from statustide.operators.stored import Stored, materialize, temporary_tables
from statustide.sinks.versioned import KeyedTable, VersionedTable
from statustide.sources.messages import POSITION_COLUMNS, parse_statuses
from statustide.sources.tables import read_stop_words, table_path
from statustide.sources.topics import BatchedReplay, Topic, by_arrival_date
from statustide.streaming.runner import run_streams

_ARRIVAL = "msg_partition bigint, msg_offset bigint, msg_time timestamp"
POST_SCHEMA = f"{_ARRIVAL}, author_id string, hour bigint, terms array<string>"
TERM_USAGE_SCHEMA = "term string, hour bigint, authors bigint"
MEMBER_SCHEMA = (
    f"{_ARRIVAL}, story_id string, broke_at timestamp, similarity double,"
    " vector array<struct<term string, weight double>>"
)
CENTROID_SCHEMA = "story_id string, term string, weight double"
STORY_SCHEMA = (
    "story_id string, broke_at timestamp, last_seen timestamp, statuses bigint, norm double, heaviest double,"
    " terms array<string>"
)


@dataclass(frozen=True)
class StoryDetectionConfig:
    """Parameters for surge detection, story assignment and story aging.

    A term surges when, within an hour, it reaches ``least_authors`` authors, ``surge_factor`` times its share over
    the preceding ``memory_hours``, and a likelihood-ratio statistic of ``least_evidence`` (25 corresponds to
    p < 1e-6). A status's weight in a centroid increases by ``recency_gain`` for each hour since the story
    started. Only the top ``shown_terms`` terms by weight are displayed, but similarity uses all of them.
    """

    least_authors: int = 8
    surge_factor: float = 5.0
    least_evidence: float = 25.0
    memory_hours: int = 24
    least_similarity: float = 0.35
    recency_gain: float = 0.25
    shown_terms: int = 12


def _with_terms(statuses: DataFrame, stop_words: Collection[str]) -> DataFrame:
    terms = F.array_union(*topical_terms("text", "hashtags", stop_words)).alias("terms")
    hour = period_index("msg_time", HOUR_SECONDS).alias("hour")
    return statuses.select(*POSITION_COLUMNS, "msg_time", "author_id", hour, terms)


def _explode_terms(posts: DataFrame) -> DataFrame:
    """Explode posts into one row per ``term``, plus a null sentinel term used for totals across all terms."""
    return posts.withColumn("term", F.explode(with_null_sentinel("terms")))


def _count_new_authors(posts: Stored, previous_posts: DataFrame) -> DataFrame:
    """Count the distinct ``authors`` per term and hour that are not already counted in ``previous_posts``.

    Counting authors rather than posts prevents a single account from causing a surge.
    """
    authored_posts = posts.where(F.isnotnull("author_id"))
    repeat_author_posts = previous_posts.join(
        authored_posts.rows.select("author_id").distinct(), "author_id", "semi"
    )
    counted, incoming = (
        _explode_terms(df).select("term", "hour", "author_id")
        for df in (repeat_author_posts, authored_posts.rows)
    )
    return (
        incoming.subtract(counted)
        .groupBy("term", "hour")
        .agg(F.count("*").alias("authors"))
    )


def _compute_term_weights(
    usage: DataFrame, first_hour: int, rules: StoryDetectionConfig
) -> DataFrame:
    """Compute each term's ``weight`` and ``surges`` flag for each hour from ``first_hour`` onward."""
    lookback_window = (
        Window.partitionBy("term").orderBy("hour").rangeBetween(-rules.memory_hours, -1)
    )
    hourly_usage = usage.groupBy("term", "hour").agg(F.sum("authors").alias("authors"))
    with_baseline = hourly_usage.withColumn(
        "before", F.zeroifnull(F.sum("authors").over(lookback_window))
    )
    current_usage = with_baseline.where(F.col("hour") >= first_hour)
    totals = current_usage.where("term IS NULL").selectExpr(
        "hour", "authors AS all_now", "before AS all_before"
    )

    pooled_share = F.expr("(before + authors) / (all_before + all_now + 1)")

    def deviance(count_col: str, total_col: str) -> Column:
        return F.zeroifnull(
            2
            * F.col(count_col)
            * F.ln(F.try_divide(count_col, pooled_share * F.col(total_col)))
        )

    lift = F.expr("try_divide(authors, all_now) / ((before + 1) / (all_before + 1))")
    g_statistic = deviance("authors", "all_now") + deviance("before", "all_before")
    has_min_authors = F.col("authors") >= rules.least_authors
    is_surging = (
        has_min_authors
        & (lift >= rules.surge_factor)
        & (g_statistic >= rules.least_evidence)
    )
    idf = F.expr("ln((all_before + all_now + 2) / (before + authors + 1))")
    weight = idf * F.when(is_surging, 1 + F.ln(lift)).otherwise(1.0)
    # The totals are safe to broadcast: they have one row per hour that the batch spans.
    with_totals = current_usage.where("term IS NOT NULL").join(
        F.broadcast(totals), "hour"
    )
    return with_totals.select(
        "term", "hour", weight.alias("weight"), is_surging.alias("surges")
    )


def _vectorize(posts: DataFrame, weights: Stored) -> DataFrame:
    """Build each status's L2-normalized term ``vector``, with its highest-weighted surging term as ``lead``."""
    terms = posts.select(
        *POSITION_COLUMNS, "msg_time", "hour", F.explode("terms").alias("term")
    )
    return (
        lookup_join(terms, weights, ["term", "hour"])
        .groupBy(*POSITION_COLUMNS, "msg_time")
        .agg(
            F.collect_list(F.struct("term", "weight")).alias("vector"),
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
            F.max(F.when(F.col("surges"), F.struct("weight", "term")))["term"].alias(
                "lead"
            ),
        )
        .withColumn(
            "vector",
            F.expr(
                "transform(vector, entry -> struct(entry.term term, entry.weight / norm weight))"
            ),
        )
        .drop("norm")
    )


def _sum_term_weights(term_weights: DataFrame) -> DataFrame:
    return term_weights.groupBy("story_id", "term").agg(F.sum("weight").alias("weight"))


def _centroid_stats() -> list[Column]:
    """Return aggregate expressions for a centroid's L2 ``norm`` and maximum weight (``heaviest``)."""
    return [
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
        F.max("weight").alias("heaviest"),
    ]


def _build_candidate_stories(
    vectors: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Group statuses by lead term and return the resulting candidate stories and their centroids."""
    term_weights = vectors.where("lead IS NOT NULL").select(
        "lead", "msg_time", F.inline("vector")
    )
    by_story_term = term_weights.groupBy(
        F.concat_ws("/", F.lit(batch_id), "lead").alias("story_id"), "lead", "term"
    )
    centroids = materialize(
        by_story_term.agg(
            F.sum("weight").alias("weight"), F.min("msg_time").alias("since")
        )
    ).rows
    stories = centroids.groupBy("story_id", "lead").agg(
        F.min("since").alias("broke_at"), *_centroid_stats()
    )
    return stories, centroids.select("story_id", "term", "weight")


def _index_stories(stories: DataFrame, centroids: DataFrame) -> DataFrame:
    """Build an inverted index that maps each dominant centroid ``term`` to a single ``story``.

    Active stories take priority, then those with a higher maximum weight. A candidate story is dropped if its
    lead term does not map to it.
    """
    dominant_terms = centroids.join(stories, "story_id").where("2 * weight >= heaviest")
    priority = F.struct(F.isnull("lead"), "heaviest", "story_id")
    story = F.struct("story_id", "lead", "broke_at", "norm")
    term_index = dominant_terms.groupBy("term").agg(
        F.max_by(story, priority).alias("story")
    )
    has_lead_term = F.bool_or(F.expr("coalesce(story.lead, term) = term")).over(
        Window.partitionBy("story.story_id")
    )
    return term_index.withColumn("stands", has_lead_term).where("stands").drop("stands")


def _assign_to_stories(
    vectors: DataFrame,
    term_index: Stored,
    centroids: DataFrame,
    rules: StoryDetectionConfig,
) -> DataFrame:
    """Assign each status ``vector`` to the nearest story by cosine ``similarity``, if it meets the threshold.

    A status is compared only with the stories its terms map to, so the cost does not grow with the number of stories.
    """
    term_matches = lookup_join(
        vectors.withColumn("term", F.explode("vector.term")), term_index, ["term"]
    )
    candidate_pairs = (
        term_matches.where("story.broke_at <= msg_time")
        .select(*POSITION_COLUMNS, "msg_time", "vector", "story.*")
        .distinct()
    )
    term_weights = candidate_pairs.select("*", F.inline("vector")).withColumnRenamed(
        "weight", "own_weight"
    )
    similarity = F.sum(F.col("own_weight") * F.col("weight") / F.col("norm")).alias(
        "similarity"
    )
    scored_pairs = (
        term_weights.join(centroids, ["story_id", "term"])
        .groupBy(*candidate_pairs.columns)
        .agg(similarity)
    )
    best_matches = first_per_key(
        scored_pairs, POSITION_COLUMNS, [F.desc("similarity"), "story_id"]
    )
    assignments = best_matches.where(F.col("similarity") >= rules.least_similarity)
    return assignments.select(
        *POSITION_COLUMNS, "msg_time", "story_id", "broke_at", "similarity", "vector"
    )


class StoryTracker:
    """Maintains the state tables for story detection. Each batch writes only new or changed rows.

    ``open_posts`` buffers the current hour's statuses, ``usage`` holds recent incremental author counts per term and
    hour, ``members`` maps statuses to stories, and ``centroids`` has one row per story and term.
    A story is added to ``stories`` by the batch that detects it. It accepts no more statuses once it has been
    inactive for ``memory_hours``.
    """

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        rules: StoryDetectionConfig = StoryDetectionConfig(),
    ) -> None:
        self.rules = rules
        self.open_posts = VersionedTable(spark, f"{directory}/open_posts", POST_SCHEMA)
        self.usage = VersionedTable(spark, f"{directory}/usage", TERM_USAGE_SCHEMA)
        self.members = VersionedTable(spark, f"{directory}/members", MEMBER_SCHEMA)
        self.centroids = KeyedTable(
            spark, f"{directory}/centroids", ["story_id", "term"], CENTROID_SCHEMA
        )
        self.stories = KeyedTable(
            spark, f"{directory}/stories", ["story_id"], STORY_SCHEMA
        )

    def absorb(self, posts: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of posts. It builds on the previous batch's state, so retries are idempotent."""
        with temporary_tables():
            new_posts = materialize(
                posts, first_hour=F.min("hour"), last_hour=F.max("hour")
            )
            if (first_hour := new_posts.metrics["first_hour"]) is None:
                return
            cutoff_hour = first_hour - self.rules.memory_hours
            hour = F.col("hour")
            previous_posts = self.open_posts.read(batch_id - 1).where(
                hour >= first_hour
            )
            self.usage.add_and_forget(
                _count_new_authors(new_posts, previous_posts),
                batch_id,
                hour >= cutoff_hour,
            )
            self.open_posts.add_and_forget(
                new_posts.rows, batch_id, hour >= new_posts.metrics["last_hour"]
            )
            vectors = self._offer(new_posts.rows, previous_posts, first_hour, batch_id)

            is_active = period_index("last_seen", HOUR_SECONDS) >= cutoff_hour
            active_stories = self.stories.read(batch_id - 1).where(is_active)
            existing_centroids = self.centroids.read(batch_id - 1)
            candidate_stories, candidate_centroids = _build_candidate_stories(
                vectors, batch_id
            )
            centroids = existing_centroids.unionByName(candidate_centroids)
            term_index = materialize(
                _index_stories(
                    candidate_stories.unionByName(
                        active_stories, allowMissingColumns=True
                    ),
                    centroids,
                )
            )
            self.members.add(
                _assign_to_stories(vectors, term_index, centroids, self.rules), batch_id
            )
            self._grow(
                active_stories,
                existing_centroids,
                self.members.read_added_since(batch_id - 1),
                batch_id,
            )

    def _offer(
        self,
        posts: DataFrame,
        previous_posts: DataFrame,
        first_hour: int,
        batch_id: int,
    ) -> DataFrame:
        """Vectorize the new posts and any unassigned ``previous_posts`` that contain a currently surging term."""

        def compute_weights(candidate_posts: DataFrame) -> Stored:
            usage = join_null_safe(
                self.usage.read(batch_id),
                _explode_terms(candidate_posts).select("term").distinct(),
                ["term"],
                "semi",
            )
            return materialize(_compute_term_weights(usage, first_hour, self.rules))

        weights = compute_weights(posts)
        if not previous_posts.isEmpty():
            surging_posts = lookup_join(
                _explode_terms(previous_posts),
                weights.where(F.col("surges")),
                ["term", "hour"],
                "semi",
            ).drop("term")
            start_time = F.timestamp_seconds(F.lit(first_hour * HOUR_SECONDS))
            assigned = self.members.read(batch_id - 1).where(
                F.col("msg_time") >= start_time
            )
            posts = materialize(
                posts.unionByName(
                    surging_posts.distinct().join(
                        assigned, list(POSITION_COLUMNS), "anti"
                    )
                )
            ).rows
            weights = compute_weights(posts)
        return materialize(_vectorize(posts, weights)).rows

    def _grow(
        self,
        active_stories: DataFrame,
        existing_centroids: DataFrame,
        new_members: DataFrame,
        batch_id: int,
    ) -> None:
        """Upsert the changed centroid weights and summary rows of the stories that gained ``new_members``."""
        story_age_hours = (
            F.unix_seconds("msg_time") - F.unix_seconds("broke_at")
        ) / HOUR_SECONDS
        boosted_weight = F.col("weight") * (
            1 + self.rules.recency_gain * story_age_hours
        )
        weight_deltas = new_members.select("*", F.inline("vector")).select(
            "story_id", "term", boosted_weight.alias("weight")
        )
        previous_weights = existing_centroids.join(
            weight_deltas.select("story_id", "term").distinct(),
            ["story_id", "term"],
            "semi",
        )
        self.centroids.add(
            _sum_term_weights(weight_deltas.unionByName(previous_weights)), batch_id
        )

        story_stats = (
            new_members.selectExpr(
                "story_id",
                "broke_at",
                "msg_time AS last_seen",
                "1L AS statuses",
                "true AS grew",
            )
            .unionByName(
                active_stories.selectExpr(
                    "story_id", "broke_at", "last_seen", "statuses", "false AS grew"
                )
            )
            .groupBy("story_id", "broke_at")
            .agg(
                F.sum("statuses").alias("statuses"),
                *(F.max(name).alias(name) for name in ("last_seen", "grew")),
            )
        )
        updated_centroids = self.centroids.read(batch_id).join(
            new_members.select("story_id").distinct(), "story_id", "semi"
        )
        top_terms = top_k(
            updated_centroids,
            ["story_id"],
            [F.desc("weight"), "term"],
            self.rules.shown_terms,
        )
        display_terms = top_terms.groupBy("story_id").agg(
            collect_in_rank_order("term").alias("terms")
        )
        centroid_summaries = (
            updated_centroids.groupBy("story_id")
            .agg(*_centroid_stats())
            .join(display_terms, "story_id")
        )
        self.stories.add(
            story_stats.where("grew")
            .join(centroid_summaries, "story_id")
            .select(*active_stories.columns),
            batch_id,
        )


def run_story_detection(
    spark: SparkSession,
    topic: Topic,
    directory: str,
    stop_words: Collection[str],
    rules: StoryDetectionConfig = StoryDetectionConfig(),
    trigger_interval: str | None = None,
) -> StoryTracker:
    """Detect stories in ``topic`` and maintain the story and membership tables under ``directory/output``."""
    tracker = StoryTracker(spark, f"{directory}/output", rules)
    posts = _with_terms(
        parse_statuses(topic.stream(spark), "author_id", "hashtags"), stop_words
    )
    writers = {"stories": posts.writeStream.foreachBatch(tracker.absorb)}
    run_streams(spark, [topic], writers, f"{directory}/checkpoint", trigger_interval)
    return tracker


def stream_story_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic day by day and return each story's start time, last activity, status count and top terms."""
    directory = new_work_path(spark, "stories")
    replay = BatchedReplay(
        table_path(data_dir, "status_topic"), f"{directory}/replay", by_arrival_date
    )
    stories = run_story_detection(
        spark, replay, directory, read_stop_words(spark, data_dir)
    ).stories.read()
    return stories.select("story_id", "broke_at", "last_seen", "statuses", "terms")
