"""Engagement flags and aggregate metrics for statuses."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from statustide.functions.columns import ColumnOrName, as_column
from statustide.functions.text import character_length, word_length


def flag(condition: ColumnOrName) -> Column:
    """Cast ``condition`` to 1 (true) or 0 (false), preserving nulls."""
    return as_column(condition).cast("int")


@dataclass(frozen=True)
class Thresholds:
    """Minimum counts for flagging a status as positive, viral or influenced."""

    favorites: int
    retweets: int
    followers: int

    def positive(self, favorite_count: ColumnOrName = "favorite_count") -> Column:
        """Flag statuses that meet the favorites threshold."""
        return flag(as_column(favorite_count) >= self.favorites)

    def viral(self, retweet_count: ColumnOrName = "retweet_count") -> Column:
        """Flag statuses that meet the retweets threshold."""
        return flag(as_column(retweet_count) >= self.retweets)

    def influenced(self, followers_count: ColumnOrName = "followers_count") -> Column:
        """Flag statuses whose author meets the followers threshold."""
        return flag(as_column(followers_count) >= self.followers)


# The report uses stricter thresholds than the live features.
LIVE_THRESHOLDS = Thresholds(favorites=10, retweets=50, followers=3000)
REPORT_THRESHOLDS = Thresholds(favorites=50, retweets=100, followers=3000)
THRESHOLD_PROFILES = {"live": LIVE_THRESHOLDS, "report": REPORT_THRESHOLDS}

# Status columns required by the metrics, in addition to the text.
ENGAGEMENT_INPUTS = (
    "status_id",
    "favorite_count",
    "retweet_count",
    "retweet",
    "followers_count",
    "friends_count",
    "statuses_count",
    "verified",
)

# Metrics in output order. Averages map to their number of decimal places (rounded half to even).
MEASURE_DECIMALS = {
    "average_word": 3,
    "average_character": 3,
    "count_tweet": None,
    "average_friends": 2,
    "average_status": 2,
    "positive_tweet": None,
    "viral_tweet": None,
    "influenced_tweet": None,
    "verified_tweet": None,
    "retweet": None,
    "personal_tweet": None,
}


def additive_engagement_metrics(thresholds: Thresholds) -> dict[str, Column]:
    """Return additive per-status metrics whose sums can be rolled up to a coarser grain."""
    metrics = {
        "average_word": word_length("text"),
        "average_character": character_length("text"),
        "count_tweet": flag(F.col("status_id").isNotNull()),
        "average_friends": F.col("friends_count"),
        "average_status": F.col("statuses_count"),
        "positive_tweet": thresholds.positive(),
        "viral_tweet": thresholds.viral(),
        "influenced_tweet": thresholds.influenced(),
        "verified_tweet": flag("verified"),
        "retweet": flag("retweet"),
        "personal_tweet": flag(~F.col("retweet")),
    }
    sum_inputs = {f"{name}_sum": value for name, value in metrics.items()}
    non_null_flags = {
        f"{name}_known": flag(metrics[name].isNotNull())
        for name in metrics
        if MEASURE_DECIMALS[name]
    }
    return sum_inputs | non_null_flags


def engagement_measures() -> list[Column]:
    """Compute the final metrics from summed ``additive_engagement_metrics`` columns, which must keep their names."""
    return [
        (
            F.bround(F.try_divide(f"{name}_sum", f"{name}_known"), decimals).alias(name)
            if decimals
            else F.col(f"{name}_sum").alias(name)
        )
        for name, decimals in MEASURE_DECIMALS.items()
    ]
