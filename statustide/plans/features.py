"""The six core features. Each takes flattened statuses and supports both batch and streaming DataFrames."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statustide.functions.columns import ColumnOrName
from statustide.functions.engagement import (
    LIVE_THRESHOLDS,
    Thresholds,
    additive_engagement_metrics,
    engagement_measures,
)
from statustide.functions.text import bigrams, content_words
from statustide.functions.vectors import build_hashing_tf


@dataclass(frozen=True)
class WindowConfig:
    """Settings for event-time windows aligned to the Unix epoch: tumbling by default, sliding if ``slide`` is set.

    In append and update mode a window is finalized, and its state evicted, once event time has passed its end by
    ``watermark``. Without a watermark, or in complete mode, windows stay open and late statuses are included.
    """

    size: str = "1 hour"
    watermark: str | None = "1 hour"
    slide: str | None = None

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate by window and ``keys``, with ``window_start`` and ``window_end`` as the first columns."""
        if self.watermark and df.isStreaming:
            df = df.withWatermark("event_time", self.watermark)
        grouped = df.groupBy(F.window("event_time", self.size, self.slide), *keys).agg(
            *aggregates
        )
        bounds = ("window.start AS window_start", "window.end AS window_end")
        return grouped.selectExpr(*bounds, "* EXCEPT (window)")


HOURLY = WindowConfig()
HOURLY_NO_WATERMARK = WindowConfig(watermark=None)


def term_vectors(statuses: DataFrame, stop_words: Collection[str] = ()) -> DataFrame:
    """Return each status's ``id``, ``text``, ``words`` and sparse vector of hashed term frequencies, ``features``."""
    words = content_words("text", stop_words).alias("words")
    return build_hashing_tf().transform(
        statuses.select(F.col("status_id").alias("id"), "text", words)
    )


def engagement(
    statuses: DataFrame,
    windows: WindowConfig = HOURLY,
    thresholds: Thresholds = LIVE_THRESHOLDS,
) -> DataFrame:
    """Compute the eleven engagement measures per window and language."""
    sums = (
        F.sum(metric).alias(name)
        for name, metric in additive_engagement_metrics(thresholds).items()
    )
    totals = windows.aggregate(statuses, ["lang"], *sums)
    return totals.select("window_start", "window_end", "lang", *engagement_measures())


def _count_items(
    statuses: DataFrame,
    windows: WindowConfig,
    items: ColumnOrName,
    item_col: str,
    count_col: str,
) -> DataFrame:
    exploded = statuses.select("event_time", "lang", F.explode(items).alias(item_col))
    return windows.aggregate(
        exploded, ["lang", item_col], F.count(item_col).alias(count_col)
    )


def hashtag_counts(statuses: DataFrame, windows: WindowConfig = HOURLY) -> DataFrame:
    """Count each hashtag, without normalization, per window and language. Null hashtags yield a row with count 0."""
    return _count_items(statuses, windows, "hashtags", "hashtag", "count_hashtag")


def word_counts(
    statuses: DataFrame,
    windows: WindowConfig = HOURLY,
    stop_words: Collection[str] = (),
) -> DataFrame:
    """Count occurrences of each word per window and language."""
    return _count_items(
        statuses,
        windows,
        content_words("text", stop_words),
        "word_token",
        "count_words",
    )


def mention_counts(statuses: DataFrame, windows: WindowConfig = HOURLY) -> DataFrame:
    """Count mentions of each screen name per window and language. Null names yield a row with count 0."""
    return _count_items(statuses, windows, "mentions", "mention", "count_mentions")


def location_bigrams(
    profiles: DataFrame, stop_words: Collection[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the word bigrams of each non-null ``location`` as ``ngrams``, along with the columns in ``keep``."""
    with_location = profiles.where("location IS NOT NULL")
    return with_location.select(
        *keep, bigrams(content_words("location", stop_words)).alias("ngrams")
    )
