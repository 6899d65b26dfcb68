"""Hashtag adoption: how hashtags spread between accounts through mentions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.functions.columns import distinct_ids, distinct_texts
from statustide.functions.time import corrected_epoch_millis, is_misdated
from statustide.sources.archive import read_statuses


def measure_adoption(statuses: DataFrame) -> DataFrame:
    """Count each hashtag's ``authors``, the accounts ``exposed`` to it, and the ``adopters`` among those exposed.

    An account is exposed when another account mentions it in a status with a hashtag it has not yet used.
    It adopts the hashtag by using it later; ``average_delay`` is the mean time to adoption, in milliseconds.
    For ``misdated`` statuses, the capture time is used as the posting time.
    """
    account_ids = F.array_union(F.array("author_id"), distinct_ids("mention_ids"))
    events = (
        statuses.where("author_id IS NOT NULL")
        .withColumn("posted_at", corrected_epoch_millis("created_at", "captured_at"))
        .withColumn("hashtag", F.explode(distinct_texts("hashtags")))
        .withColumn("account_id", F.explode(account_ids))
    )
    # Compute first use and first exposure in one aggregation to avoid a self-join on hashtag.
    account_stats = events.groupBy("hashtag", "account_id").agg(
        F.min(F.expr("IF(account_id = author_id, posted_at, NULL)")).alias("used_at"),
        F.min(F.expr("IF(account_id != author_id, posted_at, NULL)")).alias(
            "exposed_at"
        ),
        F.count_if(
            F.expr("account_id = author_id") & is_misdated("created_at", "captured_at")
        ).alias("misdated"),
    )
    is_adopter = F.col("exposed_at") < F.col("used_at")
    exposed_count = F.count_if(is_adopter | F.col("used_at").isNull())
    return account_stats.groupBy("hashtag").agg(
        F.count("used_at").alias("authors"),
        exposed_count.alias("exposed"),
        F.count_if(is_adopter).alias("adopters"),
        F.try_divide(F.count_if(is_adopter), exposed_count).alias("adoption_rate"),
        F.avg(F.when(is_adopter, F.try_subtract("used_at", "exposed_at"))).alias(
            "average_delay"
        ),
        F.sum("misdated").alias("misdated"),
    )


def hashtag_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often accounts adopt a hashtag after being mentioned in a status that uses it."""
    return measure_adoption(read_statuses(spark, data_dir))
