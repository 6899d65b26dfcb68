"""A forecast of hourly status volume per language."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statustide.functions.time import HOUR_SECONDS, period_index
from statustide.operators.stored import materialize
from statustide.sources.archive import read_statuses

# A language's own daily seasonality outweighs the global profile once its history exceeds this many statuses.
GLOBAL_SEASONALITY_WEIGHT = 5000


def forecast_last_day(statuses: DataFrame, history_days: int = 6) -> DataFrame:
    """Forecast hourly volume for the last event date from earlier days, alongside actual and previous-day counts.

    The forecast distributes a language's mean daily volume over the hours using a weighted average of its own
    and the global seasonality. This shrinkage avoids overfitting to noise in low-volume languages.
    """
    hourly = statuses.groupBy(
        "lang", period_index("event_time", HOUR_SECONDS).alias("hour")
    ).count()
    counts = materialize(hourly, last_hour=F.max("hour"))
    first_target_hour = (counts.metrics["last_hour"] or 0) // 24 * 24
    recent_counts = counts.rows.select(
        "lang",
        "count",
        F.pmod("hour", F.lit(24)).alias("hour_of_day"),
        F.floor((F.col("hour") - first_target_hour) / 24).alias("day"),
    ).where(F.col("day") >= -history_days)
    hour_spine = (
        recent_counts.select("lang")
        .distinct()
        .selectExpr("lang", "explode(sequence(0L, 23L)) AS hour_of_day")
    )
    day_filters = {"actual": "day = 0", "day_before": "day = -1", "history": "day < 0"}
    hourly_totals = (
        recent_counts.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("lang", "hour_of_day")
        .agg(
            *(
                F.sum(F.expr(f"IF({condition}, count, 0)")).alias(name)
                for name, condition in day_filters.items()
            )
        )
        .withColumn("lang_history", F.sum("history").over(Window.partitionBy("lang")))
        .where("lang_history > 0")
    )
    hour_window = Window.partitionBy("hour_of_day")
    global_seasonality = F.sum("history").over(hour_window) / F.sum(
        "lang_history"
    ).over(hour_window)
    seasonality = (
        F.col("history") + GLOBAL_SEASONALITY_WEIGHT * global_seasonality
    ) / (F.col("lang_history") + GLOBAL_SEASONALITY_WEIGHT)
    return hourly_totals.select(
        "lang",
        F.timestamp_seconds(
            (F.col("hour_of_day") + first_target_hour) * HOUR_SECONDS
        ).alias("window_start"),
        "actual",
        "day_before",
        (seasonality * F.col("lang_history") / history_days).alias("forecast"),
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the hourly volume of the archive's last day from the previous six days."""
    return forecast_last_day(read_statuses(spark, data_dir))
