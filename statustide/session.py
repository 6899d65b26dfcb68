"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Iterative jobs and micro-batches run the same plans repeatedly. These settings let them reuse the codegen cache, even
# across the sessions cloned by streaming queries. They can only be set before the session starts.
_CODEGEN_CACHE_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that neither the cluster nor the caller has configured."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def build_session(
    app_name: str = "statustide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, defaulting its time zone to UTC.

    Master, memory and ``spark.checkpoint.dir`` come from the cluster. The library also works with any other session.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_CODEGEN_CACHE_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    defaults = {"spark.sql.session.timeZone": "UTC"}
    if spark.sparkContext.master.startswith("local"):
        # Streaming queries open a state store per shuffle partition; the default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
