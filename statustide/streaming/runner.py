"""Run a job's streaming queries concurrently."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from statustide import files
from statustide.session import session_settings, get_unset_defaults
from statustide.sinks.versioned import KeyedTable
from statustide.sinks.writers import to_table
from statustide.sources.topics import Topic

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# For queries that emit nothing when only the watermark advances: the next non-empty batch evicts their state.
NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# No job chains stateful operators. Disabling chaining makes Spark filter late records by the current batch's
# watermark instead of the previous one, so a closed window can never be reopened.
_SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

# State keyed by word, account or status outgrows the executor heap; RocksDB keeps it on local disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system the default manager spawns several processes for every checkpoint file rename.
_FILESYSTEM_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}


def run_streams(
    spark: SparkSession,
    topics: Sequence[Topic],
    writers: Mapping[str, DataStreamWriter],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    settings: Mapping[str, str] | None = None,
    small_state: bool = False,
) -> None:
    """Run one query per writer over ``topics``, each checkpointed under its name in ``checkpoint_dir``.

    Each query consumes the topic independently, so per-trigger limits apply per query and a slow query does not
    block the others. Returns once a replay finishes, a broker topic is drained, or a query on a broker topic is
    stopped. If any query fails, all are stopped and the error is raised. State is kept in RocksDB unless
    ``small_state`` is set or the session already configures a state store provider.
    """
    default_settings = {
        **({} if small_state else _ROCKSDB_STATE_SETTINGS),
        **(
            _FILESYSTEM_CHECKPOINT_SETTINGS
            if files.is_local(spark, checkpoint_dir)
            else {}
        ),
    }
    drain = all(topic.drain for topic in topics)
    trigger = (
        {"availableNow": True}
        if drain
        else {"processingTime": trigger_interval or "0 seconds"}
    )
    queries: list[StreamingQuery] = []
    try:
        # A streaming query copies the session config when it starts.
        with session_settings(
            spark,
            {
                **get_unset_defaults(spark, default_settings),
                **_SINGLE_WATERMARK_SETTINGS,
                **(settings or {}),
            },
        ):
            for name, writer in writers.items():
                checkpoint = f"{checkpoint_dir}/{name}"
                queries.append(
                    writer.trigger(**trigger).start(
                        queryName=checkpoint, checkpointLocation=checkpoint
                    )
                )
        if drain:
            _await_all_terminations(queries)
        elif any(topic.endless for topic in topics):
            _await_any_termination(queries)
        else:
            _replay_batches(spark, topics, queries)
    finally:
        for query in queries:
            query.stop()


def _await_any_termination(queries: Sequence[StreamingQuery]) -> None:
    while not any(query.awaitTermination(timeout=1) for query in queries):
        continue


def _await_all_terminations(queries: Sequence[StreamingQuery]) -> None:
    while queries:
        queries = [query for query in queries if not query.awaitTermination(timeout=1)]


def _replay_batches(
    spark: SparkSession, topics: Sequence[Topic], queries: Sequence[StreamingQuery]
) -> None:
    has_new_data = [True]
    while any(has_new_data):
        for query in queries:
            query.processAllAvailable()
        has_new_data = [topic.advance(spark) for topic in topics]


def run_streaming_upsert(
    topic: Topic,
    df: DataFrame,
    keys: Sequence[str],
    directory: str,
    trigger_interval: str | None = None,
    small_state: bool = False,
) -> KeyedTable:
    """Run a streaming aggregation and upsert each micro-batch's updated rows into ``directory/output``."""
    spark = df.sparkSession
    table = KeyedTable(spark, f"{directory}/output", keys)
    writers = {"upserts": to_table(df, "update", table)}
    run_streams(
        spark,
        [topic],
        writers,
        f"{directory}/checkpoint",
        trigger_interval,
        NO_EMPTY_BATCHES,
        small_state,
    )
    return table
