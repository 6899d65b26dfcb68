"""Streaming sources of topic records, backed by a Kafka broker or a replay of a recorded log."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide import files
from statustide.functions.time import DAY_SECONDS, period_index
from statustide.operators.ordered import sum_before, with_running_aggregates
from statustide.sources.messages import POSITION_COLUMNS
from statustide.sources.schema import RECORD
from statustide.sources.tables import repartition_small_table, table_path

# A function that adds an integer ``batch`` column to a log. Batches are replayed in ascending order.
Batching = Callable[[DataFrame], DataFrame]


class Topic(ABC):
    """A streaming source of records matching ``schema.RECORD``.

    A job on an unbounded (``endless``) topic runs until stopped. If ``drain`` is set, it instead processes the
    records available at startup and exits.
    """

    endless = False
    drain = False

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the records as a streaming DataFrame."""

    def advance(self, spark: SparkSession) -> bool:
        """Release the next recorded batch to the stream, and return whether there was one."""
        return False


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Reading it requires the ``spark-sql-kafka-0-10`` package.

    ``starting_offsets`` applies only to a job's first run; restarts resume from the checkpoint.
    """

    servers: str
    topic: str
    starting_offsets: str = "latest"
    records_per_trigger: int | None = None
    drain: bool = False

    endless = True

    def options(self) -> dict[str, str]:
        """Return the Kafka connector options."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            # A single account can skew a Kafka partition, so split its backlog across multiple tasks.
            "maxRecordsPerPartition": "250000",
        }
        if self.records_per_trigger:
            options["maxOffsetsPerTrigger"] = str(self.records_per_trigger)
        return options

    def stream(self, spark: SparkSession) -> DataFrame:
        return normalize_kafka_records(
            spark.readStream.format("kafka").options(**self.options()).load()
        )


def normalize_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match the recorded log schema."""
    return kafka_df.selectExpr(
        "offset AS msg_offset",
        "CAST(partition AS BIGINT) AS msg_partition",
        "topic",
        "timestamp AS msg_time",
        "CAST(key AS STRING) AS msg_key",
        "value AS msg_value",
    )


@dataclass(frozen=True)
class Backlog(Topic):
    """A recorded log replayed as a single micro-batch. A restart reads only newly added files."""

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        # The file source requires a directory or a glob; using a glob also supports a single-file path.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        records = spark.readStream.schema(RECORD).parquet(
            f"{parent}{separator}{{{name}}}"
        )
        return repartition_small_table(records, self.path, *POSITION_COLUMNS)


@dataclass(frozen=True)
class BatchedReplay(Topic):
    """A recorded log replayed one batch per trigger, up to and including ``last_batch`` if set.

    The log is staged once under ``folder``, partitioned by batch. Each batch is then moved in turn into the
    stream's input directory. A batch may contain any number of files, and reusing ``folder`` resumes the replay.
    """

    path: str
    folder: str
    batching: Batching
    last_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        if not self._staged(spark):
            records = repartition_small_table(
                spark.read.schema(RECORD).parquet(self.path),
                self.path,
                *POSITION_COLUMNS,
            )
            staging_dir = files.ManagedDirectory(spark, self.folder, "staged")
            self.batching(records).write.partitionBy("batch").parquet(staging_dir.path)
        files.make_directory(spark, self._inbox)
        return (
            spark.readStream.schema(RECORD)
            .option("recursiveFileLookup", True)
            .parquet(self._inbox)
        )

    def advance(self, spark: SparkSession) -> bool:
        batch_paths = files.glob(spark, f"{self._staged(spark)}/batch=*")
        pending_batches = {
            int(PurePosixPath(path).name.removeprefix("batch=")): path
            for path in batch_paths
        }
        if not pending_batches or (
            self.last_batch is not None and min(pending_batches) > self.last_batch
        ):
            return False
        files.rename(
            spark,
            pending_batches[min(pending_batches)],
            f"{self._inbox}/{min(pending_batches)}",
        )
        return True

    @property
    def _inbox(self) -> str:
        return f"{self.folder}/inbox"

    def _staged(self, spark: SparkSession) -> str | None:
        success_markers = files.glob(spark, f"{self.folder}/staged-*/_SUCCESS")
        return success_markers[0].removesuffix("/_SUCCESS") if success_markers else None


def by_arrival_date(records: DataFrame) -> DataFrame:
    """Assign one batch per UTC date of ``msg_time``, numbered in days since the Unix epoch."""
    return records.withColumn("batch", period_index("msg_time", DAY_SECONDS))


def last_date_apart(records: DataFrame) -> DataFrame:
    """Assign records from the latest UTC date of ``msg_time`` to batch 1 and all earlier records to batch 0."""
    batched_df = by_arrival_date(records)
    last_date = batched_df.agg(F.max("batch")).scalar()
    return batched_df.withColumn("batch", (F.col("batch") == last_date).cast("int"))


def batch_by_record_count(batch_size: int) -> Batching:
    """Return a function that batches ``batch_size`` records in arrival order, simulating a per-trigger rate limit."""

    def assign_batches(records: DataFrame) -> DataFrame:
        indexed_df = with_running_aggregates(
            records, [], ["msg_time", *POSITION_COLUMNS], batch=sum_before(F.lit(1))
        )
        return indexed_df.withColumn("batch", F.floor(F.col("batch") / batch_size))

    return assign_batches


def recorded_topic(data_dir: str, name: str = "status_topic") -> Backlog:
    """Return a ``Backlog`` source for the recorded topic log in ``data_dir``."""
    return Backlog(table_path(data_dir, name))
