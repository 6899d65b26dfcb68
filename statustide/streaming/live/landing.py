"""Topic ingestion: parse each record once and route it to the status table or the quarantine table.

The tables are the ``area=statuses`` and ``area=quarantine`` partitions of one directory, each subpartitioned by
arrival date. A single commit covers both, so no record can be lost between them or written to both.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.time import event_time, utc_date
from statustide.sinks.writers import to_parquet
from statustide.sources.messages import POSITION_COLUMNS, STATUS_PATHS, decode_statuses
from statustide.sources.schema import RECORD
from statustide.sources.topics import Topic, recorded_topic
from statustide.streaming.runner import run_streams

_RECORD_COLUMNS = (*POSITION_COLUMNS, "msg_time", "arrival_date", "outcome")


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``area``, keeping status columns for valid records and raw bytes for quarantined ones."""
    outcome = (
        F.when(F.zeroifnull(F.length("msg_value")) == 0, "empty")
        .when(~F.col("well_formed"), "malformed")
        .when(F.col("payload").isNull(), "no_payload")
        .when(F.col("text").isNull(), "no_text")
        .when(F.col("created_at").isNull(), "no_time")
        .otherwise("landed")
    )
    classified_df = decode_statuses(records).withColumns(
        {"outcome": outcome, "arrival_date": utc_date("msg_time")}
    )
    return classified_df.selectExpr(
        *_RECORD_COLUMNS,
        "IF(outcome = 'landed', 'statuses', 'quarantine') AS area",
        "IF(outcome = 'landed', NULL, msg_value) AS msg_value",
        *(f"IF(outcome = 'landed', {name}, NULL) AS {name}" for name in STATUS_PATHS),
    )


def run_landing(
    spark: SparkSession,
    topic: Topic,
    directory: str,
    trigger_interval: str | None = None,
) -> None:
    """Append each record of ``topic`` exactly once to one of the two tables under ``directory/output``."""
    writer = to_parquet(
        classify_records(topic.stream(spark)),
        f"{directory}/output",
        ["area", "arrival_date"],
    )
    run_streams(
        spark, [topic], {"landing": writer}, f"{directory}/checkpoint", trigger_interval
    )


def _read_area(
    spark: SparkSession, directory: str, area: str, streaming: bool = False
) -> DataFrame:
    schema = classify_records(spark.createDataFrame([], RECORD)).schema
    reader = spark.readStream if streaming else spark.read
    return (
        reader.schema(schema)
        .parquet(f"{directory}/output")
        .where(F.col("area") == area)
    )


def read_landed_statuses(
    spark: SparkSession, directory: str, streaming: bool = False
) -> DataFrame:
    """Read the landed statuses as a batch or streaming DataFrame, with the schema that all features expect."""
    statuses = _read_area(spark, directory, "statuses", streaming).select(
        *_RECORD_COLUMNS, *STATUS_PATHS
    )
    return statuses.withColumn("event_time", event_time("created_at"))


def read_quarantined_records(spark: SparkSession, directory: str) -> DataFrame:
    """Read the quarantined records, with their raw bytes and the rejection reason in ``outcome``."""
    return _read_area(spark, directory, "quarantine").select(
        *_RECORD_COLUMNS, "msg_value"
    )


def status_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded topic and count the stored records by arrival date and outcome."""
    directory = new_work_path(spark, "landing")
    run_landing(spark, recorded_topic(data_dir), directory)
    ingested_df = read_landed_statuses(spark, directory).unionByName(
        read_quarantined_records(spark, directory), allowMissingColumns=True
    )
    return ingested_df.groupBy("arrival_date", "outcome").agg(
        F.count("*").alias("records"),
        F.min("msg_time").alias("first_arrival"),
        F.max("msg_time").alias("last_arrival"),
    )
