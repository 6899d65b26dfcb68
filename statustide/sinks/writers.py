"""Stream writers for use with ``run_streams``, and readers for their output."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from statustide.sinks.versioned import VersionedTable

# Standard CSV in UTC. Nulls are written as empty fields and empty strings as "", so the two stay distinct.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_JSON_UTC_OPTIONS = {"timeZone": "UTC"}


def to_console(rows: DataFrame, mode: str, num_rows: int = 20) -> DataStreamWriter:
    """Print up to ``num_rows`` untruncated rows per micro-batch, without collecting the whole batch to the driver."""

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        # A plain limit would skip partitions and leave their state stale. Sorting first forces a scan of all of them.
        batch.orderBy(F.monotonically_increasing_id()).show(num_rows, truncate=False)

    return rows.writeStream.outputMode(mode).foreachBatch(show_batch)


def to_table(rows: DataFrame, mode: str, table: VersionedTable) -> DataStreamWriter:
    """Commit each micro-batch exactly once, overwriting ``table`` in complete mode and adding to it otherwise."""
    table.schema = rows.schema
    return rows.writeStream.outputMode(mode).foreachBatch(
        table.replace if mode == "complete" else table.add
    )


def to_change_log(rows: DataFrame, change_log: VersionedTable) -> DataStreamWriter:
    """Append each micro-batch's updated rows to ``change_log`` exactly once, with the batch ID in ``batch``."""

    def with_batch_id(changes: DataFrame, batch_id: int) -> DataFrame:
        return changes.withColumn("batch", F.lit(batch_id).cast("bigint"))

    change_log.schema = with_batch_id(rows, 0).schema
    writer = rows.writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda changes, batch_id: change_log.add(
            with_batch_id(changes, batch_id), batch_id
        )
    )


def get_latest_changes(change_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key from the output of ``to_change_log``, with its number of ``updates``."""
    value_cols = [name for name in change_log.columns if name not in (*keys, "batch")]
    latest = F.max_by(F.struct(*value_cols), "batch").alias("newest")
    return (
        change_log.groupBy(*keys)
        .agg(latest, F.count("*").alias("updates"))
        .select(*keys, "newest.*", "updates")
    )


def to_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Append each row exactly once to a Parquet directory that downstream streams can use as a source."""
    return (
        rows.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )


def to_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Append each row exactly once to a CSV directory; windowed results are written when the window closes."""
    return (
        rows.writeStream.format("csv")
        .partitionBy(*partition_by)
        .options(path=path, **_CSV_DIALECT)
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read the output of ``to_csv`` losslessly."""
    read_schema = StructType(
        sorted(schema, key=lambda field: field.name in partition_by)
    )
    # The parser maps unquoted empty fields to nullValue, so a random sentinel ensures only those are read as null.
    options = {"multiLine": "true", "nullValue": uuid.uuid4().hex, **_CSV_DIALECT}
    return (
        spark.read.schema(read_schema)
        .options(**options)
        .csv(path)
        .select(*schema.names)
    )


def encode_messages(windowed_rows: DataFrame) -> DataFrame:
    """Serialize the rows of any windowed feature as a JSON ``key`` (the window start) and a JSON ``value``."""
    return windowed_rows.select(
        F.to_json(
            F.struct(F.col("window_start").alias("start")), _JSON_UTC_OPTIONS
        ).alias("key"),
        F.to_json(F.struct("*"), _JSON_UTC_OPTIONS).alias("value"),
    )


def to_kafka(
    messages: DataFrame, bootstrap_servers: str, topic: str
) -> DataStreamWriter:
    """Publish messages for updated rows to a Kafka topic with at-least-once delivery."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    return messages.writeStream.outputMode("update").format("kafka").options(**options)
