"""Readers for the Parquet tables in a data directory. Each table is a single file or a directory of files."""

from pyspark.sql import DataFrame, Row, SparkSession

from statustide import files
from statustide.sources.messages import POSITION_COLUMNS, parse_notices
from statustide.sources.schema import RECORD

LOOKUP_ROW_LIMIT = 100_000
_SPLIT_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_small_table(
    rows: DataFrame, path: str, *partition_keys: str
) -> DataFrame:
    """Repartition ``rows`` across all cores if the input splits at ``path`` would leave most of them idle.

    Use this before expensive per-row work. A table large enough to utilize the cluster is never shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    file_stats = files.usage(rows.sparkSession, path)
    if 2 * max(file_stats.files, file_stats.size // _SPLIT_BYTES) >= parallelism:
        return rows
    return rows.repartition(parallelism, *partition_keys)


def read_log(
    spark: SparkSession, data_dir: str, name: str = "status_topic"
) -> DataFrame:
    """Read a recorded topic log, repartitioning it for parallel parsing if it is small."""
    path = table_path(data_dir, name)
    return repartition_small_table(
        spark.read.schema(RECORD).parquet(path), path, *POSITION_COLUMNS
    )


def read_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the notices in the recorded deletion log."""
    return parse_notices(read_log(spark, data_dir, "deletion_topic"))


def _read_lookup(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> list[Row]:
    rows = (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .take(LOOKUP_ROW_LIMIT + 1)
    )
    if len(rows) > LOOKUP_ROW_LIMIT:
        raise ValueError(
            f"{name} is a fixed lookup list and may hold at most {LOOKUP_ROW_LIMIT} rows"
        )
    return rows


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Read the ``stop_words`` table as a sorted list."""
    return sorted(
        row.word for row in _read_lookup(spark, data_dir, "stop_words", "word string")
    )


def read_language_names(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Read the ``language_names`` table as a mapping from language code to name."""
    return dict(
        sorted(
            _read_lookup(
                spark, data_dir, "language_names", "lang string, language_name string"
            )
        )
    )
