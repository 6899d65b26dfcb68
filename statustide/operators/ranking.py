"""Top-k and first-row selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statustide.functions.columns import ColumnOrName


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order``, with a 1-based ``rank`` column.

    For ``k`` up to 1000, Spark pushes the limit into the map tasks, so even a skewed group shuffles at most
    ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group sorted by ``order``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .where(F.col("_position") == 1)
        .drop("_position")
    )
