"""Running aggregates and exact medians over groups of any size.

A regular window processes each group in one task. Here rows are range-partitioned into blocks of similar size,
so a large group spans many blocks. Windows run within each block, and only block totals are exchanged.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statustide.functions.columns import ColumnOrName
from statustide.operators.joins import join_null_safe
from statustide.operators.stored import materialize


class RunningAggregate(NamedTuple):
    """An aggregate over the preceding or following rows, with a function to merge partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    direction: Callable[[ColumnOrName], Column]

    def over(
        self, value: ColumnOrName, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> Column:
        """Aggregate ``value`` over the preceding or following rows in a window partitioned by ``keys``."""
        window = Window.partitionBy(*keys).orderBy(*map(self.direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _add_null_safe(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum the group's preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(value, F.sum, _add_null_safe, F.asc)


def sum_after(value: ColumnOrName) -> RunningAggregate:
    """Sum the group's following rows, defaulting to 0 if there are none."""
    return RunningAggregate(value, F.sum, _add_null_safe, F.desc)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum of the group's preceding rows. Equivalent to ``lag`` for monotonically increasing values."""
    return RunningAggregate(value, F.max, F.greatest, F.asc)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Take the minimum of the group's following rows. Equivalent to ``lead`` for monotonically increasing values."""
    return RunningAggregate(value, F.min, F.least, F.desc)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns. ``order`` is ascending and must be unique within each group."""
    blocks = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    ).rows
    block_keys = [*keys, "_block"]
    carry_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}

    totals = blocks.groupBy(*block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in carry_aggs.items())
    )
    carryover = totals.select(
        *block_keys,
        *(
            agg.over(name, keys, ["_block"]).alias(name)
            for name, agg in carry_aggs.items()
        ),
        F.count("*").over(Window.partitionBy(*keys)).alias("_pieces"),
    )
    # Each block was written as one file. If there is only one, Spark prunes the carryover from the plan.
    num_blocks = len(blocks.inputFiles())
    # Safe to broadcast: only a block's first and last groups can span blocks, giving at most two rows per block.
    boundary_carryover = F.broadcast(
        carryover.where(F.lit(num_blocks > 1) & (F.col("_pieces") > 1)).drop("_pieces")
    )

    merged = {
        name: agg.merge(
            agg.over(agg.value, block_keys, order), F.col(f"_carried_{name}")
        )
        for name, agg in aggregates.items()
    }
    # Partition by ID to get one task per block; hash partitioning would put some blocks in the same task.
    partitioned = blocks.repartitionById(max(1, num_blocks), "_block")
    return (
        join_null_safe(partitioned, boundary_carryover, block_keys, "left")
        .withColumns(merged)
        .drop("_block", *carry_aggs)
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, weight: ColumnOrName | None = None
) -> DataFrame:
    """Compute each group's exact ``median`` of non-null values, averaging the middle two for an even count.

    ``weight`` is an optional frequency weight and must be positive. Groups with only null values are omitted.
    """
    frequency = F.count("*") if weight is None else F.sum(weight)
    histogram = (
        rows.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(frequency.alias("times"))
    )
    cumulative = with_running_aggregates(
        histogram, keys, [value], below=sum_before("times"), above=sum_after("times")
    )
    is_median = F.abs(F.col("below") - F.col("above")) <= F.col("times")
    return cumulative.where(is_median).groupBy(*keys).agg(F.avg(value).alias("median"))
