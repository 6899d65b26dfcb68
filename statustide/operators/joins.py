"""Equi-joins that handle key skew on the large side."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statustide.operators.stored import Stored
from statustide.session import session_settings, get_shuffle_partitions

BROADCAST_BYTES = 10 * 2**20
ROWS_PER_SALT = 100_000
HOT_KEY_LIMIT = 1000
SALT_COLUMN = "_salt"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def fits_broadcast(table: Stored) -> bool:
    """Return whether the table is small enough to broadcast and the session has broadcast joins enabled."""
    threshold = table.rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return table.size <= BROADCAST_BYTES and not threshold.startswith("-")


@dataclass(frozen=True)
class HotKeys:
    """Salt counts for the most frequent join keys, indexed by key hash.

    Any other key has at most ``ROWS_PER_SALT`` rows or ``1 / HOT_KEY_LIMIT`` of all rows, and is joined
    unsalted. ``column`` names the salt column.
    """

    keys: Sequence[str]
    salts: dict[int, int]
    column: str = SALT_COLUMN

    @classmethod
    def find(
        cls, sizes: DataFrame, keys: Sequence[str], size: str, column: str = SALT_COLUMN
    ) -> "HotKeys":
        """Detect hot keys from the per-key row counts in the ``size`` column of ``sizes``."""
        skewed_keys = sizes.where(F.col(size) > ROWS_PER_SALT).select(
            F.xxhash64(*keys), size
        )
        row_counts = dict(skewed_keys.orderBy(F.desc(size)).take(HOT_KEY_LIMIT))
        max_salts = 4 * get_shuffle_partitions(sizes.sparkSession)
        rows_per_salt = max(
            ROWS_PER_SALT, max(row_counts.values(), default=0) / max_salts
        )
        return cls(
            keys,
            {key: ceil(count / rows_per_salt) for key, count in row_counts.items()},
            column,
        )

    @property
    def join_keys(self) -> list[str]:
        """The join keys, including the salt column if there are any hot keys."""
        return [*self.keys, self.column] if self.salts else list(self.keys)

    def _salt_count(self) -> Column:
        # Build a SQL string so that all literals reach the JVM in one call instead of one call each.
        key_hash = f"xxhash64({', '.join(f'`{name}`' for name in self.keys)})"
        hashes = ", ".join(f"{value}L" for value in self.salts)
        counts = ", ".join(map(str, self.salts.values()))
        return F.expr(
            f"IF({key_hash} IN ({hashes}), map_from_arrays(array({hashes}), array({counts}))[{key_hash}], 1)"
        )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row a salt by hashing its contents, which keeps task retries deterministic."""
        if not self.salts:
            return rows
        return rows.withColumn(
            self.column, F.pmod(F.hash(*rows.columns), self._salt_count())
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        if not self.salts:
            return rows
        return rows.withColumn(
            self.column, F.explode(F.sequence(F.lit(0), self._salt_count() - 1))
        )


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a table of any size with few rows per key, using null-safe equality.

    Hot keys are salted. ``size`` names a column of ``table`` with the approximate number of fact rows per key.
    If it is omitted, the counts are computed from ``facts`` first.
    """
    hot_keys = (
        HotKeys.find(table, keys, size)
        if size
        else HotKeys.find(facts.groupBy(*keys).count(), keys, "count")
    )
    return join_null_safe(
        hot_keys.scatter(facts), hot_keys.replicate(table), hot_keys.join_keys, how
    ).drop(SALT_COLUMN)


def lookup_join(
    facts: DataFrame,
    table: Stored,
    keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Use a null-safe broadcast join if ``table`` can be broadcast, otherwise fall back to ``salted_join``."""
    if fits_broadcast(table):
        return join_null_safe(facts, F.broadcast(table.rows), keys, how)
    return salted_join(facts, table.rows, keys, how, size)


@contextmanager
def laid_out(table: Stored, key: str) -> Iterator[DataFrame]:
    """Cache a table partitioned and sorted by ``key`` to avoid reshuffling it in every micro-batch."""
    spark = table.rows.sparkSession
    # Disable AQE: only a static plan exposes its output partitioning to downstream joins.
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        cached = (
            table.rows.repartition(get_shuffle_partitions(spark), key)
            .sortWithinPartitions(key)
            .persist()
        )
    try:
        yield cached.hint("merge")
    finally:
        cached.unpersist()
