"""Intermediate results materialized to shared storage.

A materialized table is computed once however many plans read it, truncates lineage in iterative jobs, survives
executor loss, and has a known size for deciding whether to broadcast it.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from statustide import files
from statustide.functions.columns import ColumnOrName

_temporary_folders: ContextVar[list[files.ManagedDirectory] | None] = ContextVar(
    "temporary_tables", default=None
)


@dataclass(frozen=True)
class Stored:
    """A Parquet table with an upper bound on its size in bytes and its aggregate metrics."""

    rows: DataFrame
    size: int
    metrics: dict[str, Any] = field(default_factory=dict)
    scratch: files.ManagedDirectory | None = None

    def select(self, *columns: ColumnOrName) -> "Stored":
        """Select or rename columns, preserving the size bound."""
        return replace(self, rows=self.rows.select(*columns), scratch=None)

    def where(self, condition: Column) -> "Stored":
        """Filter rows, preserving the size bound."""
        return replace(self, rows=self.rows.where(condition), scratch=None)

    def release(self) -> None:
        """Delete an intermediate table's files. The table must not be read afterwards."""
        if self.scratch:
            self.scratch.remove()


def materialize(
    rows: DataFrame,
    path: str | None = None,
    replacing: Stored | None = None,
    **metrics: Column
) -> Stored:
    """Write ``rows`` to Parquet, read them back and compute the aggregates in ``metrics``.

    ``path`` must not exist yet. If omitted, the table is stored under ``spark.checkpoint.dir`` until the application
    exits. ``replacing`` is the previous iteration's table, which is released once the new one is written.
    """
    spark = rows.sparkSession
    scratch = (
        None
        if path
        else files.ManagedDirectory(
            spark, files.get_checkpoint_root(spark), "intermediate"
        )
    )
    path = path or scratch.path
    if scratch and _temporary_folders.get() is not None:
        _temporary_folders.get().append(scratch)
    rows.write.parquet(path)
    if scratch:
        scratch.remove_at_exit()
    if replacing:
        replacing.release()
    materialized = spark.read.schema(rows.schema).parquet(path)
    # An Observation would avoid this scan, but it leaves the session unserializable, which breaks MLlib models.
    metric_values = (
        dict(zip(metrics, materialized.agg(*metrics.values()).first()))
        if metrics
        else {}
    )
    return Stored(materialized, files.usage(spark, path).size, metric_values, scratch)


def open_stored(spark: SparkSession, path: str) -> Stored:
    """Load a table that an earlier run materialized at ``path``."""
    return Stored(spark.read.parquet(path), files.usage(spark, path).size)


@dataclass(frozen=True)
class TemporaryTables:
    """The intermediate tables materialized within a ``temporary_tables`` scope."""

    folders: list[files.ManagedDirectory]
    outer: list[files.ManagedDirectory] | None

    def keep(self, table: Stored) -> Stored:
        """Exclude ``table`` from this scope's cleanup and transfer it to the enclosing scope, if any."""
        self.folders.remove(table.scratch)
        if self.outer is not None:
            self.outer.append(table.scratch)
        return table


@contextmanager
def temporary_tables() -> Iterator[TemporaryTables]:
    """Delete this scope's intermediate tables on exit, so that long-running jobs do not leak storage."""
    tables = TemporaryTables([], _temporary_folders.get())
    token = _temporary_folders.set(tables.folders)
    try:
        yield tables
    finally:
        _temporary_folders.reset(token)
        for folder in tables.folders:
            folder.remove()
