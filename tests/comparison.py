"""Helpers for collecting small results and comparing DataFrames with DuckDB results over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from statustide.equivalent_sql import with_shared_relations

TABLES = (
    "status_topic",
    "status_archive",
    "deletion_topic",
    "sentiment_labels",
    "language_names",
    "stop_words",
)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples in ascending order, nulls first. Timestamps are timezone-aware."""
    collected = _to_tuples(df.select(*columns or "*").toArrow())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a self-contained SQL query over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def fetch_duckdb_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a SQL query that may reference the library's shared relations."""
    return _to_tuples(run_duckdb_query(data_dir, with_shared_relations(query)))


def _type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    return (
        f"list<{_type_name(arrow_type.value_type)}>"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    table_rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        table_rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    actual_columns, expected_columns = (
        [(f.name, _type_name(f.type)) for f in table.schema] for table in tables
    )
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    actual_rows, expected_rows = map(_sorted_rows, tables)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
