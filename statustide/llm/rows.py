"""Helpers for adding result columns and for keying rows whose ids may be null or duplicated."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names.

    The struct is emitted by a generator so that filter pushdown cannot make Spark evaluate it twice.
    """
    temp_col = unique_column_name()
    with_struct = df.select("*", F.explode(F.array(struct)).alias(temp_col))
    return with_struct.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def document_key(identifier: str, text: str) -> Column:
    """Build the key that identifies and orders documents: the id (nulls last), then a hash of the text."""
    return F.struct(
        F.isnull(identifier).alias("unnamed"),
        F.col(identifier).alias("id"),
        F.xxhash64(text).alias("variant"),
    )


def deduplicate_documents(
    documents: DataFrame, identifier: str, text: str, key_col: str
) -> DataFrame:
    """Deterministically keep one row per ``document_key``, adding the key as ``key_col``."""
    tiebreaker = F.to_json(
        F.struct(*(quoted_column(name) for name in documents.columns if name != text))
    )
    row_number_col = unique_column_name()
    keyed = documents.withColumn(key_col, document_key(identifier, text))
    # Make the key's fields nullable, as in materialized tables, so a join on the key can reuse this partitioning.
    keyed = keyed.withColumn(
        key_col, F.col(key_col).cast(keyed.schema[key_col].dataType.simpleString())
    )
    # Spark also applies the row number limit within each task, which drops duplicates before the shuffle.
    ranked = keyed.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
    )
    return ranked.where(F.col(row_number_col) == 1).drop(row_number_col)
