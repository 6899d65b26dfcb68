"""General-purpose helpers for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it.

    Spark does not eliminate common subexpressions in array lambdas, so a tokenizer would otherwise run per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def distinct_texts(texts: ColumnOrName) -> Column:
    """Return the distinct non-null, non-empty strings in an array, or an empty array for null input."""
    return F.coalesce(F.array_except(texts, F.array(F.lit(""), F.lit(None))), F.array())


def distinct_ids(ids: ColumnOrName) -> Column:
    """Return the distinct non-null elements of an array, or an empty array for null input."""
    return F.coalesce(
        F.array_except(ids, F.array(F.lit(None).cast("string"))), F.array()
    )


def with_null_sentinel(items: ColumnOrName) -> Column:
    """Prepend a null sentinel. After explode and count, the null group gives the row count in the same pass."""
    return F.concat(F.array(F.lit(None).cast("string")), items)


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate pre-counted rows to the non-null value with the highest count, breaking ties by smallest value."""
    value = as_column(value)
    sort_key = F.struct((-as_column(count)).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def most_frequent_or_null(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Like ``most_frequent``, but return null on a tie."""
    value = as_column(value)
    largest_mode = F.max(
        F.when(value.isNotNull(), F.struct(count, value.alias("value")))
    )["value"]
    return F.when(most_frequent(value, count) == largest_mode, largest_mode)


def collect_in_rank_order(value: str) -> Column:
    """Collect non-null values into an array ordered by rank. Intended for the small groups returned by ``top_k``."""
    return F.sort_array(
        F.collect_list(F.when(F.col(value).isNotNull(), F.struct("rank", value)))
    )[value]


def log_count(count: ColumnOrName) -> Column:
    """Return ln(1 + count), treating null and negative counts as 0."""
    return F.log1p(F.greatest(count, F.lit(0)))
