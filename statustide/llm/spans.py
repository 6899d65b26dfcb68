"""Column expressions for arrays of half-open spans, ``array<struct<start: bigint, end: bigint>>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statustide.functions.columns import ColumnOrName, as_column, let

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def span(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Build the half-open span ``[start, end)``."""
    return F.struct(
        as_column(start).cast("long").alias("start"),
        as_column(end).cast("long").alias("end"),
    )


def gaps(spans: ColumnOrName, length: ColumnOrName) -> Column:
    """Return the maximal uncovered intervals of ``[0, length)``. ``spans`` may be null, unsorted or overlapping.

    Starts and ends are sorted independently: no span covers the range from the n-th end to the (n + 1)-th start.
    """

    def find_gaps(span_array: Column) -> Column:
        gap_starts = F.array_prepend(
            F.sort_array(span_array["end"]), F.lit(0).cast("long")
        )
        gap_ends = F.array_append(
            F.sort_array(span_array["start"]), as_column(length).cast("long")
        )
        return F.filter(
            F.zip_with(gap_starts, gap_ends, span),
            lambda gap: gap["start"] < gap["end"],
        )

    return let(F.coalesce(spans, F.array().cast(SPANS_SCHEMA)), find_gaps)


def merge_spans(spans: ColumnOrName, length: ColumnOrName) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""
    return gaps(gaps(spans, length), length)


def total_length(spans: ColumnOrName) -> Column:
    """Sum the lengths of the spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def concat_slice(strings: Column, index_span: Column) -> Column:
    """Concatenate the elements of the array ``strings`` that fall within ``index_span``."""
    start = (index_span["start"] + 1).cast("int")
    length = (index_span["end"] - index_span["start"]).cast("int")
    return F.array_join(F.slice(strings, start, length), "")
