"""Mergeable sketches with bounded memory usage."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statustide.functions.columns import ColumnOrName

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%. Nearly exact at low cardinalities.
SKETCH_BITS = 14


def distinct_sketch(text: ColumnOrName) -> Column:
    """Aggregate non-null strings into a HyperLogLog sketch for ``hll_union_agg`` and ``hll_sketch_estimate``."""
    # The sketch ignores empty strings, so add a prefix to make sure they are counted.
    return F.hll_sketch_agg(F.concat(F.lit("="), text), SKETCH_BITS)
