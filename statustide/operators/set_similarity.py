"""Exact Jaccard self-join using prefix, size and position filters (Bayardo et al., WWW 2007; Xiao et al., WWW 2008).

Members are sorted by ascending frequency. A rare member pairs all size-compatible sets that contain it, so overlap on
rare members is counted directly. A common member yields a candidate pair only if it could be their first shared member,
which requires a long enough suffix in both sets. The resulting bound on the partner's size is part of the join key, so
the few members found in nearly every set only pair sets that could meet the threshold on those members alone. Overlap
on common members is computed only for candidates that can still reach the threshold.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statustide.operators.joins import lookup_join
from statustide.operators.ordered import sum_after, sum_before, with_running_aggregates
from statustide.operators.stored import materialize

SETS_PER_TILE = 2000
# Members that appear in more than this many sets are treated as common.
RARE_DEGREE = 256
_BAND_RATIO = 1.25


def _band(size: Column) -> Column:
    return F.floor(F.log(_BAND_RATIO, size))


def _meetings(placed: DataFrame, least_jaccard: Fraction, least_size: int) -> DataFrame:
    """Generate candidate (``small``, ``large``) pairs, one row per matching member. Long posting lists are tiled."""
    numerator, denominator = least_jaccard.as_integer_ratio()
    size = F.col("size")
    # Largest partner size for which this member and its suffix could still meet the threshold.
    max_partner_size = F.expr(
        f"(after + 1) * {numerator + denominator} DIV {numerator} - size"
    )
    num_tiles = F.ceil(F.col("degree") / SETS_PER_TILE)
    is_rare = F.col("degree") <= RARE_DEGREE

    def build_set_struct(side: str, max_size: Column) -> Column:
        return F.struct("size", "set", max_size.alias("reach"), "common").alias(side)

    def build_join_side(
        side: str, other_side: str, min_size: Column, max_size: Column
    ) -> DataFrame:
        return placed.where(~is_rare & (min_size <= max_size)).select(
            "member",
            _band(size).alias(f"{side}_band"),
            F.explode(F.sequence(_band(min_size), _band(max_size))).alias(
                f"{other_side}_band"
            ),
            F.pmod(F.xxhash64("set"), num_tiles).alias(f"{side}_tile"),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias(f"{other_side}_tile"),
            build_set_struct(side, max_partner_size),
        )

    min_partner_size = F.greatest(
        F.lit(least_size), F.ceil(size * numerator / denominator)
    )
    small = build_join_side("small", "large", size, max_partner_size)
    large = build_join_side(
        "large", "small", min_partner_size, F.least(size, max_partner_size)
    )
    common_pairs = small.join(
        large, ["member", "small_band", "large_band", "small_tile", "large_tile"]
    )
    rare = placed.where(is_rare).select(
        "member",
        build_set_struct("small", F.expr(f"size * {denominator} DIV {numerator}")),
    )
    rare_pairs = rare.join(rare.toDF("member", "large"), "member").selectExpr(
        "small", "large", "true AS is_rare"
    )
    return rare_pairs.union(common_pairs.selectExpr("small", "large", "false"))


def find_similar_sets(
    memberships: DataFrame, least_jaccard: Fraction, least_size: int = 1
) -> DataFrame:
    """Return all pairs ``set_a`` < ``set_b`` with ``jaccard`` >= ``least_jaccard`` and their ``shared`` member count.

    ``memberships`` must have distinct rows of ``set`` and ``member``. Sets smaller than ``least_size`` are excluded.
    """
    numerator, denominator = least_jaccard.as_integer_ratio()
    members = materialize(memberships).rows
    degrees = materialize(members.groupBy("member").agg(F.count("*").alias("degree")))
    with_degrees = lookup_join(members, degrees, ["member"], size="degree")
    is_common = (F.col("degree") > RARE_DEGREE).cast("int")
    aggregates = {
        "before": sum_before(F.lit(1)),
        "after": sum_after(F.lit(1)),
        "common": sum_after(is_common),
    }
    ordered = with_running_aggregates(
        with_degrees, ["set"], ["degree", "member"], **aggregates
    ).withColumns(
        {"size": F.expr("before + 1 + after"), "common": F.col("common") + is_common}
    )
    postings = materialize(
        ordered.drop("before").where(
            (F.col("size") >= least_size) & (F.col("degree") > 1)
        )
    ).rows

    def meets_threshold(overlap_sql: str) -> Column:
        return (
            F.expr(overlap_sql) * (numerator + denominator)
            >= F.col("sizes") * numerator
        )

    candidates = materialize(
        _meetings(postings, least_jaccard, least_size)
        .where(
            "small < large AND large.size <= small.reach AND small.size <= large.reach"
        )
        .groupBy(
            "small.set",
            F.expr("large.set AS other"),
            F.expr("small.size + large.size AS sizes"),
        )
        .agg(
            F.count_if("is_rare").alias("rare"),
            F.max(F.least("small.common", "large.common")).alias("possible"),
        )
        .where(meets_threshold("rare + possible"))
    )
    common = postings.where(F.col("degree") > RARE_DEGREE).select("set", "member")
    common_overlap = (
        lookup_join(
            common,
            candidates.where(F.col("possible") > 0).select("set", "other"),
            ["set"],
        )
        .join(common.toDF("other", "member"), ["other", "member"])
        .groupBy("set", "other")
        .agg(F.count("*").alias("common"))
    )
    return (
        candidates.rows.join(common_overlap, ["set", "other"], "left")
        .withColumn("shared", F.expr("rare + zeroifnull(common)"))
        .where(meets_threshold("shared"))
        .selectExpr(
            "least(set, other) AS set_a",
            "greatest(set, other) AS set_b",
            "shared",
            "shared / (sizes - shared) jaccard",
        )
    )
