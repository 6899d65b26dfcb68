"""Frequent pair mining over baskets of items, such as the hashtags of a status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statustide.operators.joins import lookup_join
from statustide.operators.stored import materialize

ITEMS_PER_LANE = 256


def find_frequent_pairs(
    baskets: DataFrame, items_col: str, min_support: int
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_support`` baskets; ``items_col`` holds arrays of distinct items.

    Returns ``item_a`` < ``item_b``, the pair count ``together``, each item's support in ``baskets_a`` and
    ``baskets_b``, and the number of non-empty ``baskets``.

    Before generating pairs, identical baskets are deduplicated into weighted rows and items below
    ``min_support`` are pruned. Very large baskets are salted across several tasks.
    """
    itemsets = baskets.select(F.sort_array(items_col).alias("items")).where(
        F.size("items") > 0
    )
    weighted_baskets = materialize(
        itemsets.groupBy("items").agg(F.count("*").alias("copies")),
        baskets=F.sum("copies"),
    )
    basket_items = weighted_baskets.rows.select(
        F.unhex(F.sha2(F.to_json("items"), 256)).alias("basket"),
        F.ceil(F.size("items") / ITEMS_PER_LANE).cast("int").alias("lanes"),
        "copies",
        "items",
    ).select("basket", "lanes", "copies", F.explode("items").alias("item"))
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.sum("copies").alias("support"))
        .where(F.col("support") >= min_support)
    )

    salted_baskets = (
        lookup_join(basket_items, materialize(frequent_items), ["item"], size="support")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        .groupBy("basket", "copies", "lanes", "lane")
        .agg(F.sort_array(F.collect_list(F.struct("item", "support"))).alias("kept"))
    )
    pairs = (
        salted_baskets.select("*", F.posexplode("kept").alias("position", "a"))
        .where(F.col("position") % F.col("lanes") == F.col("lane"))
        .select(
            "copies",
            "a",
            F.explode(F.slice("kept", F.col("position") + 2, F.size("kept"))).alias(
                "b"
            ),
        )
    )
    return (
        pairs.groupBy(
            F.col("a.item").alias("item_a"),
            F.col("b.item").alias("item_b"),
            F.col("a.support").alias("baskets_a"),
            F.col("b.support").alias("baskets_b"),
        )
        .agg(F.sum("copies").alias("together"))
        .where(F.col("together") >= min_support)
        .withColumn(
            "baskets", F.lit(weighted_baskets.metrics["baskets"]).cast("bigint")
        )
    )
