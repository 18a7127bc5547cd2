"""Exact frequent item pair mining using prefix filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.storage.scratch import materialise


def frequent_pairs(
    basket_items: DataFrame, min_support: int = 2, tile_size: int = 500
) -> DataFrame:
    """Find the `item` pairs `a` < `b` that co-occur in at least `min_support` values of `basket`.

    Returns the basket count for the pair (`shared`), for each item (`baskets_a`, `baskets_b`),
    and overall (`baskets`).

    To avoid generating every pair, each item is first removed from its largest basket. Two items
    that share two baskets still co-occur in the smaller one, while a huge basket, such as a
    crawler's, retains only the items that also appear in larger ones. The removed occurrences are
    then added back with one lookup per candidate pair.
    """
    if min_support < 2:
        raise ValueError("at_least must be 2 or more")
    basket_items = materialise(
        basket_items.select("basket", "item").distinct(), "members"
    )
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    with_sizes = lookup(basket_items, basket_sizes, ["basket"], "inner")
    item_stats = with_sizes.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.max(F.struct("size", "basket")).alias("largest"),
    )
    item_stats = materialise(
        item_stats.filter(F.col("baskets") >= min_support), "items"
    )
    pruned = lookup(with_sizes, item_stats, ["item"], "inner").filter(
        "basket != largest.basket"
    )

    pairs = _count_cooccurrences(pruned, tile_size)
    for side in ("a", "b"):
        pairs = lookup(
            pairs, item_stats.toDF(side, f"baskets_{side}", f"largest_{side}"), [side]
        )

    # The larger of the two removed baskets cannot contain both items, so probe only the smaller.
    probes = pairs.selectExpr(
        "*",
        "least(largest_a, largest_b).basket AS basket",
        "if(largest_a < largest_b, b, a) AS item",
    )
    probed = lookup(
        probes, basket_items.withColumn("held", F.lit(1)), ["basket", "item"]
    )
    support = F.expr("meetings + coalesce(held, 0)").alias("shared")
    total_baskets = basket_sizes.agg(F.count("*")).scalar().alias("baskets")
    pair_counts = probed.select(
        "a", "b", support, "baskets_a", "baskets_b", total_baskets
    )
    return pair_counts.filter(F.col("shared") >= min_support)


def _count_cooccurrences(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Count the baskets containing each item pair, salting large baskets across tasks."""
    num_tiles = F.ceil(F.col("size") / tile_size)
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile")
    item_tile = F.pmod(F.xxhash64("item"), num_tiles).alias("tile")
    left = basket_items.select("basket", F.col("item").alias("a"), all_tiles)
    right = basket_items.select("basket", F.col("item").alias("b"), item_tile)
    pairs = left.join(right.hint("merge"), ["basket", "tile"]).filter("a < b")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("meetings"))
