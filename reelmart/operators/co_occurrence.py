"""Count item co-occurrences across baskets, avoiding pair explosion in very large baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelmart.operators.joins import join_null_safe

LARGE_BASKET_THRESHOLD = 64


def find_frequent_pairs(
    basket_items: DataFrame, size_threshold: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return pairs `item_a < item_b` sharing two or more baskets, with the exact count `baskets`.

    `basket_items` must have distinct, non-null (`basket`, `item`) rows and a `size` column with
    the basket's item count. It is scanned several times, so materialize it first.

    Uses prefix filtering, as in set-similarity joins: each item is excluded from pair generation
    in its largest basket above `size_threshold`. A pair loses at most one shared basket this way,
    so any pair sharing two is still generated, and a lookup adds the excluded basket back. A very
    large basket therefore generates no candidate pairs, while counts remain exact.
    """
    basket_items = basket_items.where(col("size") > 1)
    basket_sort_key = struct("size", "basket")
    large_basket_items = basket_items.where(col("size") > size_threshold).select(
        "item", basket_sort_key.alias("aside")
    )
    if large_basket_items.isEmpty():
        return _count_pairs(basket_items, size_threshold).where(col("baskets") >= 2)
    exclusions = large_basket_items.groupBy("item").agg(F.max("aside").alias("aside"))

    prefix_items = basket_items.where(col("size") <= size_threshold).unionByName(
        join_null_safe(
            large_basket_items, exclusions, ["item", "aside"], "left_anti"
        ).select("item", "aside.*")
    )
    pairs = _count_pairs(prefix_items, size_threshold)

    # If a shared basket was excluded, it must be the smaller of the two items' excluded baskets.
    for side in ("a", "b"):
        side_exclusions = exclusions.toDF(f"item_{side}", f"aside_{side}")
        pairs = join_null_safe(pairs, side_exclusions, [f"item_{side}"], "left")
    excluded_basket = least("aside_a", "aside_b")
    other_item = when(excluded_basket == col("aside_a"), col("item_b")).otherwise(
        col("item_a")
    )
    probes = pairs.withColumns({"aside": excluded_basket, "item": other_item})
    joined = probes.join(
        large_basket_items.withColumn("found", lit(1)), ["item", "aside"], "left"
    )

    total = col("baskets") + coalesce("found", lit(0))
    return joined.select("item_a", "item_b", total.alias("baskets")).where(
        col("baskets") >= 2
    )


def _count_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count item pairs with a self-join, salting large baskets into blocks to limit skew."""
    num_blocks = ceil(col("size") / block_size)
    left = basket_items.select(
        "basket",
        pmod(xxhash64("item"), num_blocks).alias("block"),
        col("item").alias("item_a"),
    )
    right = basket_items.select(
        "basket",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        col("item").alias("item_b"),
    )
    pairs = left.join(right, ["basket", "block"]).where(col("item_a") < col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))
