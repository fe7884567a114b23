"""Find item pairs that co-occur in at least two baskets, without a full self-join of every basket.

This uses the prefix filter from set-similarity joins. With each item's baskets ordered by size, two items that
share two baskets must share one that is the largest of neither. Each item's largest basket is therefore excluded
from candidate generation and looked up afterwards for the candidate pairs only. A basket far larger than all
others generates no candidates, nor does an item that was bought once, and all counts remain exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns, null_to_zero
from tillhouse.operators.joins import lookup
from tillhouse.session import checkpoint_frame

ITEMS_PER_BLOCK = 256


def find_frequent_pairs(
    basket_items_df: DataFrame, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` with `shared` >= 2 baskets, given distinct (`basket`, `item`) rows.

    `baskets_a` and `baskets_b` are the basket counts of each item. `basket_items_df` is read several times, so it
    should be materialized.
    """
    with_size_df = lookup(
        basket_items_df,
        basket_items_df.groupBy("basket").agg(F.count("*").alias("size")),
        "basket",
    )
    item_stats_df = with_size_df.groupBy("item").agg(
        *alias_columns(baskets=F.count("*"), largest=F.max(F.struct("size", "basket")))
    )
    prefix_df = checkpoint_frame(
        lookup(with_size_df, item_stats_df, "item").where(
            F.col("basket") != F.col("largest.basket")
        )
    )

    candidates_df = (
        _generate_basket_pairs(prefix_df, items_per_block)
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b", "basket", "item")
        .agg(F.count("*").alias("shared"))
    )
    probed_df = lookup(
        candidates_df,
        basket_items_df.withColumn("_holds", F.lit(1)),
        ["basket", "item"],
    )
    pair_counts_df = probed_df.withColumn(
        "shared", F.col("shared") + null_to_zero("_holds")
    )
    return pair_counts_df.where(F.col("shared") >= 2).select(
        "item_a", "item_b", "shared", "baskets_a", "baskets_b"
    )


def _generate_basket_pairs(prefix_df: DataFrame, items_per_block: int) -> DataFrame:
    """Return each pair once per basket, with the excluded `basket` it may also share and the `item` to look up in it.

    The self-join is salted by splitting baskets into blocks, which spreads a large basket across many tasks.
    """
    num_blocks = F.ceil(F.col("size") / items_per_block)
    left_df = prefix_df.select(
        "basket",
        *alias_columns(
            block=F.explode(F.sequence(F.lit(0).cast("bigint"), num_blocks - 1)),
            item_a="item",
            baskets_a="baskets",
            largest_a="largest",
        ),
    )
    right_df = prefix_df.select(
        "basket",
        *alias_columns(
            block=F.pmod(F.xxhash64("item"), num_blocks),
            item_b="item",
            baskets_b="baskets",
            largest_b="largest",
        ),
    )
    pairs_df = left_df.join(right_df, ["basket", "block"]).where(
        F.col("item_a") < F.col("item_b")
    )
    # Only the smaller of the two largest baskets can contain both items, and it is already known to contain one.
    probe_item = F.when(
        F.col("largest_a") <= F.col("largest_b"), F.col("item_b")
    ).otherwise(F.col("item_a"))
    probe_basket = F.least("largest_a", "largest_b")["basket"]
    return pairs_df.select(
        "item_a",
        "item_b",
        "baskets_a",
        "baskets_b",
        *alias_columns(basket=probe_basket, item=probe_item),
    )
