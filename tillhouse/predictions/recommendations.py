"""Top-k product recommendations per customer.

A product's score is the probability that it is the customer's next purchase: the customer's affinity for its category
times the product's share of that category's buyers. Affinity is the customer's category distribution, smoothed toward
the global distribution.

Candidate generation avoids a cross join of customers and products. Products rank the same within a category for every
customer, so the best unpurchased products are at the top of a few best-seller lists: the overall list and those of the
categories the customer has purchased from. Reading each list to a depth of k plus the customer's purchases on that
list yields the exact top k.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.shop import is_not_cancelled
from tillhouse.functions.times import timestamp_lit
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import (
    PrecedingSum,
    find_hot_keys,
    with_window_measures,
)
from tillhouse.session import checkpoint_frame

_OVERALL_LIST = "overall"
_RANKS_PER_BLOCK = 4096
_SALTED_RANKS = 64

# Bounds on the prior strength: the weight of the global category distribution, as a pseudo-count of purchases.
_LEAST_PRIOR, _GREATEST_PRIOR = 0.5, 1000.0


def recommend_products(
    items: DataFrame, products: DataFrame, cutoff: datetime, top_k: int = 10
) -> DataFrame:
    """Return each customer's `top_k` products by `rec_rank`, from those only other customers bought before `cutoff`."""
    interactions_df = (
        items.where(is_not_cancelled() & (F.col("created_at") < timestamp_lit(cutoff)))
        .select("user_id", "product_id")
        .dropna()
    )
    catalog_df = products.select(
        "product_id", F.concat_ws(":", F.lit("category"), "category").alias("list")
    )
    purchases_df = checkpoint_frame(
        lookup(interactions_df.distinct(), catalog_df, "product_id", "inner")
    )
    list_purchases_df = purchases_df.withColumn(
        "list", F.explode(F.array("list", F.lit(_OVERALL_LIST)))
    )

    best_sellers_df = checkpoint_frame(_rank_best_sellers(list_purchases_df))
    user_counts_df = list_purchases_df.groupBy("user_id", "list").agg(
        F.count("*").alias("owned")
    )
    user_counts_df = checkpoint_frame(
        user_counts_df.withColumn(
            "all_owned", F.max("owned").over(Window.partitionBy("user_id"))
        )
    )
    prior_strength = _estimate_prior_strength(user_counts_df, best_sellers_df)

    candidates_df = _join_ranked_products(
        _explode_candidate_ranks(user_counts_df, top_k), best_sellers_df
    )
    user_affinity = F.when(
        F.col("list") != _OVERALL_LIST, F.col("owned") * F.col("list_share")
    ).otherwise(0.0)
    score = (user_affinity + prior_strength * F.col("overall_share")) / (
        F.col("all_owned") + prior_strength
    )
    scored_df = candidates_df.select("user_id", "product_id", score.alias("score"))

    unpurchased_df = (
        union_all(
            [
                scored_df,
                purchases_df.select(
                    "user_id", "product_id", F.lit(True).alias("is_bought")
                ),
            ]
        )
        .groupBy("user_id", "product_id")
        .agg(F.when(F.count("is_bought") == 0, F.max("score")).alias("score"))
        .dropna()
    )
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    )
    return unpurchased_df.select(
        "user_id", rank.alias("rec_rank"), "product_id", "score"
    ).where(F.col("rec_rank") <= top_k)


def _explode_candidate_ranks(user_counts_df: DataFrame, top_k: int) -> DataFrame:
    """Return one row per customer, list and candidate rank (`place`).

    Ranks are repartitioned in blocks so that high-volume customers such as resellers don't cause skew.
    """
    max_rank = F.col("owned") + (top_k - 1)
    block_start = F.col("first_place")
    blocks_df = user_counts_df.withColumn(
        "first_place",
        F.explode(F.sequence(F.lit(0), max_rank, F.lit(_RANKS_PER_BLOCK))),
    )
    block_ranks = F.sequence(
        block_start, F.least(block_start + (_RANKS_PER_BLOCK - 1), max_rank)
    )
    return blocks_df.repartition("user_id", "first_place").withColumn(
        "place", F.explode(block_ranks)
    )


def _join_ranked_products(ranks_df: DataFrame, best_sellers_df: DataFrame) -> DataFrame:
    """Join candidate ranks to products. Every customer reads the top ranks, so those hot keys are salted."""
    num_partitions = int(ranks_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(F.col("place") < _SALTED_RANKS, num_partitions).otherwise(1)
    salted_df = best_sellers_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return ranks_df.withColumn("salt", F.pmod(F.hash("user_id"), num_salts)).join(
        salted_df, ["list", "place", "salt"]
    )


def _rank_best_sellers(list_purchases_df: DataFrame) -> DataFrame:
    """Return each product's zero-based rank (`place`) and buyer share on its category list and the overall list."""
    buyer_counts_df = list_purchases_df.groupBy("list", "product_id").agg(
        F.count("*").alias("buyers")
    )
    buyer_counts_df = checkpoint_frame(
        buyer_counts_df.withColumns({"fewest": -F.col("buyers"), "one": F.lit(1)})
    )
    hot_keys = find_hot_keys(buyer_counts_df, "list")
    ranked_df = with_window_measures(
        buyer_counts_df,
        "list",
        ["fewest", "product_id"],
        {"place": PrecedingSum("one")},
        hot_keys,
    )
    totals_df = buyer_counts_df.groupBy("list").agg(
        F.sum("buyers").alias("list_buyers")
    )
    shares_df = lookup(ranked_df, totals_df, "list").withColumn(
        "list_share", F.col("buyers") / F.col("list_buyers")
    )
    # The overall list has the most buyers, so a product's minimum share is its overall share.
    overall_share = (
        F.min("list_share")
        .over(Window.partitionBy("product_id"))
        .alias("overall_share")
    )
    return shares_df.select("list", "place", "product_id", "list_share", overall_share)


def _estimate_prior_strength(
    user_counts_df: DataFrame, best_sellers_df: DataFrame
) -> float:
    """Estimate the prior strength from how much more often than chance a customer's purchases share a category.

    This is the method-of-moments estimate for a Dirichlet prior. All customers, including resellers, have equal weight.
    """
    is_category_list = F.col("list") != _OVERALL_LIST
    list_count = F.col("owned")
    total_count = F.col("all_owned")
    match_rate_sum = F.sum(
        F.when(
            is_category_list,
            list_count / total_count * (list_count - 1) / (total_count - 1),
        )
    )
    observed_match_rate = (
        user_counts_df.where(total_count > 1)
        .agg(F.try_divide(match_rate_sum, F.count_if(~is_category_list)))
        .first()[0]
    )
    category_shares_df = (
        best_sellers_df.where(is_category_list)
        .groupBy("list")
        .agg(F.sum("overall_share").alias("share"))
    )
    expected_match_rate = category_shares_df.agg(F.sum(F.col("share") ** 2)).first()[0]
    if observed_match_rate is None or observed_match_rate <= expected_match_rate:
        return _GREATEST_PRIOR
    return min(
        max(
            (1 - observed_match_rate) / (observed_match_rate - expected_match_rate),
            _LEAST_PRIOR,
        ),
        _GREATEST_PRIOR,
    )
