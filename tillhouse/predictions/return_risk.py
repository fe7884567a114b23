"""Predict at the time of sale whether an item will be returned."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import null_to_false, null_to_zero
from tillhouse.functions.shop import has_status
from tillhouse.functions.times import timestamp_lit
from tillhouse.operators.joins import lookup
from tillhouse.predictions.logistic import fit_logistic_regression
from tillhouse.session import checkpoint_frame

AGE_BUCKET_BOUNDS = (25, 30, 45, 60)

# Smoothing pseudo-count: at this many items, a category's own return rate and the global rate weigh equally.
PRIOR_ITEMS = 20


def predict_return_risk(
    items: DataFrame, products: DataFrame, users: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the return `probability` of each delivered item sold on or after `cutoff`, alongside `was_returned`.

    The features are the category's return rate, the price bucket and the customer's age bucket. All have low
    cardinality, so one pass aggregates the training data into a few weighted rows and the fit iterates only over those.
    """
    delivered_df = items.where(F.col("status").isin("Complete", "Returned"))
    categorized_df = lookup(
        delivered_df, products.select("product_id", "category"), "product_id"
    )
    age_flags = {
        f"under_{bound}": null_to_false(F.col("age") < bound).cast("int")
        for bound in AGE_BUCKET_BOUNDS
    }
    sales_df = lookup(
        categorized_df, users.select("user_id", "age"), "user_id"
    ).withColumns(
        {
            "was_returned": has_status("Returned"),
            "price_class": F.floor(F.log2("sale_price")),
            **age_flags,
        }
    )
    is_training = F.col("created_at") < timestamp_lit(cutoff)
    grouped_sales = sales_df.where(is_training).groupBy(
        "category", "price_class", *age_flags, "was_returned"
    )
    counts_df = checkpoint_frame(grouped_sales.count())

    sold_count = null_to_zero(F.sum("count"))
    returned_count = null_to_zero(F.sum(F.when(F.col("was_returned"), F.col("count"))))
    global_rate = counts_df.agg((returned_count + 1) / (sold_count + 2)).first()[0]
    rates_df = counts_df.groupBy("category").agg(
        (
            (returned_count + PRIOR_ITEMS * global_rate) / (sold_count + PRIOR_ITEMS)
        ).alias("share")
    )

    return_rate = F.coalesce("share", F.lit(global_rate))
    price_features = [
        null_to_zero("price_class"),
        F.col("price_class").isNull().cast("int"),
    ]
    features = [
        F.log(return_rate / (1 - return_rate)),
        *price_features,
        *map(F.col, age_flags),
    ]
    training_df = lookup(counts_df, rates_df, "category", nulls_match=True)
    probability = fit_logistic_regression(
        training_df, features, "was_returned", "count"
    )
    scoring_df = lookup(
        sales_df.where(~is_training), rates_df, "category", nulls_match=True
    )
    return scoring_df.select(
        "order_item_id", "was_returned", probability.alias("probability")
    )
