"""Product analytics: return rates, price changes and market basket analysis."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import percentage
from tillhouse.functions.columns import alias_columns, null_to_zero
from tillhouse.functions.shop import is_not_cancelled, has_status
from tillhouse.functions.times import interval_lit, time_bucket
from tillhouse.operators.joins import lookup
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.session import checkpoint_frame


def compute_return_rates(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's return rate, its category's return rate and its rank in the category by returned units.

    Ranks are computed from one row per category and return count, which avoids sorting all of a category's products
    in one partition.
    """
    is_returned = has_status("Returned")
    delivered_by_product = items.where(
        F.col("status").isin("Complete", "Returned")
    ).groupBy("product_id")
    totals = delivered_by_product.agg(
        *alias_columns(
            delivered_units=F.count("*"),
            returned_units=F.count_if(is_returned),
            returned_revenue=null_to_zero(
                F.sum(F.when(is_returned, F.col("sale_price")))
            ),
        )
    )
    product_totals = products.select("product_id", "category").join(
        totals, "product_id"
    )

    return_histogram = product_totals.groupBy("category", "returned_units").agg(
        *alias_columns(
            products=F.count("*"),
            delivered=F.sum("delivered_units"),
            returned=F.sum("returned_units"),
        )
    )
    category_window = Window.partitionBy("category")
    higher_ranked_count = F.sum("products").over(
        category_window.orderBy(F.desc("returned_units"))
    ) - F.col("products")
    category_rate = percentage(
        F.sum("returned").over(category_window),
        F.sum("delivered").over(category_window),
    )
    category_ranks = return_histogram.select(
        "category",
        "returned_units",
        *alias_columns(
            category_return_rate_pct=category_rate,
            rank_in_category=higher_ranked_count + 1,
        ),
    )
    product_rates = product_totals.withColumn(
        "return_rate_pct", percentage("returned_units", "delivered_units")
    )
    return lookup(
        product_rates, category_ranks, ["category", "returned_units"], nulls_match=True
    )


def detect_price_changes(product_extracts: DataFrame) -> DataFrame:
    """Return retail price changes between consecutive extracts of a product, ignoring changes to or from null."""
    old_price = F.lag("retail_price").over(
        Window.partitionBy("id").orderBy("extracted_at")
    )
    consecutive_prices = product_extracts.select(
        *alias_columns(
            product_id="id",
            changed_at="extracted_at",
            old_price=old_price,
            new_price="retail_price",
        )
    )
    return consecutive_prices.where(F.col("old_price") != F.col("new_price"))


def add_sales_before_and_after(
    changes: DataFrame, items: DataFrame, days: int = 30
) -> DataFrame:
    """Add the product's units sold and revenue in the `days` before and after each price change.

    The join key includes a time bucket of length `days`, so each sale joins only to nearby changes and a best
    seller's sales are spread across tasks, reducing skew.
    """
    bucket_width = timedelta(days=days)
    change_bucket = time_bucket("changed_at", bucket_width)
    bucketed_changes = changes.select(
        "product_id",
        "changed_at",
        F.explode(F.sequence(change_bucket - 1, change_bucket + 1)).alias("stretch"),
    )
    sales = items.where(is_not_cancelled()).withColumn(
        "stretch", time_bucket("created_at", bucket_width)
    )

    sold_at = F.col("created_at")
    changed_at = F.col("changed_at")
    interval = interval_lit(bucket_width)
    matched_sales = lookup(sales, bucketed_changes, ["product_id", "stretch"], "inner")
    matched_sales = matched_sales.where(
        (sold_at >= changed_at - interval) & (sold_at < changed_at + interval)
    )
    period_filters = {"before": sold_at < changed_at, "after": sold_at >= changed_at}
    metrics = {
        f"units_{period}": F.count_if(condition)
        for period, condition in period_filters.items()
    }
    metrics |= {
        f"revenue_{period}": F.sum(F.when(condition, F.col("sale_price")))
        for period, condition in period_filters.items()
    }
    totals = matched_sales.groupBy("product_id", "changed_at").agg(
        *alias_columns(**metrics)
    )
    joined = changes.join(totals, ["product_id", "changed_at"], "left")
    return joined.withColumns({name: null_to_zero(name) for name in metrics})


def find_co_purchased_pairs(items: DataFrame) -> DataFrame:
    """Return product pairs that share at least two orders, with confidence in both directions and lift."""
    purchases = items.where(is_not_cancelled()).select(
        *alias_columns(basket="order_id", item="product_id")
    )
    basket_items = checkpoint_frame(purchases.dropna().distinct())
    basket_count = float(basket_items.select("basket").distinct().count())
    pairs = find_frequent_pairs(basket_items).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    pair_orders, orders_a, orders_b = (
        F.col(name).cast("double") for name in ("pair_orders", "orders_a", "orders_b")
    )
    return pairs.withColumns(
        {
            "confidence_a_to_b": pair_orders / orders_a,
            "confidence_b_to_a": pair_orders / orders_b,
            "lift": pair_orders * basket_count / (orders_a * orders_b),
        }
    )
