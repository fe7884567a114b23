"""Point-in-time joins of facts to product and customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.history import join_version_as_of


def join_sales_to_product_version(
    items: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Join each sale to the brand and retail price in effect at sale time, and compute its discount."""
    sales = items.select(
        "order_item_id",
        "product_id",
        F.col("created_at").alias("sale_timestamp"),
        "sale_price",
    )
    versions = product_history.withColumnRenamed("id", "product_id")
    enriched_sales = join_version_as_of(
        sales, versions, "product_id", "sale_timestamp", ["brand", "retail_price"]
    )
    return enriched_sales.withColumn(
        "discount_amount", F.col("sale_price") - F.col("retail_price")
    )


def join_orders_to_user_version(
    orders: DataFrame, user_history: DataFrame
) -> DataFrame:
    """Join each order to the customer's address on record at order time."""
    order_keys = orders.select(
        "order_id", "user_id", F.col("created_at").alias("order_created_at")
    )
    versions = user_history.withColumnRenamed("id", "user_id")
    return join_version_as_of(
        order_keys,
        versions,
        "user_id",
        "order_created_at",
        ["country", "state", "city", "postal_code"],
    )
