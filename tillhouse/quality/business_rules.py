"""Cross-column and cross-table business rules for staging views, facts and history tables.

A comparison with null never fails a rule; missing values are covered by the column tests.
"""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, alias_columns, null_to_zero
from tillhouse.functions.shop import has_status
from tillhouse.functions.times import timestamp_lit
from tillhouse.models.intermediate import ORDER_STAGES
from tillhouse.operators.frames import union_all

REVENUE_TOLERANCE = 0.01

# The timestamp column that must be set for each terminal order status.
_STATUS_TIMESTAMP_COLUMNS = {"Complete": "delivered_at", "Returned": "returned_at"}


def find_future_dates(
    orders: DataFrame, items: DataFrame, users: DataFrame, run_time: datetime
) -> DataFrame:
    """Return orders, items and users created after the run time."""
    tables = (
        ("orders", orders, "order_id"),
        ("order_items", items, "order_item_id"),
        ("users", users, "user_id"),
    )
    timestamps_df = union_all(
        df.select(
            *alias_columns(
                source_table=F.lit(table_name),
                record_id=key,
                timestamp_value="created_at",
            )
        )
        for table_name, df, key in tables
    )
    return timestamps_df.where(F.col("timestamp_value") > timestamp_lit(run_time))


def find_item_count_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders whose declared item count differs from their actual item count."""
    declared = F.col("num_of_item").cast("bigint")
    actual = null_to_zero("count")
    mismatches_df = orders.join(
        items.groupBy("order_id").count(), "order_id", "left"
    ).where(declared != actual)
    return mismatches_df.select(
        "order_id",
        *alias_columns(
            declared_item_count=declared,
            actual_item_count=actual,
            discrepancy=declared - actual,
        ),
    )


def find_negative_prices(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per negative sale price, product cost or retail price."""
    tables = (
        ("order_items", items, "order_item_id", ["sale_price"]),
        ("products", products, "product_id", ["cost", "retail_price"]),
    )
    prices_df = union_all(
        df.where(any_of(F.col(name) < 0 for name in price_columns)).select(
            *alias_columns(
                source_table=F.lit(table_name),
                record_id=key,
                price_value=F.explode(F.array(*price_columns)),
            )
        )
        for table_name, df, key, price_columns in tables
    )
    return prices_df.where(F.col("price_value") < 0)


def find_revenue_mismatches(sales_fact: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Return orders whose revenue differs by more than one cent between the sales and order facts."""
    sales_totals_df = sales_fact.groupBy("order_id").agg(
        F.sum("sale_price").alias("sales_total_revenue")
    )
    joined_df = sales_totals_df.join(
        order_fact.select("order_id", "total_sale_amount"), "order_id"
    )
    # Round so that floating-point error can't push a difference of exactly one cent over the tolerance.
    difference = F.round(
        F.abs(F.col("sales_total_revenue") - F.col("total_sale_amount")), 4
    )
    return joined_df.withColumn("revenue_diff", difference).where(
        F.col("revenue_diff") > REVENUE_TOLERANCE
    )


def find_current_version_violations(
    product_history: DataFrame, user_history: DataFrame
) -> DataFrame:
    """Return products and users without exactly one current version. This includes deleted ones, which have none."""
    counts_df = union_all(
        history_df.groupBy("id")
        .agg(F.count_if(F.col("valid_to").isNull()).alias("current_record_count"))
        .select(
            *alias_columns(
                dimension_table=F.lit(table_name), entity_id=F.col("id").cast("string")
            ),
            "current_record_count",
        )
        for table_name, history_df in (
            ("dim_products", product_history),
            ("dim_users", user_history),
        )
    )
    return counts_df.where(F.col("current_record_count") != 1)


def find_invalid_status_transitions(orders: DataFrame) -> DataFrame:
    """Return orders whose stage timestamps are out of sequence or whose terminal status has no timestamp."""
    timestamp_columns = [f"{stage}_at" for stage in ORDER_STAGES]
    out_of_order = [
        F.col(later) < F.col(earlier) for earlier, later in pairwise(timestamp_columns)
    ]
    missing_timestamp = [
        has_status(status) & F.col(name).isNull()
        for status, name in _STATUS_TIMESTAMP_COLUMNS.items()
    ]
    return orders.where(any_of(out_of_order + missing_timestamp)).select(
        "order_id", "status", *timestamp_columns
    )
