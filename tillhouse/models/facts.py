"""The order-level and item-level sales fact tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import rounded_percentage, round_two_decimals
from tillhouse.functions.columns import null_to_false, alias_columns
from tillhouse.functions.shop import has_status
from tillhouse.functions.times import (
    SECONDS_PER_HOUR,
    calendar_days_between,
    whole_hours,
    seconds_between,
)
from tillhouse.models.dimensions import customer_status, with_distribution_center
from tillhouse.models.intermediate import item_profit
from tillhouse.operators.joins import lookup

# Left-joins fact rows to another table on a join key.
JoinFunction = Callable[[DataFrame, DataFrame, str], DataFrame]

# Maps the label used in column names to its terminal status.
_OUTCOME_STATUSES = {
    "returned": "Returned",
    "cancelled": "Cancelled",
    "completed": "Complete",
}

# The start and end stage of each fulfillment duration.
_FULFILLMENT_INTERVALS = {
    "hours_to_ship": ("created", "shipped"),
    "hours_in_transit": ("shipped", "delivered"),
    "hours_to_deliver": ("created", "delivered"),
}


def fact_orders(
    orders: DataFrame, enriched_items: DataFrame, join: JoinFunction | None = None
) -> DataFrame:
    """Return one row per order, with item totals (null if it has no items) and fractional fulfillment hours."""
    item_totals = enriched_items.groupBy("order_id").agg(
        *alias_columns(
            total_items=F.count("*"),
            total_sale_amount=F.sum("sale_price"),
            total_cost_amount=F.sum("inventory_cost"),
            total_profit_amount=F.sum(item_profit()),
            avg_item_price=F.avg("sale_price"),
        ),
        *(
            F.count_if(has_status(status, "order_item_status")).alias(
                f"{outcome}_items_count"
            )
            for outcome, status in _OUTCOME_STATUSES.items()
        ),
    )
    timestamp_columns = (
        "created_at",
        "updated_at",
        "shipped_at",
        "delivered_at",
        "returned_at",
    )
    orders_with_totals = (
        join(orders, item_totals, "order_id")
        if join
        else orders.join(item_totals, "order_id", "left")
    )
    return orders_with_totals.select(
        "order_id",
        "user_id",
        *alias_columns(
            order_status="status",
            customer_gender="gender",
            order_line_items=F.col("num_of_item").cast("bigint"),
        ),
        *(F.col(name).alias(f"order_{name}") for name in timestamp_columns),
        *alias_columns(
            order_date=F.to_date("created_at"),
            shipped_date=F.to_date("shipped_at"),
            delivered_date=F.to_date("delivered_at"),
        ),
        "total_items",
        "total_sale_amount",
        "total_cost_amount",
        "total_profit_amount",
        rounded_percentage("total_profit_amount", "total_sale_amount").alias(
            "profit_margin_pct"
        ),
        "avg_item_price",
        *(f"{outcome}_items_count" for outcome in _OUTCOME_STATUSES),
        *_fulfillment_durations(
            "",
            lambda start, end: round_two_decimals(
                seconds_between(start, end) / SECONDS_PER_HOUR
            ),
        ),
        *_outcome_flags("status"),
        null_to_false(F.col("returned_items_count") > 0).alias("has_returned_items"),
    )


def fact_sales(
    enriched_items: DataFrame,
    products: DataFrame,
    centers: DataFrame,
    users: DataFrame,
    order_stats: DataFrame,
    join: JoinFunction = lookup,
) -> DataFrame:
    """Return one row per order item, with profit, discount and whole fulfillment hours.

    Product and customer attributes are current values. For their values at the time of sale, see
    `analytics.point_in_time`.
    """
    catalog = with_distribution_center(products, centers).select(
        "product_id",
        *(
            F.col(name).alias(f"product_{name}")
            for name in ("name", "brand", "category", "department", "retail_price")
        ),
        "distribution_center_name",
    )
    customers = users.join(order_stats, "user_id", "left").select(
        "user_id",
        customer_status().alias("customer_status"),
        *(
            F.col(name).alias(f"customer_{name}")
            for name in ("traffic_source", "state", "country")
        ),
    )
    # Join the catalog last to keep its long string columns out of the shuffle on user_id.
    sales = join(join(enriched_items, customers, "user_id"), catalog, "product_id")

    sale_price = F.col("sale_price")
    retail_price = F.col("product_retail_price")
    discount_pct = F.when(
        retail_price > 0, rounded_percentage(retail_price - sale_price, retail_price)
    ).otherwise(0.0)
    return sales.select(
        *("order_item_id", "order_id", "user_id", "product_id", "inventory_item_id"),
        *alias_columns(
            sale_date=F.to_date("order_item_created_at"),
            shipped_date=F.to_date("order_item_shipped_at"),
            delivered_date=F.to_date("order_item_delivered_at"),
            sale_timestamp="order_item_created_at",
        ),
        *(
            "order_item_updated_at",
            "order_item_shipped_at",
            "order_item_delivered_at",
            "order_item_returned_at",
        ),
        *alias_columns(
            sale_status="order_item_status",
            sale_price=sale_price,
            cost_of_goods_sold="inventory_cost",
            gross_profit=item_profit(),
            gross_margin_pct=rounded_percentage(item_profit(), sale_price),
        ),
        *(
            "product_name",
            "product_brand",
            "product_category",
            "product_department",
            "product_retail_price",
        ),
        *alias_columns(
            discount_amount=sale_price - retail_price, discount_pct=discount_pct
        ),
        *(
            "customer_status",
            "customer_traffic_source",
            "customer_state",
            "customer_country",
        ),
        *alias_columns(distribution_center_id="product_distribution_center_id"),
        *("distribution_center_name", "inventory_created_at", "inventory_sold_at"),
        calendar_days_between("inventory_created_at", "inventory_sold_at").alias(
            "days_in_inventory"
        ),
        *_fulfillment_durations("order_item_", whole_hours),
        *_outcome_flags("order_item_status"),
        null_to_false(sale_price < retail_price).alias("is_discounted"),
    )


def _fulfillment_durations(
    prefix: str, hours_between: Callable[[str, str], Column]
) -> list[Column]:
    return [
        hours_between(f"{prefix}{start}_at", f"{prefix}{end}_at").alias(name)
        for name, (start, end) in _FULFILLMENT_INTERVALS.items()
    ]


def _outcome_flags(status_column: str) -> list[Column]:
    return [
        has_status(status, status_column).alias(f"is_{outcome}")
        for outcome, status in _OUTCOME_STATUSES.items()
    ]
