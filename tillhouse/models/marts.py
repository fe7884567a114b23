"""Aggregate marts: daily KPIs, conversion funnel, product performance and cohort retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import (
    safe_divide,
    rounded_percentage,
    round_two_decimals,
)
from tillhouse.functions.columns import alias_columns, null_to_zero
from tillhouse.functions.shop import FUNNEL_STAGES, has_event_type, has_status
from tillhouse.models.intermediate import (
    cohort_labels,
    aggregate_customer_months,
    item_profit,
    with_order_revenue,
)
from tillhouse.operators.joins import lookup


def daily_kpis(order_fact: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate KPIs per order date across all order statuses. Units are counted by item creation date."""
    daily_orders = order_fact.groupBy(F.col("order_date").alias("date")).agg(
        *alias_columns(
            total_orders=F.count("*"),
            unique_customers=F.count_distinct("user_id"),
            total_revenue=F.sum("total_sale_amount"),
            total_cost=F.sum("total_cost_amount"),
            total_profit=F.sum("total_profit_amount"),
            total_returned_items=F.sum("returned_items_count"),
        )
    )
    daily_units = items.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count("*").alias("total_units_sold")
    )
    return daily_orders.join(daily_units, "date", "left").withColumns(
        {
            "avg_order_value": round_two_decimals(
                safe_divide("total_revenue", "total_orders")
            ),
            "profit_margin_pct": rounded_percentage("total_profit", "total_revenue"),
        }
    )


def fact_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per funnel stage by day, traffic source and browser.

    A session counts toward every stage it has an event for, in any order, so rates can exceed 100%. Pre-aggregating
    to one row of flags per session avoids four distinct counts, which would each shuffle a copy of the events.
    """
    group_columns = ("event_creation_date", "traffic_source", "browser")
    session_flags = (
        events.where(F.col("event_type").isin(*FUNNEL_STAGES))
        .withColumn("event_creation_date", F.to_date("created_at"))
        .groupBy(*group_columns, "session_id")
        .agg(
            *(F.bool_or(has_event_type(stage)).alias(stage) for stage in FUNNEL_STAGES)
        )
    )
    stage_counts = session_flags.groupBy(*group_columns).agg(
        F.count("session_id").alias("total_sessions"),
        *(
            F.count(F.when(F.col(stage), F.col("session_id"))).alias(f"{stage}_count")
            for stage in FUNNEL_STAGES
        ),
    )
    return stage_counts.withColumns(
        {
            "view_to_cart_rate": rounded_percentage("cart_count", "product_count"),
            "cart_to_purchase_rate": rounded_percentage("purchase_count", "cart_count"),
            "overall_conversion_rate": rounded_percentage(
                "purchase_count", "product_count"
            ),
        }
    )


def product_performance(
    product_dimension: DataFrame,
    enriched_items: DataFrame,
    statuses: Sequence[str] = ("Complete",),
) -> DataFrame:
    """Compute sales, profit, discount and stock metrics for each current product. Null sales metrics default to 0.

    Only items whose status is in `statuses` count as sales, so return metrics are 0 unless it includes 'Returned'.
    """
    current_products = product_dimension.where("is_current")
    sold_items = enriched_items.where(F.col("order_item_status").isin(*statuses))
    sales = lookup(
        sold_items,
        current_products.select("product_id", "retail_price"),
        "product_id",
        "inner",
    )
    discount = F.when(
        F.col("sale_price") < F.col("retail_price"),
        F.col("sale_price") - F.col("retail_price"),
    )
    returned_count = F.count_if(has_status("Returned", "order_item_status"))
    metrics = {
        "total_orders": F.count_distinct("order_id"),
        "total_units_sold": F.count("*"),
        "unique_customers": F.count_distinct("user_id"),
        "total_revenue": F.sum("sale_price"),
        "total_cogs": F.sum("inventory_cost"),
        "total_gross_profit": F.sum(item_profit()),
        "discounted_sales_count": F.count(discount),
        "total_discount_amount": F.sum(discount),
        "returned_units": returned_count,
        "return_rate_pct": rounded_percentage(returned_count, F.count("*")),
    }
    return current_products.join(
        sales.groupBy("product_id").agg(*alias_columns(**metrics)), "product_id", "left"
    ).select(
        *(
            "product_id",
            "product_name",
            "sku",
            "brand",
            "category",
            "department",
            "product_cost",
            "retail_price",
        ),
        *alias_columns(
            current_stock="available_quantity", lifetime_sold_quantity="sold_quantity"
        ),
        "stock_status",
        *(null_to_zero(name).alias(name) for name in metrics),
        "distribution_center_id",
        "distribution_center_name",
    )


def cohort_retention(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute customer retention and revenue by first-order cohort and activity month."""
    customer_months = aggregate_customer_months(
        with_order_revenue(orders, items), revenue=F.sum("revenue")
    )
    cohort_periods = customer_months.groupBy(
        "cohort_month", "activity_month", "period_number"
    ).agg(
        *alias_columns(
            retained_users=F.count("*"),
            revenue=null_to_zero(F.sum("revenue")),
            total_orders=F.sum("orders"),
        )
    )
    # Every user is active in their cohort's first month, so the maximum of `retained_users` is the cohort size.
    with_cohort_size = cohort_periods.withColumn(
        "cohort_size", F.max("retained_users").over(Window.partitionBy("cohort_month"))
    )
    return with_cohort_size.select(
        "cohort_month",
        *cohort_labels(),
        *("activity_month", "period_number", "cohort_size", "retained_users"),
        *alias_columns(
            retention_rate_pct=rounded_percentage("retained_users", "cohort_size"),
            total_revenue=round_two_decimals("revenue"),
            revenue_per_retained_user=round_two_decimals(
                safe_divide("revenue", "retained_users")
            ),
            revenue_per_cohort_user=round_two_decimals(
                safe_divide("revenue", "cohort_size")
            ),
        ),
        "total_orders",
        round_two_decimals(safe_divide("total_orders", "retained_users")).alias(
            "orders_per_retained_user"
        ),
    )
