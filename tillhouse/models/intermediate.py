"""Intermediate layer: joins and aggregations of staging views shared by multiple marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns
from tillhouse.functions.shop import is_not_cancelled
from tillhouse.functions.times import (
    month_label,
    trunc_to_month,
    calendar_months_between,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.nearest import with_nearest_site

ORDER_STAGES = ("created", "shipped", "delivered", "returned")


def order_items_enriched(items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Enrich order items with inventory cost, timestamps and distribution center (null if unmatched)."""
    inventory_details = inventory.select(
        "inventory_item_id",
        *alias_columns(
            inventory_cost="cost",
            inventory_created_at="created_at",
            inventory_sold_at="sold_at",
        ),
        "product_distribution_center_id",
    )
    columns_to_prefix = (
        "status",
        "created_at",
        "updated_at",
        "shipped_at",
        "delivered_at",
        "returned_at",
    )
    return lookup(
        items.withColumnsRenamed(
            {name: f"order_item_{name}" for name in columns_to_prefix}
        ),
        inventory_details,
        "inventory_item_id",
    )


def item_profit() -> Column:
    """Return the profit of an enriched order item. It is null, and so excluded from sums, if price or cost is null."""
    return F.col("sale_price") - F.col("inventory_cost")


def order_lifecycle(orders: DataFrame) -> DataFrame:
    """Unpivot orders into one row per order and stage reached, in a single scan."""
    stage_structs = (
        F.struct(
            *alias_columns(
                status=F.lit(stage), status_at=f"{stage}_at", event_seq=F.lit(event_seq)
            )
        )
        for event_seq, stage in enumerate(ORDER_STAGES, start=1)
    )
    unpivoted = orders.select(
        "order_id",
        *alias_columns(status_order="status"),
        F.inline(F.array(*stage_structs)),
    )
    return unpivoted.where(F.col("status_at").isNotNull())


def center_sites(centers: DataFrame) -> DataFrame:
    """Rename the distribution center key to `site_id`, as `with_nearest_site` expects."""
    return centers.withColumnRenamed("distribution_center_id", "site_id")


def user_closest_center(users: DataFrame, centers: DataFrame) -> DataFrame:
    """Return the nearest distribution center for each user with coordinates."""
    return with_nearest_site(
        users.select("user_id", "latitude", "longitude"), center_sites(centers)
    ).select(
        "user_id",
        *alias_columns(
            distribution_center_id="nearest.site_id",
            dc_name="nearest.name",
            distance_in_kms="nearest.distance_km",
        ),
    )


def inventory_availability(inventory: DataFrame) -> DataFrame:
    """Count available and sold inventory items per product."""
    sold_count = F.count("sold_at")
    return inventory.groupBy("product_id").agg(
        *alias_columns(
            available_quantity=F.count("*") - sold_count, sold_quantity=sold_count
        )
    )


def user_order_stats(orders: DataFrame) -> DataFrame:
    """Aggregate lifetime order metrics per user, including cancelled orders."""
    return orders.groupBy("user_id").agg(
        *alias_columns(
            total_orders=F.count("*"),
            total_items=F.sum("num_of_item"),
            first_order_at=F.min("created_at"),
            last_order_at=F.max("created_at"),
        )
    )


def cohort_users(orders: DataFrame) -> DataFrame:
    """Assign each user to a cohort by the month of their first non-cancelled order."""
    first_orders = (
        orders.where(is_not_cancelled())
        .groupBy("user_id")
        .agg(F.min("created_at").alias("first_order_at"))
    )
    return first_orders.withColumn(
        "cohort_month", trunc_to_month("first_order_at")
    ).select("*", *cohort_labels())


def cohort_labels() -> list[Column]:
    """Return the label, year and month number columns derived from `cohort_month`."""
    month = F.col("cohort_month")
    return alias_columns(
        cohort_label=month_label(month),
        cohort_year=F.year(month),
        cohort_month_num=F.month(month),
    )


def with_order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add a `revenue` column summing each order's item prices, or null if no item has a price."""
    return orders.join(
        items.groupBy("order_id").agg(F.sum("sale_price").alias("revenue")),
        "order_id",
        "left",
    )


def filter_valid_customer_orders(orders: DataFrame) -> DataFrame:
    """Filter to orders usable for customer analytics: not cancelled, with non-null `user_id` and `created_at`."""
    return orders.where(
        is_not_cancelled()
        & F.col("user_id").isNotNull()
        & F.col("created_at").isNotNull()
    )


def aggregate_customer_months(orders: DataFrame, **aggregations: Column) -> DataFrame:
    """Aggregate to one row per customer and `activity_month`, with `cohort_month`, `period_number` and `aggregations`.

    The window runs after the aggregation, so each window partition has at most one row per month regardless of skew.
    """
    valid_orders = filter_valid_customer_orders(orders).withColumn(
        "activity_month", trunc_to_month("created_at")
    )
    customer_months = valid_orders.groupBy("user_id", "activity_month").agg(
        *alias_columns(orders=F.count("*"), **aggregations)
    )
    with_cohort = customer_months.withColumn(
        "cohort_month", F.min("activity_month").over(Window.partitionBy("user_id"))
    )
    return with_cohort.withColumn(
        "period_number", calendar_months_between("cohort_month", "activity_month")
    )
