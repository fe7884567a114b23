"""Report queries that run against a directory of the shop's Parquet tables or a warehouse.

Against a warehouse, the sales reports read the marts as of the last job run and compute only the missing ones.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    attribution,
    customers,
    logistics,
    point_in_time,
    products,
    sales,
    sessions,
    sketches,
)
from tillhouse.defaults import FIRST_REPORTED_DAY, LAST_REPORTED_DAY, RUN_TIME
from tillhouse.functions.casts import safe_date
from tillhouse.functions.columns import alias_columns
from tillhouse.models.dimensions import dim_date
from tillhouse.models.facts import fact_orders
from tillhouse.models.histories import PRODUCT_SNAPSHOT, USER_SNAPSHOT
from tillhouse.models.intermediate import order_items_enriched, with_order_revenue
from tillhouse.models.marts import daily_kpis
from tillhouse.models.staging import Staging
from tillhouse.storage.warehouse import MARTS, Warehouse


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue and order growth, latest month first."""
    return sales.compute_monthly_growth(
        _read_or_build_mart(
            spark, data_dir, "fact_orders", otherwise=_build_order_revenue
        )
    )


def top_performing_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by revenue from completed sales, with profit and margin."""
    shop = Staging.of_folder(spark, data_dir)
    fact_table = Warehouse(spark, data_dir).table(MARTS, "fact_sales")
    if fact_table.exists():
        return sales.get_top_brands(sales.brand_sales_from_fact(fact_table.read()))
    return sales.get_top_brands(
        sales.brand_sales_from_items(_build_enriched_items(shop), shop.products)
    )


def monthly_revenue_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order revenue and profit for each month of the date dimension."""
    return sales.compute_revenue_by_calendar_month(
        _read_or_build_mart(spark, data_dir, "fact_orders", _build_order_fact),
        dim_date(spark),
    )


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full date dimension with daily orders, customers, revenue and profit."""
    daily_kpis_df = _read_or_build_mart(
        spark,
        data_dir,
        "daily_kpis",
        lambda shop: daily_kpis(_build_order_fact(shop), shop.items),
    )
    return sales.join_calendar_to_sales(dim_date(spark), daily_kpis_df)


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denormalized orders for dashboards, with date attributes, amounts and customer attributes."""
    users = Staging.of_folder(spark, data_dir).users
    return sales.denormalize_orders(
        _read_or_build_mart(spark, data_dir, "fact_orders", _build_order_fact),
        dim_date(spark),
        users,
    )


def rolling_kpis(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_REPORTED_DAY,
    end_date: date = LAST_REPORTED_DAY,
) -> DataFrame:
    """Return trailing 7-day and 28-day orders, distinct customers and revenue for each day."""
    shop = Staging.of_folder(spark, data_dir)
    return sales.compute_trailing_kpis(shop.orders, shop.items, start_date, end_date)


def sales_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed sales with all subtotals by month, category and country."""
    shop = Staging.of_folder(spark, data_dir)
    return sales.compute_dashboard_totals(
        _build_enriched_items(shop), shop.products, shop.users
    )


def cohort_retention_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's retention after 1, 2, 3, 6 and 12 months, pivoted into columns."""
    return customers.compute_retention_pivot(Staging.of_folder(spark, data_dir).orders)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cumulative revenue per customer by cohort and acquisition source."""
    shop = Staging.of_folder(spark, data_dir)
    return customers.compute_lifetime_value(shop.orders, shop.items, shop.users)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    shop = Staging.of_folder(spark, data_dir)
    return customers.compute_rfm_scores(shop.orders, shop.items, as_of)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared email or IP address to avoid double-counting customers."""
    shop = Staging.of_folder(spark, data_dir)
    return customers.group_linked_accounts(shop.users, shop.events)


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's revenue with its first-touch and last-touch traffic source over a one-week lookback."""
    shop = Staging.of_folder(spark, data_dir)
    return attribution.attribute_orders(shop.orders, shop.items, shop.events)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event log to one row per browsing session."""
    return sessions.summarize_sessions(Staging.of_folder(spark, data_dir).events)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that view a product, add to the cart and purchase, in that order."""
    return sessions.compute_ordered_funnel(Staging.of_folder(spark, data_dir).events)


def product_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's page views, attributed cart additions and units ordered."""
    shop = Staging.of_folder(spark, data_dir)
    return sessions.compute_view_conversion(shop.events, shop.products, shop.items)


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's probability of leading to a purchase within ten transitions."""
    return sessions.compute_purchase_probabilities(
        Staging.of_folder(spark, data_dir).events
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate of delivered items for each product and its category."""
    shop = Staging.of_folder(spark, data_dir)
    return products.compute_return_rates(shop.items, shop.products)


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's sales in the 30 days before and after each recorded retail price change."""
    shop = Staging.of_folder(spark, data_dir)
    return products.add_sales_before_and_after(
        products.detect_price_changes(shop.source.read("product_extracts")), shop.items
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that appear together in at least two orders, with confidence and lift."""
    return products.find_co_purchased_pairs(Staging.of_folder(spark, data_dir).items)


def sales_at_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to the product version and price that were valid at the time of sale."""
    shop = Staging.of_folder(spark, data_dir)
    return point_in_time.join_sales_to_product_version(
        shop.items, PRODUCT_SNAPSHOT.replayed(shop.source)
    )


def orders_at_user_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the customer's recorded address as of the order time."""
    shop = Staging.of_folder(spark, data_dir)
    return point_in_time.join_orders_to_user_version(
        shop.orders, USER_SNAPSHOT.replayed(shop.source)
    )


def center_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distribution centers by month on distance, delivery time and how often they were the nearest."""
    shop = Staging.of_folder(spark, data_dir)
    return logistics.compute_fulfillment_by_center(
        _build_enriched_items(shop), shop.users, shop.centers
    )


def inventory_daily_on_hand(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_REPORTED_DAY,
    end_date: date = LAST_REPORTED_DAY,
) -> DataFrame:
    """Return daily stock movement, level and value for each distribution center."""
    shop = Staging.of_folder(spark, data_dir)
    return logistics.compute_daily_stock(
        shop.inventory, shop.centers, start_date, end_date
    )


def center_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest distribution center sites by moving each center to the centroid of its nearest customers."""
    shop = Staging.of_folder(spark, data_dir)
    return logistics.suggest_warehouse_sites(shop.users, shop.centers)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions by month and traffic source from stored daily sketches."""
    activity_table = sketches.get_activity_table(Warehouse.scratch(spark))
    sketches.merge_daily_activity(
        activity_table, Staging.of_folder(spark, data_dir).events
    )
    return sketches.estimate_monthly_activity(activity_table.read())


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times by customer country and quarter."""
    shop = Staging.of_folder(spark, data_dir)
    return sketches.estimate_delivery_percentiles(shop.orders, shop.users)


def approx_popular_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pages above a minimum share of each month's views, with estimated view counts."""
    return sketches.estimate_popular_pages(Staging.of_folder(spark, data_dir).events)


def _read_or_build_mart(
    spark: SparkSession,
    data_dir: str,
    name: str,
    otherwise: Callable[[Staging], DataFrame],
) -> DataFrame:
    table = Warehouse(spark, data_dir).table(MARTS, name)
    return (
        table.read()
        if table.exists()
        else otherwise(Staging.of_folder(spark, data_dir))
    )


def _build_order_fact(shop: Staging) -> DataFrame:
    return fact_orders(shop.orders, _build_enriched_items(shop))


def _build_order_revenue(shop: Staging) -> DataFrame:
    """Build only the date and revenue columns of the order fact, which need no inventory join."""
    columns = alias_columns(
        order_date=safe_date("created_at"), total_sale_amount="revenue"
    )
    return with_order_revenue(shop.orders, shop.items).select(*columns)


def _build_enriched_items(shop: Staging) -> DataFrame:
    return order_items_enriched(shop.items, shop.inventory)
