"""Entry points for running each model standalone against a directory of source Parquet tables.

Models materialized as tables are written to their layer of a scratch warehouse and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import RUN_TIME
from tillhouse.models import marts
from tillhouse.models.histories import PRODUCT_SNAPSHOT, USER_SNAPSHOT, Snapshot
from tillhouse.models.staging import Staging
from tillhouse.plans.build import Build
from tillhouse.plans.incremental import LOADED_AT_COLUMN
from tillhouse.sources.readers import open_source
from tillhouse.storage.warehouse import Warehouse


def stg_distribution_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged distribution centers, keyed by `distribution_center_id`."""
    return Staging.of_folder(spark, data_dir).centers


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged products, keyed by `product_id`, without the unreliable `updated_at` column."""
    return Staging.of_folder(spark, data_dir).products


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged users, keyed by `user_id`, with safely cast timestamps."""
    return Staging.of_folder(spark, data_dir).users


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged order headers with non-null keys and safely cast timestamps."""
    return Staging.of_folder(spark, data_dir).orders


def stg_inventory_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged inventory items, keyed by `inventory_item_id`, with safely cast timestamps."""
    return Staging.of_folder(spark, data_dir).inventory


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged order items, keyed by `order_item_id`, with safely cast timestamps."""
    return Staging.of_folder(spark, data_dir).items


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged clickstream events, keyed by `event_id`, including duplicates."""
    return Staging.of_folder(spark, data_dir).events


def order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items enriched with inventory cost, timestamps and distribution center."""
    return _create_scratch_build(spark, data_dir).rows("order_items_enriched")


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and stage reached."""
    return _create_scratch_build(spark, data_dir).rows("order_lifecycle")


def user_closest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest distribution center for each customer with coordinates."""
    return _create_scratch_build(spark, data_dir).rows("user_closest_center")


def inventory_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return available and sold inventory counts per product."""
    return _stored(spark, data_dir, "inventory_availability")


def user_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime order and item counts, and first and last order timestamps."""
    return _stored(spark, data_dir, "user_order_stats")


def cohort_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cohort: the month of their first non-cancelled order."""
    return _stored(spark, data_dir, "cohort_users")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 product dimension, built from the product extracts in `data_dir`."""
    return _stored(spark, data_dir, "dim_products", PRODUCT_SNAPSHOT)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer dimension, built from the user extracts in `data_dir`."""
    return _stored(spark, data_dir, "dim_users", USER_SNAPSHOT)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table, with revenue, cost, profit, item counts, fulfillment hours and flags."""
    return _stored(spark, data_dir, "fact_orders").drop(LOADED_AT_COLUMN)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-level sales fact table, with profit, discount, and product, customer and inventory attributes."""
    return _stored(spark, data_dir, "fact_sales").drop(LOADED_AT_COLUMN)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, customers, revenue, profit and units per day."""
    return _stored(spark, data_dir, "daily_kpis")


def fact_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product view, add-to-cart and purchase session counts by day, traffic source and browser."""
    return _stored(spark, data_dir, "fact_funnel")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed sales, profit, discount and stock metrics for each current product."""
    return _stored(spark, data_dir, "product_performance")


def product_performance_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product performance over completed and returned items, so that return metrics aren't always 0."""
    build = _create_scratch_build(spark, data_dir)
    delivered_statuses = ("Complete", "Returned")
    return marts.product_performance(
        build.rows("dim_products"),
        build.rows("order_items_enriched"),
        delivered_statuses,
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and revenue by first-order cohort and activity month."""
    return _stored(spark, data_dir, "cohort_retention")


def _create_scratch_build(spark: SparkSession, data_dir: str) -> Build:
    return Build(open_source(spark, data_dir), Warehouse.scratch(spark), RUN_TIME)


def _stored(
    spark: SparkSession, data_dir: str, name: str, snapshot: Snapshot | None = None
) -> DataFrame:
    build = _create_scratch_build(spark, data_dir)
    if snapshot:
        build.ready[snapshot.name] = snapshot.replayed(build.raw)
    build.write(name)
    return build.rows(name)
