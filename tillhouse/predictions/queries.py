"""Backtest the prediction models against a directory of the shop's Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.intermediate import order_items_enriched
from tillhouse.models.staging import Staging
from tillhouse.predictions.delivery_time import predict_delivery_hours
from tillhouse.predictions.demand import forecast_demand
from tillhouse.predictions.recommendations import recommend_products
from tillhouse.predictions.repeat_purchase import predict_repeat_purchases
from tillhouse.predictions.return_risk import predict_return_risk

LAST_QUARTER_START = datetime(2025, 10, 1)
LAST_HALF_YEAR_START = datetime(2025, 7, 1)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_QUARTER_START
) -> DataFrame:
    """Predict which existing customers will order again within 90 days."""
    return predict_repeat_purchases(Staging.of_folder(spark, data_dir).orders, cutoff)


def return_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_HALF_YEAR_START
) -> DataFrame:
    """Predict at the time of sale whether an item will be returned."""
    staging = Staging.of_folder(spark, data_dir)
    return predict_return_risk(staging.items, staging.products, staging.users, cutoff)


def delivery_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_HALF_YEAR_START
) -> DataFrame:
    """Predict each item's delivery time in hours from its distribution center and shipping distance."""
    staging = Staging.of_folder(spark, data_dir)
    return predict_delivery_hours(
        order_items_enriched(staging.items, staging.inventory),
        staging.users,
        staging.centers,
        cutoff,
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_QUARTER_START
) -> DataFrame:
    """Recommend the top ten products that each customer has not purchased yet."""
    staging = Staging.of_folder(spark, data_dir)
    return recommend_products(staging.items, staging.products, cutoff)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_QUARTER_START
) -> DataFrame:
    """Forecast daily units per category for the four weeks starting at the cutoff."""
    staging = Staging.of_folder(spark, data_dir)
    return forecast_demand(staging.items, staging.products, cutoff.date())
