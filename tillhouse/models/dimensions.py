"""The calendar, product and customer dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import rounded_percentage
from tillhouse.functions.columns import alias_columns, null_to_zero
from tillhouse.functions.times import (
    calendar_days_between,
    explode_date_range,
    month_label,
    quarter_label,
    sunday_week_of_year,
)
from tillhouse.operators.joins import lookup

CALENDAR_FIRST_DAY = date(2018, 1, 1)
CALENDAR_LAST_DAY = date(2027, 12, 30)
LOW_STOCK_THRESHOLD = 10
UNKNOWN_CENTER_ID = -1


def date_spine(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Return one `date_day` row per date from `first` to `last`, inclusive."""
    return spark.range(1, numPartitions=1).select(
        explode_date_range(first, last).alias("date_day")
    )


def dim_date(
    spark: SparkSession,
    first: date = CALENDAR_FIRST_DAY,
    last: date = CALENDAR_LAST_DAY,
) -> DataFrame:
    """Return one row per day. Weeks start on Sunday (day 1), and the fiscal year is the calendar year."""
    day = F.col("date_day")
    week = sunday_week_of_year(day)
    is_weekday = F.weekday(day) < 5
    return date_spine(spark, first, last).select(
        day,
        *alias_columns(
            year=F.year(day),
            quarter=F.quarter(day),
            month=F.month(day),
            week_of_year=week,
            day_of_month=F.dayofmonth(day),
            day_of_week=F.dayofweek(day),
            day_of_year=F.dayofyear(day),
            month_name=F.date_format(day, "MMMM"),
            month_name_short=F.monthname(day),
            day_name=F.date_format(day, "EEEE"),
            day_name_short=F.dayname(day),
            date_formatted=day.cast("string"),
            year_month=month_label(day),
            year_quarter=quarter_label(day),
            year_week=F.format_string("W%d-%d", week, F.year(day)),
            is_weekend=~is_weekday,
            is_weekday=is_weekday,
            fiscal_year=F.year(day),
            fiscal_quarter=F.quarter(day),
        ),
    )


def dim_products(
    history: DataFrame, availability: DataFrame, centers: DataFrame
) -> DataFrame:
    """Return one row per product version, with its margin, distribution center and the product's current stock."""
    products_with_stock = history.withColumnRenamed("id", "product_id").join(
        availability, "product_id", "left"
    )
    margin = F.col("retail_price") - F.col("cost")
    available = null_to_zero("available_quantity")
    sold = null_to_zero("sold_quantity")
    stock_status = F.when(available == 0, "Out of Stock").when(
        available < LOW_STOCK_THRESHOLD, "Low Stock"
    )
    return with_distribution_center(products_with_stock, centers).select(
        *_version_columns("product"),
        *alias_columns(product_name="name"),
        "sku",
        "brand",
        "category",
        "department",
        *alias_columns(product_cost="cost"),
        "retail_price",
        *alias_columns(
            profit_margin=margin,
            profit_margin_pct=rounded_percentage(margin, "retail_price"),
        ),
        "distribution_center_id",
        "distribution_center_name",
        "dc_latitude",
        "dc_longitude",
        *alias_columns(
            available_quantity=available,
            sold_quantity=sold,
            total_inventory=available + sold,
            stock_status=stock_status.otherwise("In Stock"),
        ),
    )


def dim_users(
    history: DataFrame, order_stats: DataFrame, closest_centers: DataFrame
) -> DataFrame:
    """Return one row per user version, with the user's current closest distribution center and lifetime order stats."""
    versions = history.withColumnRenamed("id", "user_id")
    enriched_users = versions.join(order_stats, "user_id", "left").join(
        closest_centers, "user_id", "left"
    )
    return enriched_users.select(
        *_version_columns("user"),
        *("first_name", "last_name", "email", "gender", "age"),
        *(
            "country",
            "state",
            "city",
            "postal_code",
            "street_address",
            "latitude",
            "longitude",
        ),
        "traffic_source",
        *alias_columns(
            user_created_at="created_at",
            user_updated_at="updated_at",
            closest_distribution_center_id=F.coalesce(
                "distribution_center_id", F.lit(UNKNOWN_CENTER_ID)
            ),
            closest_dc_name=F.coalesce("dc_name", F.lit("Unknown")),
            distance_to_closest_dc_kms="distance_in_kms",
            lifetime_orders=null_to_zero("total_orders"),
            lifetime_items=null_to_zero("total_items"),
        ),
        "first_order_at",
        "last_order_at",
        *alias_columns(
            customer_status=customer_status(),
            days_as_customer=calendar_days_between("first_order_at", "last_order_at"),
        ),
    )


def with_distribution_center(df: DataFrame, centers: DataFrame) -> DataFrame:
    """Add the name and coordinates for each row's `distribution_center_id`, or nulls if there is no match."""
    column_mapping = {
        "name": "distribution_center_name",
        "latitude": "dc_latitude",
        "longitude": "dc_longitude",
    }
    return lookup(
        df, centers.withColumnsRenamed(column_mapping), "distribution_center_id"
    )


def customer_status() -> Column:
    """Classify a user by whether they have zero, one or several distinct order times, per `user_order_stats`."""
    first_order_at = F.col("first_order_at")
    last_order_at = F.col("last_order_at")
    return (
        F.when(first_order_at.isNull(), "Never Purchased")
        .when(first_order_at < last_order_at, "Returning")
        .otherwise("New")
    )


def _version_columns(entity: str) -> list[Column | str]:
    is_current = F.col("valid_to").isNull().alias("is_current")
    return [
        F.col("scd_id").alias(f"{entity}_scd_id"),
        f"{entity}_id",
        "valid_from",
        "valid_to",
        is_current,
    ]
