"""Approximate reports. Each task aggregates its rows into small mergeable sketches, so only sketches are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns
from tillhouse.functions.shop import has_event_type, strip_query_string
from tillhouse.functions.times import hours_between, trunc_to_month
from tillhouse.operators.joins import lookup
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import INTERMEDIATE, Warehouse

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
DELIVERY_PERCENTILES = (50, 90, 99)

_DISTINCT_COUNT_COLUMNS = {"active_users": "user_id", "sessions": "session_id"}


def get_activity_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the daily user and session sketches."""
    return warehouse.table(INTERMEDIATE, "daily_activity")


def merge_daily_activity(activity_table: Table, events: DataFrame) -> None:
    """Merge events into the stored user and session sketches, one row per day and traffic source.

    Sketches have set semantics, so late-arriving and duplicate events are safe to merge.
    """
    daily_sketches = (
        events.dropna(subset=["created_at"])
        # HLL sketches ignore empty strings, so add a prefix to count an empty session ID like any other.
        .withColumn("session_id", F.concat(F.lit("#"), "session_id"))
        .groupBy(F.to_date("created_at").alias("event_date"), "traffic_source")
        .agg(
            *(
                F.hll_sketch_agg(id_column, HLL_LG_CONFIG_K).alias(name)
                for name, id_column in _DISTINCT_COUNT_COLUMNS.items()
            )
        )
    )
    if activity_table.exists():
        by_date_and_source = daily_sketches.unionByName(activity_table.read()).groupBy(
            "event_date", "traffic_source"
        )
        daily_sketches = by_date_and_source.agg(
            *(F.hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS)
        )
    activity_table.replace(daily_sketches)


def estimate_monthly_activity(daily_sketches: DataFrame) -> DataFrame:
    """Estimate monthly distinct users and sessions, per traffic source and overall, using only the daily sketches."""
    sketches_with_month = daily_sketches.withColumn(
        "event_month", trunc_to_month("event_date")
    )
    grouped = sketches_with_month.groupingSets(
        [["event_month", "traffic_source"], ["event_month"]],
        "event_month",
        "traffic_source",
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    )
    return grouped.agg(
        (F.grouping("traffic_source") == 1).alias("all_sources"), *estimates
    )


def estimate_delivery_percentiles(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate median and tail hours from order to delivery, by customer country and quarter."""
    delivered_orders = orders.where(F.col("delivered_at") >= F.col("created_at"))
    quantiles = [percentile / 100 for percentile in DELIVERY_PERCENTILES]
    delivery_hours = F.percentile_approx(
        hours_between("created_at", "delivered_at"), quantiles, PERCENTILE_ACCURACY
    )
    return (
        lookup(delivered_orders, users.select("user_id", "country"), "user_id")
        .groupBy("country", F.trunc("created_at", "quarter").alias("order_quarter"))
        .agg(
            F.count("*").alias("order_count"),
            *(
                delivery_hours[index].alias(f"p{percentile}_hours")
                for index, percentile in enumerate(DELIVERY_PERCENTILES)
            ),
        )
    )


def estimate_popular_pages(
    events: DataFrame, min_share: float = 0.003, max_error: float = 0.001
) -> DataFrame:
    """Return product pages with about `min_share` or more of a month's views, accurate to `max_error` of that total."""
    # A frequent-items sketch that tracks n items has an error of at most 3.5 / n of the total row count.
    max_items_tracked = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    product_views = events.where(has_event_type("product")).dropna(
        subset=["created_at", "uri"]
    )
    monthly_top_pages = product_views.groupBy(
        trunc_to_month("created_at").alias("event_month")
    ).agg(
        *alias_columns(
            top=F.call_function(
                "approx_top_k",
                strip_query_string(),
                F.lit(top_k),
                F.lit(max_items_tracked),
            ),
            month_views=F.count("*"),
        )
    )
    page_estimates = monthly_top_pages.select(
        "event_month", F.inline("top").alias("page", "estimated_views"), "month_views"
    )
    return page_estimates.where(
        F.col("estimated_views") >= F.col("month_views") * min_share
    )
