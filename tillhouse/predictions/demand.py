"""Forecast daily demand per product category for the coming weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns, null_to_zero
from tillhouse.functions.shop import is_not_cancelled
from tillhouse.functions.times import explode_date_range
from tillhouse.session import checkpoint_frame

# Exponential decay factor: the weight of each week of history relative to the following week.
WEEKLY_DECAY = 0.92


def forecast_demand(
    items: DataFrame, products: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return daily `forecast_units` and `actual_units` per category for `horizon_days` days starting at `cutoff`.

    Each category's weekly level and trend come from Brown's double exponential smoothing. A day-of-week profile
    shared by all categories splits the weekly forecast into days. The smoothing is expressed as weighted sums, so it
    takes one aggregation and days without sales count as 0 without needing a row.
    """
    end_date = cutoff + timedelta(days=horizon_days - 1)
    sales_df = (
        items.where(is_not_cancelled())
        .withColumn("day", F.to_date("created_at"))
        .where(F.col("day") <= end_date)
    )
    product_daily_df = sales_df.groupBy("product_id", "day").count()
    categorized_df = product_daily_df.join(
        products.select("product_id", "category").dropna(), "product_id"
    )
    category_daily_df = checkpoint_frame(
        categorized_df.groupBy("category", "day").agg(F.sum("count").alias("units"))
    )

    days_ahead = F.datediff("day", F.lit(cutoff))
    weeks_ago = F.floor((-1 - days_ahead) / 7)
    weighted_units = (
        F.col("units") * F.pow(WEEKLY_DECAY, weeks_ago) * (1 - WEEKLY_DECAY)
    )
    training_df = category_daily_df.where(days_ahead < 0)

    single_smoothed = F.sum(weighted_units)
    double_smoothed = F.sum(weighted_units * (weeks_ago + 1)) * (1 - WEEKLY_DECAY)
    trend = (single_smoothed - double_smoothed) * ((1 - WEEKLY_DECAY) / WEEKLY_DECAY)
    fitted_df = training_df.groupBy("category").agg(
        *alias_columns(level=2 * single_smoothed - double_smoothed, trend=trend)
    )

    units_by_weekday = dict(
        training_df.groupBy(F.weekday("day")).agg(F.sum("units")).collect()
    )
    weekday_shares = [
        (units_by_weekday.get(weekday, 0) + 1) / (sum(units_by_weekday.values()) + 7)
        for weekday in range(7)
    ]

    # The level is centered on the last training week, four days before the cutoff.
    weekly_units = F.greatest(
        F.col("level") + F.col("trend") * (days_ahead + 4) / 7, F.lit(0.0)
    )
    horizon_df = fitted_df.withColumn("day", explode_date_range(cutoff, end_date)).join(
        category_daily_df, ["category", "day"], "left"
    )
    forecast = weekly_units * F.get(F.lit(weekday_shares), F.weekday("day"))
    return horizon_df.select(
        "category",
        *alias_columns(
            forecast_date="day",
            actual_units=null_to_zero("units"),
            forecast_units=forecast,
        ),
    )
