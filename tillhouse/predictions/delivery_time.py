"""Predict delivery duration at order time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import safe_divide
from tillhouse.functions.columns import ColumnOrName, alias_columns, null_to_zero
from tillhouse.functions.geo import great_circle_km
from tillhouse.functions.times import timestamp_lit, hours_between
from tillhouse.models.dimensions import with_distribution_center
from tillhouse.operators.joins import lookup
from tillhouse.session import checkpoint_frame

# Smoothing pseudo-count: at this many shipped items, a center's own handling time and the global mean weigh equally.
PRIOR_ITEMS = 10
DEFAULT_DELIVERY_HOURS = 72.0
MIN_DELIVERY_HOURS = 1 / 60


def predict_delivery_hours(
    enriched_items: DataFrame, users: DataFrame, centers: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return `actual_hours` and `predicted_hours` for each delivered item ordered on or after `cutoff`.

    The model is a handling time per distribution center plus a travel time per kilometer. The least-squares fit has
    a closed form, so training takes one aggregation. Items with no distance fall back to their center's smoothed mean.
    """
    created_at = F.col("order_item_created_at")
    delivered_at = F.col("order_item_delivered_at")
    items = enriched_items.withColumnRenamed(
        "product_distribution_center_id", "distribution_center_id"
    )
    delivered_df = with_distribution_center(
        items.where(delivered_at > created_at), centers
    )
    routes_df = lookup(
        delivered_df, users.select("user_id", "latitude", "longitude"), "user_id"
    ).withColumns(
        {
            "actual_hours": hours_between(created_at, delivered_at),
            "km": great_circle_km(
                "latitude", "longitude", "dc_latitude", "dc_longitude"
            ),
        }
    )

    regression_aggs = {
        "located": F.regr_count,
        "located_hours": F.regr_avgy,
        "located_km": F.regr_avgx,
    }
    regression_aggs |= {"km_variation": F.regr_sxx, "covariation": F.regr_sxy}
    center_stats_df = checkpoint_frame(
        routes_df.where(delivered_at < timestamp_lit(cutoff))
        .groupBy("distribution_center_id")
        .agg(
            *alias_columns(shipped=F.count("*"), hours=F.sum("actual_hours")),
            *(
                agg_func("actual_hours", "km").alias(name)
                for name, agg_func in regression_aggs.items()
            ),
        )
    )
    slope = null_to_zero(safe_divide(F.sum("covariation"), F.sum("km_variation")))
    global_mean = F.coalesce(
        safe_divide(F.sum("hours"), F.sum("shipped")), F.lit(DEFAULT_DELIVERY_HOURS)
    )
    sum_hours, sum_km = (
        F.col("located") * F.col(name) for name in ("located_hours", "located_km")
    )
    intercept = F.coalesce(
        safe_divide(F.sum(sum_hours) - slope * F.sum(sum_km), F.sum("located")),
        global_mean,
    )
    hours_per_km, mean_hours, mean_handling_hours = center_stats_df.agg(
        slope, global_mean, intercept
    ).first()

    handling_hours = _smoothed_mean(
        sum_hours - hours_per_km * sum_km, "located", mean_handling_hours
    )
    prediction = F.coalesce(
        handling_hours + hours_per_km * F.col("km"),
        _smoothed_mean("hours", "shipped", mean_hours),
    )
    scoring_df = lookup(
        routes_df.where(created_at >= timestamp_lit(cutoff)),
        center_stats_df,
        "distribution_center_id",
    )
    clipped_prediction = F.greatest(prediction, F.lit(MIN_DELIVERY_HOURS))
    return scoring_df.select(
        "order_item_id", "actual_hours", clipped_prediction.alias("predicted_hours")
    )


def _smoothed_mean(
    total: ColumnOrName, count: ColumnOrName, prior_mean: float
) -> Column:
    return (null_to_zero(total) + PRIOR_ITEMS * prior_mean) / (
        null_to_zero(count) + PRIOR_ITEMS
    )
