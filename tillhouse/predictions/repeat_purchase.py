"""Predict which existing customers will make a repeat purchase."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns
from tillhouse.functions.times import timestamp_lit, interval_lit, seconds_between
from tillhouse.models.intermediate import filter_valid_customer_orders
from tillhouse.predictions.logistic import fit_logistic_regression
from tillhouse.session import checkpoint_frame

HORIZON = timedelta(days=90)
TRAINING_SNAPSHOTS = 3


def predict_repeat_purchases(
    orders: DataFrame,
    cutoff: datetime,
    horizon: timedelta = HORIZON,
    training_snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Return the `probability` of an order within the horizon, and the outcome, for each customer as of `cutoff`.

    The features are recency, order frequency, and the orders expected since the last one at the customer's earlier
    rate. The model trains on point-in-time customer snapshots taken one horizon before the cutoff, two horizons
    before and so on, so every label is known by the cutoff. `training_snapshots` caps the number of labeled rows
    per customer.
    """
    snapshots_df = checkpoint_frame(
        _build_customer_snapshots(
            filter_valid_customer_orders(orders), cutoff, horizon, training_snapshots
        )
    )
    order_count = F.col("prior_orders")
    recency = F.col("since_last")
    tenure = F.col("since_first")
    # Add one horizon to each duration so that a single order doesn't produce an infinite order rate.
    features = [
        recency,
        F.log(order_count / (tenure + 1)),
        F.log1p(recency * order_count / (tenure - recency + 1)),
    ]
    probability = fit_logistic_regression(
        snapshots_df.where(F.col("horizons_back") > 0), features, "ordered_again"
    )
    scoring_df = snapshots_df.where(F.col("horizons_back") == 0)
    return scoring_df.select(
        "user_id", "prior_orders", "ordered_again", probability.alias("probability")
    )


def _build_customer_snapshots(
    orders: DataFrame, cutoff: datetime, horizon: timedelta, training_snapshots: int
) -> DataFrame:
    """Return one row per customer and snapshot time, with the time since their first and last orders in horizons."""
    exploded_df = orders.withColumn(
        "horizons_back", F.explode(F.sequence(F.lit(0), F.lit(training_snapshots)))
    )
    created_at = F.col("created_at")
    horizon_interval = interval_lit(horizon)
    snapshot_time = timestamp_lit(cutoff) - horizon_interval * F.col("horizons_back")
    is_prior = created_at < snapshot_time
    horizons_since_order = F.when(
        is_prior, seconds_between(created_at, snapshot_time) / horizon.total_seconds()
    )
    grouped_orders = exploded_df.where(
        created_at < snapshot_time + horizon_interval
    ).groupBy("user_id", "horizons_back")
    return grouped_orders.agg(
        *alias_columns(
            prior_orders=F.count_if(is_prior),
            since_last=F.min(horizons_since_order),
            since_first=F.max(horizons_since_order),
            ordered_again=F.bool_or(~is_prior),
        )
    ).where(F.col("prior_orders") > 0)
