"""First-touch and last-touch attribution of orders to traffic sources."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns, null_to_zero
from tillhouse.functions.times import interval_lit
from tillhouse.models.intermediate import with_order_revenue
from tillhouse.operators.frames import union_all
from tillhouse.operators.ordered import (
    NextValue,
    PreviousValue,
    PrecedingSum,
    find_hot_keys,
    with_window_measures,
)

LOOKBACK = timedelta(days=7)

# On timestamp ties, a window's start sorts before the touches and its end after them, so both bounds are inclusive.
_OPENS, _TOUCH, _CLOSES = range(3)


def attribute_orders(
    orders: DataFrame,
    items: DataFrame,
    events: DataFrame,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return each order's revenue with the touch count, first touch and last touch in its lookback window.

    A range join would pair every order of a high-volume account with a week of its events. Instead, the start and
    end of each order's window are unioned into the customer's event timeline, which is scanned once.
    """
    touches = events.dropna(subset=["user_id", "traffic_source", "created_at"]).select(
        "user_id",
        *alias_columns(time="created_at", phase=F.lit(_TOUCH), id="event_id"),
        *alias_columns(
            touch=F.lit(1), source="traffic_source", touched_at="created_at"
        ),
    )
    window_start = F.struct(
        *alias_columns(
            time=F.col("created_at") - interval_lit(lookback), phase=F.lit(_OPENS)
        )
    )
    window_end = F.struct(*alias_columns(time="created_at", phase=F.lit(_CLOSES)))
    window_bounds = orders.dropna(subset=["user_id", "created_at"]).select(
        "user_id",
        F.inline(F.array(window_start, window_end)),
        F.col("order_id").alias("id"),
    )

    timeline = union_all([touches, window_bounds])
    measures = {
        "touches_before": PrecedingSum("touch"),
        "next_source": NextValue("source"),
        "previous_source": PreviousValue("source"),
        "previous_time": PreviousValue("touched_at"),
    }
    hot_keys = find_hot_keys(timeline, "user_id")
    enriched_timeline = with_window_measures(
        timeline,
        "user_id",
        ["time", "phase", "id"],
        measures,
        hot_keys,
        drop_copies=True,
    )

    phase = F.col("phase")
    bounds_by_order = enriched_timeline.where(phase != _TOUCH).groupBy(
        F.col("id").alias("order_id")
    )
    touch_stats = bounds_by_order.agg(
        *alias_columns(
            touch_count=F.max("touches_before") - F.min("touches_before"),
            first_source=F.min_by("next_source", phase),
            last_source=F.max_by("previous_source", phase),
            last_touch_at=F.max_by("previous_time", phase),
        )
    ).where(F.col("touch_count") > 0)
    attributed_orders = with_order_revenue(orders.select("order_id"), items).join(
        touch_stats, "order_id", "left"
    )
    return attributed_orders.withColumn("touch_count", null_to_zero("touch_count"))
