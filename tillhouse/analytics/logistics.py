"""Distribution center analytics: fulfillment performance, inventory levels and site selection."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import to_exact_amount, safe_divide
from tillhouse.functions.columns import null_to_false, alias_columns, null_to_zero
from tillhouse.functions.geo import great_circle_km, has_coordinates
from tillhouse.functions.times import explode_date_range, hours_between, trunc_to_month
from tillhouse.models.intermediate import center_sites
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import semi_join_keys, lookup
from tillhouse.operators.nearest import (
    UNIT_VECTOR_COLUMNS,
    Site,
    with_nearest_site,
    with_unit_vector,
)
from tillhouse.operators.ranks import exact_percentiles
from tillhouse.session import checkpoint_frame, materialize

AGED_AFTER_DAYS = 90

# Below this norm, the direction of a mean of unit vectors is only floating-point noise.
_MIN_VECTOR_NORM = 1e-12


def compute_fulfillment_by_center(
    enriched_items: DataFrame, users: DataFrame, centers: DataFrame
) -> DataFrame:
    """Compute fulfillment metrics per distribution center and month.

    Includes exact delivery time percentiles, average shipping distance and the number of items for which the center
    was the closest to the customer.
    """
    group_keys = ["distribution_center_id", "sale_month"]
    created_at = F.col("order_item_created_at")
    delivered_at = F.col("order_item_delivered_at")
    shipments = enriched_items.where(delivered_at >= created_at).select(
        "user_id",
        *alias_columns(
            distribution_center_id="product_distribution_center_id",
            sale_month=trunc_to_month(created_at),
            hours=hours_between(created_at, delivered_at),
        ),
    )
    origins = centers.select(
        "distribution_center_id",
        *alias_columns(from_latitude="latitude", from_longitude="longitude"),
    )
    destinations = with_nearest_site(
        users.select("user_id", "latitude", "longitude"), center_sites(centers)
    )
    routes = lookup(
        lookup(shipments, origins, "distribution_center_id", "inner"),
        destinations,
        "user_id",
    )
    distance = great_circle_km(
        "latitude", "longitude", "from_latitude", "from_longitude"
    )
    shipment_metrics = checkpoint_frame(
        routes.select(
            *group_keys,
            "hours",
            *alias_columns(
                distance=distance, is_closest=distance <= F.col("nearest.distance_km")
            ),
        )
    )

    percentiles = exact_percentiles(
        shipment_metrics,
        group_keys,
        "hours",
        {"median_hours": 50, "p90_hours": 90},
        block_width=0.25,
    )
    totals = shipment_metrics.groupBy(*group_keys).agg(
        *alias_columns(
            delivered_items=F.count("*"),
            located_items=F.count("distance"),
            avg_distance_km=F.avg("distance"),
            closest_items=F.count_if("is_closest"),
        )
    )
    return totals.join(percentiles, group_keys).select(
        *group_keys,
        "delivered_items",
        "median_hours",
        "p90_hours",
        "located_items",
        "avg_distance_km",
        "closest_items",
    )


def compute_daily_stock(
    inventory: DataFrame, centers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily movements and end-of-day stock level, aged stock and stock value per distribution center.

    Each unit produces at most three movements: receipt, aging and sale. Movements are aggregated by day and levels
    are running totals over the calendar, which avoids exploding each unit into one row per day in stock.
    """
    valid_units = inventory.where(
        F.col("created_at").isNotNull()
        & ~null_to_false(F.col("sold_at") < F.col("created_at"))
    )
    received_date = F.to_date("created_at")
    sold_date = F.to_date("sold_at")
    cost = to_exact_amount("cost")
    aged_date = F.date_add(received_date, AGED_AFTER_DAYS + 1)
    aged_flag = (~null_to_false(sold_date <= aged_date)).cast("int")

    def build_movement(
        day: Column, received: int, sold: int, aged: Column, value: Column
    ) -> Column:
        return F.struct(
            *alias_columns(
                day=day,
                received=F.lit(received),
                sold=F.lit(sold),
                aged=aged,
                value=value,
            )
        )

    movements = valid_units.select(
        F.col("product_distribution_center_id").alias("distribution_center_id"),
        F.inline(
            F.array(
                build_movement(received_date, 1, 0, F.lit(0), cost),
                build_movement(aged_date, 0, 0, aged_flag, F.lit(None)),
                build_movement(sold_date, 0, 1, -aged_flag, -cost),
            )
        ),
    ).where(F.col("day") <= end_date)
    center_ids = centers.select("distribution_center_id")
    date_spine = center_ids.withColumn("day", explode_date_range(start_date, end_date))
    opening_balance_date = F.lit(start_date - timedelta(days=1))
    daily_totals = (
        union_all([movements, date_spine])
        .groupBy(
            "distribution_center_id",
            F.greatest("day", opening_balance_date).alias("stock_date"),
        )
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("received", "sold", "aged", "value")
            )
        )
    )

    cumulative_window = Window.partitionBy("distribution_center_id").orderBy(
        "stock_date"
    )
    stock_levels = semi_join_keys(daily_totals, center_ids).select(
        "distribution_center_id",
        "stock_date",
        *alias_columns(
            received_units="received",
            sold_units="sold",
            on_hand_units=F.sum(F.col("received") - F.col("sold")).over(
                cumulative_window
            ),
            aged_units=F.sum("aged").over(cumulative_window),
            on_hand_cost=F.sum("value").over(cumulative_window).cast("double"),
        ),
    )
    return stock_levels.where(F.col("stock_date") >= start_date)


def suggest_warehouse_sites(
    users: DataFrame, centers: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Suggest sites by running spherical k-means on customer locations, initialized with the current centers.

    Customers are pre-aggregated by coordinates. Each iteration then shuffles only one partial sum per task
    and site.
    """
    user_locations = checkpoint_frame(
        users.where(has_coordinates())
        .groupBy("latitude", "longitude")
        .agg(F.count("*").alias("users"))
    )

    def with_cluster_aggregates(sites: DataFrame, **aggregates: Column) -> DataFrame:
        assignments = with_unit_vector(with_nearest_site(user_locations, sites))
        site_stats = assignments.groupBy(F.col("nearest.site_id").alias("site_id")).agg(
            *alias_columns(**aggregates)
        )
        return sites.join(site_stats, "site_id", "left")

    sites = center_sites(centers).where(has_coordinates()).select(*Site._fields)
    weighted_means = {
        axis: F.sum(F.col(axis) * F.col("users")) / F.sum("users")
        for axis in UNIT_VECTOR_COLUMNS
    }
    for _ in range(num_iterations):
        sites = materialize(
            _update_centroids(with_cluster_aggregates(sites, **weighted_means))
        )

    total_distance = F.sum(F.col("users") * F.col("nearest.distance_km"))
    longitude = F.col("longitude")
    return with_cluster_aggregates(
        sites, users=F.sum("users"), travel=total_distance
    ).select(
        *alias_columns(
            distribution_center_id="site_id",
            latitude="latitude",
            longitude=F.when(F.abs(longitude) <= 180, longitude).otherwise(
                F.pmod(longitude + 180, 360) - 180
            ),
            assigned_users=null_to_zero("users"),
            avg_distance_km=F.round(safe_divide("travel", "users"), 3),
        )
    )


def _update_centroids(sites: DataFrame) -> DataFrame:
    """Move each site to its users' spherical centroid, unless it has no users or their mean vector is near zero."""
    x, y, z = UNIT_VECTOR_COLUMNS
    has_centroid = F.hypot(F.hypot(x, y), z) > _MIN_VECTOR_NORM
    angles = {"latitude": F.atan2(z, F.hypot(x, y)), "longitude": F.atan2(y, x)}
    new_coordinates = {
        name: F.when(has_centroid, F.degrees(angle)).otherwise(F.col(name))
        for name, angle in angles.items()
    }
    return sites.withColumns(new_coordinates).select(*Site._fields)
