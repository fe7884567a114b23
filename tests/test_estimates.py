"""Tests that approximate reports stay within their error bounds and center placement matches a reference k-means."""

from collections import Counter

import numpy as np
import pytest

from tests.geometry import distance_km, to_lat_lon, to_unit_vector
from tests.support import (
    assert_same_rows,
    sample_data_dir,
    fetch_sql_rows,
    values,
    write_parquet_tables,
)
from tillhouse.analytics import queries, sketches
from tillhouse.models.staging import Staging
from tillhouse.storage.warehouse import INTERMEDIATE


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request):
    return (
        sample_data_dir("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_folder")
    )


def test_active_users_are_within_five_percent(spark, folder):
    exact = fetch_sql_rows(
        """SELECT month, traffic_source, grouping(traffic_source) = 1,
                  count(DISTINCT user_id), count(DISTINCT session_id)
           FROM (SELECT *, date_trunc('month', created_at)::DATE AS month FROM web_events WHERE month IS NOT NULL)
           GROUP BY month, ROLLUP (traffic_source)""",
        folder,
    )
    estimated = values(queries.approx_active_users(spark, folder))
    assert len(estimated) == len(exact)
    assert {row[:3]: row[3:] for row in estimated} == {
        row[:3]: pytest.approx(row[3:], rel=0.05) for row in exact
    }


def test_daily_sketches_handle_late_and_duplicate_events(spark, warehouse, odd_folder):
    events = Staging.of_folder(spark, odd_folder).events
    sketch_table = warehouse.table(INTERMEDIATE, "daily_activity")
    for condition in ("event_id > 200", "event_id < 300"):
        sketches.merge_daily_activity(sketch_table, events.where(condition))
    assert values(sketches.estimate_monthly_activity(sketch_table.read())) == values(
        queries.approx_active_users(spark, odd_folder)
    )


def test_delivery_percentile_rank_error_is_within_half_a_percent(spark, folder):
    groups = fetch_sql_rows(
        """SELECT country, date_trunc('quarter', o.created_at)::DATE,
                  list((epoch_us(delivered_at) - epoch_us(o.created_at)) / 3.6e9)
           FROM shop_orders o LEFT JOIN shop_users u ON u.id = user_id
           WHERE delivered_at >= o.created_at GROUP BY ALL""",
        folder,
    )
    hours_by_group = {
        (country, quarter): np.array(hours) for country, quarter, hours in groups
    }
    for country, quarter, count, *estimates in values(
        queries.approx_delivery_percentiles(spark, folder)
    ):
        hours = hours_by_group.pop((country, quarter))
        assert count == len(hours)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in hours
            assert (
                np.mean(hours < estimate) - 0.005
                <= quantile
                <= np.mean(hours <= estimate) + 0.005
            )
    assert not hours_by_group


def test_popular_pages_include_frequent_and_exclude_rare_pages(spark, folder):
    view_counts = Counter(
        fetch_sql_rows(
            """SELECT date_trunc('month', created_at)::DATE AS month, split_part(uri, '?', 1) FROM web_events
               WHERE event_type = 'product' AND month IS NOT NULL AND uri IS NOT NULL""",
            folder,
        )
    )
    monthly_totals = Counter(month for month, _ in view_counts.elements())
    popular_pages = values(queries.approx_popular_pages(spark, folder))
    assert {row[:2] for row in popular_pages} >= {
        key
        for key, count in view_counts.items()
        if count >= 0.004 * monthly_totals[key[0]]
    }
    for month, page, estimate, total in popular_pages:
        assert total == monthly_totals[month]
        assert (
            view_counts[month, page]
            >= 0.002 * total
            >= abs(estimate - view_counts[month, page])
        )


def test_center_placement_matches_ten_kmeans_iterations(spark, folder):
    has_location_sql = (
        "WHERE latitude IS NOT NULL AND longitude IS NOT NULL ORDER BY id"
    )
    users = fetch_sql_rows(
        f"SELECT latitude, longitude FROM shop_users {has_location_sql}", folder
    )
    centers = fetch_sql_rows(
        f"SELECT id, latitude, longitude FROM distribution_centers {has_location_sql}",
        folder,
    )
    sites, vectors = [center[1:] for center in centers], np.array(
        [to_unit_vector(user) for user in users]
    ).reshape(-1, 3)

    def assign_users_to_sites():
        chord_distances = [
            np.linalg.norm(vectors - to_unit_vector(site), axis=1).round(10)
            for site in sites
        ]
        return [
            np.flatnonzero(np.argmin(chord_distances, axis=0) == site_index)
            for site_index in range(len(sites))
        ]

    for _ in range(10):
        clusters = zip(sites, assign_users_to_sites(), strict=True)
        sites = [
            to_lat_lon(vectors[members].sum(axis=0)) if len(members) else site
            for site, members in clusters
        ]

    expected = []
    for center, site, members in zip(
        centers, sites, assign_users_to_sites(), strict=True
    ):
        mean_km = (
            round(
                sum(distance_km(users[user_index], site) for user_index in members)
                / len(members),
                3,
            )
            if len(members)
            else None
        )
        expected.append((center[0], *site, len(members), mean_km))
    assert_same_rows(queries.center_placement(spark, folder).collect(), expected)


def test_site_between_antipodal_users_does_not_move(spark, tmp_path):
    users = [
        {"id": user_id, "latitude": 0.0, "longitude": longitude}
        for user_id, longitude in enumerate((90.0, -90.0))
    ]
    centers = [{"id": 1, "latitude": 0.0, "longitude": 0.0}]
    folder = write_parquet_tables(
        tmp_path, {"shop_users": users, "distribution_centers": centers}
    )
    assert values(queries.center_placement(spark, folder)) == [
        (1, 0.0, 0.0, 2, 10007.543)
    ]
