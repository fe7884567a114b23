"""Tests for scheduled jobs on a partitioned warehouse: incremental merges, resumption and retries."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    NO_BROADCAST_CONF,
    SimulatedCrash,
    assert_matches_reference_sql,
    assert_same_rows,
    sample_data_dir,
    make_timestamp,
    get_physical_plan,
    session_settings,
    make_source,
    find_shuffled_scans,
    fetch_sql_rows,
    stopping_before_commit,
    table,
    values,
    write_parquet_tables,
)
from tillhouse.defaults import RUN_TIME
from tillhouse.plans.build import Build, get_layer_models
from tillhouse.plans.incremental import (
    INCREMENTAL_FACTS,
    LOADED_AT_COLUMN,
    get_lifecycle_table,
    refresh_funnel,
    refresh_lifecycle,
)
from tillhouse.plans.refreshes import (
    HEAVY_MARTS,
    daily_refresh,
    full_build,
    weekly_refresh,
)
from tillhouse.plans.staging_views import publish_staging
from tillhouse.queries import QUERIES
from tillhouse.sources.readers import DataFrameSource, ParquetFolder, RawLayer
from tillhouse.sources.registry import SOURCE_TABLES
from tillhouse.storage.catalog import LiveDatabaseError
from tillhouse.storage.warehouse import (
    INTERMEDIATE,
    MARTS,
    RAW,
    TEST_RESULTS,
    Warehouse,
)

SALES_REPORTS = (
    "monthly_sales_growth",
    "top_performing_brands",
    "monthly_revenue_by_calendar",
    "order_report",
    "sales_calendar",
)


def assert_tables_match_reference_sql(warehouse, data_dir, layer, table_names):
    for name in table_names:
        actual_df = warehouse.table(layer, name).read().drop(LOADED_AT_COLUMN)
        assert_same_rows(
            actual_df.collect(), fetch_sql_rows(f"SELECT * FROM ${name}", data_dir)
        )


def order(order_id, status, updated_day):
    return {
        "order_id": order_id,
        "status": status,
        "updated_at": None if updated_day is None else make_timestamp(days=updated_day),
    }


def refresh_and_collect_orders(warehouse, run_day, orders, full_refresh=False):
    Build(
        make_source(warehouse.spark, shop_orders=orders),
        warehouse,
        make_timestamp(days=run_day),
        full_refresh,
    ).write("fact_orders")
    rows = values(
        warehouse.table(MARTS, "fact_orders").read(),
        "order_id",
        "order_status",
        LOADED_AT_COLUMN,
    )
    return [
        (order_id, status, (loaded_at - make_timestamp()).days)
        for order_id, status, loaded_at in rows
    ]


def test_fact_merges_only_rows_after_watermark_unless_full_refresh(warehouse):
    fact_table = warehouse.table(MARTS, "fact_orders")
    refresh_and_collect_orders(warehouse, 10, [order(1, "old", 1), order(20, "old", 5)])

    orders = [
        order(1, "new", 6),
        order(20, "equal", 5),
        order(21, "undated", None),
        order(40, "new", 7),
    ]
    assert refresh_and_collect_orders(warehouse, 11, orders) == [
        (1, "new", 11),
        (20, "old", 10),
        (40, "new", 11),
    ]
    merged_version = fact_table.version()
    assert "Join" not in get_physical_plan(fact_table.read())

    refresh_and_collect_orders(warehouse, 12, orders)
    assert fact_table.version() == merged_version
    assert refresh_and_collect_orders(
        warehouse, 13, orders[1:3], full_refresh=True
    ) == [(20, "equal", 13), (21, "undated", 13)]


@pytest.mark.parametrize(
    "first", [[], [order(1, "old", None)]], ids=["empty", "undated"]
)
def test_fact_without_watermark_loads_all_rows(warehouse, first):
    refresh_and_collect_orders(warehouse, 1, first)
    assert refresh_and_collect_orders(
        warehouse, 2, [order(1, "new", None), order(2, "new", 0)]
    ) == [(1, "new", 2), (2, "new", 2)]


def test_retracted_stage_is_deleted_from_lifecycle(spark, warehouse):
    shipped_orders = [
        {
            "order_id": order_id,
            "created_at": make_timestamp(),
            "shipped_at": make_timestamp(days=1),
        }
        for order_id in (1, 2, 20)
    ]
    refresh_lifecycle(warehouse, table(spark, "shop_orders", shipped_orders))
    changes = [
        {"change_id": 5, "order_id": 1, "created_at": make_timestamp()},
        {"change_id": 6, "order_id": 20},
    ]
    for batch in (changes, changes, [shipped_orders[0] | {"change_id": 4}]):
        refresh_lifecycle(
            warehouse,
            table(spark, "shop_orders", []),
            table(spark, "order_changes", batch),
        )
    assert values(get_lifecycle_table(warehouse).read(), "order_id", "event_seq") == [
        (1, 1),
        (2, 1),
        (2, 2),
    ]


def test_funnel_recomputes_only_changed_partitions(spark, warehouse, odd_folder):
    events_df = ParquetFolder(spark, odd_folder).read("web_events")
    events_table = RawLayer(warehouse).table("web_events")
    funnel_table = warehouse.table(MARTS, "fact_funnel")
    is_late = "id % 2 = 0 AND (created_at IS NULL OR month(created_at) = 3)"
    erroneous_df = table(
        spark,
        "web_events",
        [{"id": -9, "event_type": "cart", "created_at": make_timestamp(days=160)}],
    )
    events_table.replace(events_df.where(f"NOT ({is_late})").union(erroneous_df))
    assert len(refresh_funnel(funnel_table, events_table)) > 10

    events_table.replace_partitions(["2025-06"], events_df.where(is_late))
    assert refresh_funnel(funnel_table, events_table) == {"2025-03", "2025-06", "none"}
    assert refresh_funnel(funnel_table, events_table) == set()
    assert_tables_match_reference_sql(warehouse, odd_folder, MARTS, ["fact_funnel"])


def test_full_build_resumes_without_rebuilding_committed_tables(
    spark, warehouse, odd_folder
):
    source = ParquetFolder(spark, odd_folder)
    with stopping_before_commit("fact_orders"), pytest.raises(SimulatedCrash):
        full_build(source, warehouse, RUN_TIME, prefix="resumed_")
    assert "daily_kpis" not in warehouse.table_names(MARTS)

    report = full_build(source, warehouse, RUN_TIME, prefix="resumed_")
    assert {
        stored_table.version().number
        for stored_table in warehouse.all_tables().values()
    } == {1}
    assert (
        len(report.row_counts),
        len(report.tests.results),
        len(warehouse.table_names(TEST_RESULTS)),
    ) == (31, 37, 37)
    assert [result.error for result in report.tests.results] == [None] * 37
    assert_tables_match_reference_sql(
        warehouse, odd_folder, INTERMEDIATE, get_layer_models(INTERMEDIATE)
    )
    assert_tables_match_reference_sql(
        warehouse,
        odd_folder,
        MARTS,
        set(get_layer_models(MARTS)) - {"dim_products", "dim_users"},
    )

    for report in map(QUERIES.get, SALES_REPORTS):
        assert not re.findall(
            "raw/(order_items|inventory_items|shop_orders)",
            get_physical_plan(report(spark, warehouse.root)),
        )
        assert_matches_reference_sql(report(spark, warehouse.root), report, odd_folder)


def test_daily_and_weekly_refreshes_can_be_retried_after_crash(
    spark, warehouse, odd_folder
):
    source = ParquetFolder(spark, odd_folder)
    with stopping_before_commit("dim_products"), pytest.raises(SimulatedCrash):
        daily_refresh(source, warehouse, RUN_TIME)
    assert sorted(daily_refresh(source, warehouse, RUN_TIME)) == warehouse.table_names(
        MARTS
    )
    assert_tables_match_reference_sql(
        warehouse,
        odd_folder,
        MARTS,
        ["fact_orders", "daily_kpis", "product_performance"],
    )

    with stopping_before_commit("cohort_retention"), pytest.raises(SimulatedCrash):
        weekly_refresh(source, warehouse, RUN_TIME)
    weekly_refresh(source, warehouse, RUN_TIME)
    assert_tables_match_reference_sql(warehouse, odd_folder, MARTS, HEAVY_MARTS)


def test_staging_views_drop_null_keys_and_nullify_malformed_timestamps(
    spark, warehouse
):
    for name, table_spec in SOURCE_TABLES.items():
        warehouse.table(RAW, name).create(table_spec.schema)
    # Synthetic timestamp strings, one of which is deliberately malformed.
    users_df = table(
        spark,
        "shop_users",
        [{"id": 1, "city": "2025-01-01"}, {"id": 2, "city": "soon"}, {"id": None}],
    )
    warehouse.table(RAW, "shop_users").replace(
        users_df.withColumn("created_at", users_df.city)
    )
    staged_df = spark.table(
        publish_staging(warehouse, prefix="refreshes_")["shop_users"]
    )
    assert values(staged_df, "user_id", "created_at") == [
        (1, make_timestamp()),
        (2, None),
    ]

    with pytest.raises(LiveDatabaseError):
        QUERIES["staging_layer_build"](
            spark, sample_data_dir("sf0.001"), prefix="refreshes_"
        )
    assert spark.table("refreshes_staging.stg_users").count() == 2


def test_full_build_keeps_rows_with_malformed_timestamps(spark, warehouse, tmp_path):
    data_dir = write_parquet_tables(tmp_path / "shop", generate_edge_case_tables())
    users = pq.read_table(f"{data_dir}/shop_users.parquet").drop_columns("created_at")
    # Synthetic timestamp strings, the first of which is deliberately malformed.
    timestamps = pa.array(["soon", *["2025-01-01 00:00:00"] * (len(users) - 1)])
    pq.write_table(
        users.append_column("created_at", timestamps), f"{data_dir}/shop_users.parquet"
    )
    assert values(QUERIES["stg_users"](spark, data_dir), "created_at") == [
        (make_timestamp(),)
    ] * (len(users) - 1) + [(None,)]
    report = full_build(
        ParquetFolder(spark, data_dir), warehouse, RUN_TIME, prefix="untyped_"
    )
    assert report.row_counts["dim_users"] == len(users)


def test_daily_refresh_loads_corrected_extract_for_same_run_time(
    spark, warehouse, odd_folder
):
    source = ParquetFolder(spark, odd_folder)
    for products in (
        [{"id": 1, "retail_price": 5.0}],
        [{"id": 1, "retail_price": 6.0}, {"id": 2}],
    ):
        daily_refresh(
            DataFrameSource({"products": table(spark, "products", products)}, source),
            warehouse,
            RUN_TIME,
        )
    performance_df = warehouse.table(MARTS, "product_performance").read()
    assert values(performance_df, "product_id", "retail_price") == [(1, 6.0), (2, None)]


def test_table_layout_is_independent_of_input_size(spark):
    layouts = set()
    for scale_factor in ("sf0.001", "sf0.1"):
        warehouse = Warehouse.scratch(spark)
        Build(
            ParquetFolder(spark, sample_data_dir(scale_factor)), warehouse, RUN_TIME
        ).write("fact_orders")
        layouts.add(warehouse.table(MARTS, "fact_orders").version().layout)
    assert [layout.cluster_by for layout in layouts] == ["order_date"]


@pytest.mark.parametrize("name", INCREMENTAL_FACTS)
def test_merge_filters_inputs_to_batch_before_shuffle(
    spark, warehouse, odd_folder, name
):
    fact = INCREMENTAL_FACTS[name]
    build = Build(ParquetFolder(spark, odd_folder), warehouse, RUN_TIME)
    batch_df = Build(
        make_source(spark, **generate_edge_case_tables()), warehouse, RUN_TIME
    ).rows(fact.source.staging_name)
    with session_settings(spark, NO_BROADCAST_CONF):
        shuffled_scans = find_shuffled_scans(
            fact.rows_for(batch_df, batch_df.count(), build.rows)
        )
    assert not [
        scan
        for scan in shuffled_scans
        if odd_folder in scan and "distribution_centers" not in scan
    ]
