"""Tests that jobs reuse results from earlier steps instead of rescanning tables."""

import pytest

from tests.support import (
    ID_RANGE_LAYOUT,
    make_timestamp,
    recorded_plans,
    count_file_scans,
    make_source,
    values,
    write_parquet_tables,
)
from tillhouse.plans.build import Build
from tillhouse.plans.refreshes import full_build
from tillhouse.quality.column_tests import COLUMN_TESTS, NotNull, RowTest
from tillhouse.quality.suite import build_column_checks, run_checks
from tillhouse.session import create_report_frame, materialize_with_count
from tillhouse.sources.readers import ParquetFolder
from tillhouse.storage.layouts import UNPARTITIONED
from tillhouse.storage.warehouse import MARTS, TEST_RESULTS


@pytest.mark.parametrize("layout", [UNPARTITIONED, ID_RANGE_LAYOUT])
def test_cached_aggregates_avoid_scans_and_are_never_stale(spark, warehouse, layout):
    writer = warehouse.table(MARTS, "numbers", layout).noting("max(id)")
    reader = warehouse.table(MARTS, "numbers")
    for df, expected_max in (
        (spark.range(40).where("id < 0"), None),
        (spark.range(40), "39"),
    ):
        writer.replace(df)
        with recorded_plans() as plans:
            assert reader.total("max(id)") == expected_max
        assert not plans
    writer.append(spark.range(50, 51))
    assert reader.total("max(id)") == "50"


def test_materialize_with_count_returns_row_count(spark):
    numbers_df = spark.range(9).selectExpr("nullif(id % 3, 0) AS id")
    dfs = (numbers_df, numbers_df.limit(0), numbers_df.where("id > 5").distinct())
    assert [materialize_with_count(df)[1] for df in dfs] == [9, 0, 0]


def test_merge_reuses_watermark_and_user_order_stats(spark, warehouse):
    orders = [
        {
            "order_id": order_id,
            "user_id": 7,
            "created_at": make_timestamp(days=order_id),
        }
        for order_id in (1, 2)
    ]
    initial_items = [{"id": 1, "updated_at": make_timestamp(microseconds=10)}]
    Build(
        make_source(spark, order_items=initial_items), warehouse, make_timestamp(days=3)
    ).write("fact_sales")

    new_items = [
        {
            "id": item_id,
            "user_id": user_id,
            "updated_at": make_timestamp(microseconds=11),
        }
        for item_id, user_id in ((2, 7), (3, None))
    ]
    items = [*new_items, new_items[0], initial_items[0] | {"id": 4}]
    source = make_source(
        spark, shop_users=[{"id": 7}], shop_orders=orders, order_items=items
    )
    build = Build(source, warehouse, make_timestamp(days=4), fold=False)
    build.write("user_order_stats")
    with recorded_plans() as plans:
        build.write("fact_sales")
    assert (
        count_file_scans(plans, "/fact_sales/"),
        count_file_scans(plans, "/user_order_stats/"),
    ) == (0, 1)
    merged_rows = values(build.rows("fact_sales"), "order_item_id", "customer_status")
    assert merged_rows == [(1, None), (2, "Returning"), (2, "Returning"), (3, None)]


def test_compacting_single_delta_avoids_self_join(spark, warehouse):
    stored_table = warehouse.table(MARTS, "numbers", ID_RANGE_LAYOUT)
    schema = "id bigint, owner string"
    stored_table.replace(
        create_report_frame(
            spark,
            [(1, "a"), (2, None), (16, "moved"), (32, "removed"), (48, "b")],
            schema,
        )
    )
    folders_before = stored_table.version().folders
    changes_df = create_report_frame(
        spark, [(3, "a"), (3, "a"), (4, None), (5, "moved")], schema
    )
    stored_table.amend(
        changes_df,
        ["owner"],
        removed_keys=create_report_frame(spark, [["removed"], ["a"]], "owner string"),
    )
    (delta,) = stored_table.version().amendments
    with recorded_plans() as plans:
        stored_table.fold()
    assert values(stored_table.read()) == [
        (2, None),
        (3, "a"),
        (3, "a"),
        (4, None),
        (5, "moved"),
        (48, "b"),
    ]
    assert stored_table.version().folders["3"] == folders_before["3"]
    assert max(count_file_scans([plan], delta) for plan in plans) == 1


def test_row_level_checks_share_one_scan_and_store_same_failures(
    spark, warehouse, tmp_path
):
    # Synthetic events; all but the first are deliberately invalid.
    valid_event = {
        "id": 1,
        "sequence_number": 1,
        "session_id": "",
        "event_type": "cart",
    }
    events = [
        valid_event,
        {"id": 2},
        {"id": 2},
        valid_event | {"id": None, "event_type": "Cart"},
        valid_event | {"traffic_source": ""},
    ]
    source = ParquetFolder(
        spark, write_parquet_tables(tmp_path / "shop", {"web_events": events})
    )
    tests = [
        test
        for test in COLUMN_TESTS
        if test.table == "web_events" and isinstance(test, RowTest)
    ]
    with recorded_plans() as plans:
        report = run_checks(warehouse, build_column_checks(source, tests))
    assert (
        count_file_scans(plans, "/web_events.parquet"),
        count_file_scans(plans, f"/{TEST_RESULTS}/"),
    ) == (1, 0)
    assert [result.failures for result in report.results] == [1, 2, 2, 1, 1]
    for test in tests:
        assert values(warehouse.table(TEST_RESULTS, test.name).read()) == values(
            test.failures(source)
        )


def test_check_error_does_not_affect_other_checks_on_same_table(spark, warehouse):
    tests = [NotNull("products", column) for column in ("color", "id", "cost")]
    report = run_checks(
        warehouse, build_column_checks(make_source(spark, products=[{"id": 1}]), tests)
    )
    assert [result.failures for result in report.results] == [None, 0, 1]


def test_full_build_reports_row_counts_without_scanning_tables(
    spark, warehouse, monkeypatch
):
    source = make_source(
        spark, web_events=[{"id": 1}, {"id": 1}, {"id": None}], products=[{"id": 1}]
    )
    with recorded_plans() as plans:
        # Row counts are collected after the data tests, so discard the plans recorded up to that point.
        monkeypatch.setattr(
            "tillhouse.plans.refreshes._run_all_checks", lambda build: plans.clear()
        )
        row_counts = full_build(
            source, warehouse, make_timestamp(), min_rows=0, prefix="counted_"
        ).row_counts
    assert count_file_scans(plans, warehouse.root) == 0
    assert (
        row_counts["web_events"],
        row_counts["stg_events"],
        row_counts["stg_orders"],
    ) == (3, 2, 0)
    for name, stored_table in warehouse.all_tables().items():
        assert row_counts[name.partition(".")[2]] == stored_table.read().count()
