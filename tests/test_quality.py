"""Tests that data quality suites store failing rows and keep running after a check raises an error."""

import pytest

from tests.support import make_timestamp, make_source, table, values
from tillhouse.quality.business_rules import (
    find_current_version_violations,
    find_revenue_mismatches,
)
from tillhouse.quality.column_tests import (
    COLUMN_TESTS,
    NotNull,
    Unique,
    find_duplicate_keys,
)
from tillhouse.quality.suite import DataQualityError, build_column_checks, run_checks
from tillhouse.session import create_report_frame
from tillhouse.storage.warehouse import TEST_RESULTS


def test_column_tests_have_unique_names():
    assert len({test.name for test in COLUMN_TESTS}) == len(COLUMN_TESTS) == 31


def test_stored_failures_are_overwritten_by_next_run(spark, warehouse):
    tests = [NotNull("products", "cost")]
    failures_table = warehouse.table(TEST_RESULTS, "not_null_products_cost")
    report = run_checks(
        warehouse,
        build_column_checks(
            make_source(spark, products=[{"id": 1}, {"id": 2, "cost": 1.0}]), tests
        ),
    )
    assert values(failures_table.read()) == [(1, None)]
    with pytest.raises(DataQualityError, match="not_null_products_cost"):
        report.raise_on_failure()

    assert run_checks(
        warehouse,
        build_column_checks(
            make_source(spark, products=[{"id": 1, "cost": 0.0}]), tests
        ),
    ).passed
    assert failures_table.read().isEmpty()


def test_check_error_is_reported_without_aborting_suite(spark, warehouse):
    tests = [
        NotNull("products", "color"),
        Unique("products", "id"),
        NotNull("products", "id"),
    ]
    report = run_checks(
        warehouse,
        build_column_checks(
            make_source(spark, products=[{"id": 1}, {"id": None}, {"id": None}]), tests
        ),
    )
    assert [(result.failures, result.passed) for result in report.results] == [
        (None, False),
        (0, True),
        (2, False),
    ]
    assert "color" in report.results[0].error


def test_duplicate_keys_distinguish_exact_duplicates_from_conflicts(spark):
    products = [{"id": 1}, {"id": 1, "name": ""}, {"id": 1, "brand": ""}, {"id": 2}]
    source = make_source(spark, web_events=[{"id": 1}] * 3, products=products)
    assert values(find_duplicate_keys(source)) == [
        ("products", 1, 3, 3),
        ("web_events", 1, 3, 1),
    ]


def test_revenue_reconciliation_has_one_cent_tolerance(spark):
    sales = create_report_frame(
        spark,
        [(1, 0.1), (1, 0.2), (2, 5.0), (3, None)],
        "order_id bigint, sale_price double",
    )
    orders = create_report_frame(
        spark,
        [(1, 0.29), (2, 5.02), (3, 9.0)],
        "order_id bigint, total_sale_amount double",
    )
    assert values(find_revenue_mismatches(sales, orders)) == [(2, 5.0, 5.02, 0.02)]


def test_zero_or_multiple_current_versions_are_violations(spark):
    schema = "id bigint, valid_to timestamp_ntz"
    products = create_report_frame(
        spark, [(1, None), (1, None), (2, make_timestamp()), (2, None)], schema
    )
    users = create_report_frame(spark, [(1, make_timestamp())], schema)
    assert values(find_current_version_violations(products, users)) == [
        ("dim_products", "1", 2),
        ("dim_users", "1", 0),
    ]
