"""Data quality queries over a folder of the shop's Parquet tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import RUN_TIME
from tillhouse.models.histories import ALL_SNAPSHOTS
from tillhouse.models.staging import Staging
from tillhouse.plans.build import Build
from tillhouse.plans.snapshots import rebuild_history
from tillhouse.quality import business_rules, column_tests
from tillhouse.quality.drift import find_stale_orders
from tillhouse.quality.suite import (
    build_business_rule_checks,
    build_column_checks,
    run_checks,
)
from tillhouse.session import run_concurrently, create_report_frame
from tillhouse.sources.readers import DataFrameSource, ParquetFolder, open_source
from tillhouse.sources.registry import SOURCE_TABLES
from tillhouse.storage.warehouse import Warehouse


def column_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared column tests, store the failing rows, and return the failure count per test."""
    report = run_checks(
        Warehouse.scratch(spark),
        build_column_checks(DataFrameSource(_read_source_tables(spark, data_dir))),
    )
    test_results = zip(column_tests.COLUMN_TESTS, report.results, strict=True)
    return create_report_frame(
        spark,
        [
            (test.table, test.column, test.kind, result.failures, result.passed)
            for test, result in test_results
        ],
        "table_name string, column_name string, test_name string, failures bigint, passed boolean",
    )


def business_rule_test_suite(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the snapshot and fact tables, run the six business rules, and return the failure count per rule."""
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    histories = run_concurrently(
        spark,
        partial(rebuild_history, warehouse, source=source),
        ALL_SNAPSHOTS.values(),
    )
    build = Build(
        source,
        warehouse,
        run_time,
        ready=dict(zip(ALL_SNAPSHOTS, histories, strict=True)),
    )
    build.write("fact_orders", "fact_sales")
    report = run_checks(warehouse, build_business_rule_checks(build.rows, run_time))
    report_rows = [
        (result.name, result.failures, result.passed) for result in report.results
    ]
    return create_report_frame(
        spark, report_rows, "test_name string, failures bigint, passed boolean"
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records missing a required value, including values required only in certain states."""
    return column_tests.find_missing_values(open_source(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order statuses, event types and traffic sources that are not among the accepted values."""
    return column_tests.find_unaccepted_values(open_source(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items that reference a nonexistent order or product."""
    return column_tests.find_foreign_key_violations(open_source(spark, data_dir))


def check_future_dates(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return orders, order items and users created after the run time."""
    staging = Staging.of_folder(spark, data_dir)
    return business_rules.find_future_dates(
        staging.orders, staging.items, staging.users, run_time
    )


def check_order_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose declared item count differs from the actual number of item rows."""
    staging = Staging.of_folder(spark, data_dir)
    return business_rules.find_item_count_mismatches(staging.orders, staging.items)


def check_negative_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative sale prices, product costs and retail prices."""
    staging = Staging.of_folder(spark, data_dir)
    return business_rules.find_negative_prices(staging.items, staging.products)


def check_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose lifecycle timestamps are out of order or inconsistent with their status."""
    return business_rules.find_invalid_status_transitions(
        Staging.of_folder(spark, data_dir).orders
    )


def raw_copy_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that would be stale in an insert-only raw copy, with the columns that differ."""
    source = ParquetFolder(spark, data_dir)
    return find_stale_orders(source.read("shop_orders"), source.read("order_changes"))


def _read_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    source = open_source(spark, data_dir)
    return {name: source.read(name) for name in SOURCE_TABLES}
