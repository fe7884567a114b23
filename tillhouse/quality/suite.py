"""Run data tests and store failing rows in the test_results layer, one table per test."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.quality import business_rules as rules
from tillhouse.quality.column_tests import (
    COLUMN_TESTS,
    ColumnTest,
    RowTest,
    find_failing_rows,
)
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.readers import DataFrameSource, Source
from tillhouse.storage.table import ROW_COUNT_EXPR
from tillhouse.storage.warehouse import TEST_RESULTS, Warehouse

logger = logging.getLogger(__name__)

Checks = Mapping[str, Callable[[], DataFrame]]

# With fewer tests on a table, materializing its failing rows adds as many steps as the shared scan saves.
MIN_TESTS_PER_SHARED_SCAN = 3


class DataQualityError(RuntimeError):
    """One or more data tests failed."""


@dataclass(frozen=True)
class CheckResult:
    """A test's failing row count, or the error that prevented it from running."""

    name: str
    failures: int | None
    error: str | None = None

    @property
    def passed(self) -> bool:
        return self.failures == 0


@dataclass(frozen=True)
class SuiteReport:
    """The results of a test suite run. The suite passes only if every test passes."""

    results: tuple[CheckResult, ...]

    @property
    def failed_names(self) -> list[str]:
        return [result.name for result in self.results if not result.passed]

    @property
    def passed(self) -> bool:
        return not self.failed_names

    def raise_on_failure(self) -> None:
        if not self.passed:
            raise DataQualityError(f"Failed data tests: {', '.join(self.failed_names)}")


def build_column_checks(
    source: Source, tests: Iterable[ColumnTest] = COLUMN_TESTS
) -> Checks:
    """Bind the declared column tests to a source.

    Row-level tests on the same table share one eager scan and then read only the failing rows it found.
    """
    tests = list(tests)
    prefiltered = _prefilter_source(
        source, [test for test in tests if isinstance(test, RowTest)]
    )
    return {
        test.name: partial(
            test.failures, prefiltered if isinstance(test, RowTest) else source
        )
        for test in tests
    }


def build_business_rule_checks(
    read_table: Callable[[str], DataFrame], run_time: datetime
) -> Checks:
    """Bind the six business rules to the warehouse views and tables that `read_table` returns by name."""
    orders = partial(read_table, "stg_orders")
    items = partial(read_table, "stg_order_items")
    return {
        "future_dates": lambda: rules.find_future_dates(
            orders(), items(), read_table("stg_users"), run_time
        ),
        "order_item_count_match": lambda: rules.find_item_count_mismatches(
            orders(), items()
        ),
        "positive_prices": lambda: rules.find_negative_prices(
            items(), read_table("stg_products")
        ),
        "revenue_consistency": lambda: rules.find_revenue_mismatches(
            read_table("fact_sales"), read_table("fact_orders")
        ),
        "one_current_record": lambda: rules.find_current_version_violations(
            read_table("snapshot_products"), read_table("snapshot_users")
        ),
        "valid_order_status_transitions": lambda: rules.find_invalid_status_transitions(
            orders()
        ),
    }


def run_checks(warehouse: Warehouse, checks: Checks) -> SuiteReport:
    """Run every test, even if others fail or raise, and overwrite its stored failing rows."""

    def run_check(name: str) -> CheckResult:
        table = warehouse.table(TEST_RESULTS, name).noting(ROW_COUNT_EXPR)
        try:
            table.replace(checks[name]().hint("rebalance"))
            return CheckResult(name, table.count())
        except Exception as error:
            logger.exception("Data test %s could not run", name)
            return CheckResult(name, None, str(error))

    report = SuiteReport(tuple(run_concurrently(warehouse.spark, run_check, checks)))
    if not report.passed:
        logger.error(
            "%d of %d data tests failed: %s",
            len(report.failed_names),
            len(checks),
            report.failed_names,
        )
    return report


def _prefilter_source(source: Source, tests: Sequence[RowTest]) -> Source:
    """Return a source where each table with enough tests to share a scan is filtered to rows that fail any of them."""
    filtered_tables = {}
    for name in dict.fromkeys(test.table for test in tests):
        table_tests = [test for test in tests if test.table == name]
        if len(table_tests) >= MIN_TESTS_PER_SHARED_SCAN:
            try:
                filtered_tables[name] = materialize(
                    find_failing_rows(source.read(name), table_tests)
                )
            except Exception:
                # A broken test must not block the others. Its error is reported when it runs individually.
                logger.warning(
                    "The tests of %s can't share a scan", name, exc_info=True
                )
    return DataFrameSource(filtered_tables, fallback=source)
