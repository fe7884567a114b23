"""Generic single-column tests and their definitions for the source tables.

String comparisons are exact, and nulls fail only `NotNull`. Failing rows include just the key and the columns
the test references, so column pruning avoids reading the full table for each test.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, row_hash, alias_columns
from tillhouse.functions.shop import EVENT_TRAFFIC_SOURCES, EVENT_TYPES, ORDER_STATUSES
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import anti_join_keys
from tillhouse.sources.readers import Source
from tillhouse.sources.registry import SOURCE_TABLES


@dataclass(frozen=True)
class ColumnTest(ABC):
    """Base class for a test on one `column` of a source `table`."""

    table: str
    column: str
    kind: ClassVar[str]

    @property
    def name(self) -> str:
        """The name used for the test in reports and for its failures table."""
        return f"{self.kind}_{self.table}_{self.column}"

    @abstractmethod
    def failures(self, source: Source) -> DataFrame:
        """Return the failures. An empty result means the test passes."""


@dataclass(frozen=True)
class RowTest(ColumnTest):
    """A test that evaluates each row independently, so filtering out passing rows doesn't change its result."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def looked_at(self) -> set[str]:
        """Return the names of the columns the test requires. May also include tokens that aren't column names."""
        return {self.column}


@dataclass(frozen=True)
class Unique(ColumnTest):
    """Reports one failure per duplicated value."""

    kind = "unique"

    def failures(self, source: Source) -> DataFrame:
        return _count_occurrences(source.read(self.table), self.column).where(
            F.col("occurrences") > 1
        )


@dataclass(frozen=True)
class NotNull(RowTest):
    """Reports one failure per row that matches the SQL condition `where` and has a null in the column."""

    where: str = "true"
    kind = "not_null"

    def is_broken(self) -> Column:
        """Return a predicate that is true for failing rows."""
        return F.col(self.column).isNull() & F.expr(self.where)

    def looked_at(self) -> set[str]:
        return {
            SOURCE_TABLES[self.table].key,
            self.column,
            *re.findall(r"\w+", self.where),
        }

    def failures(self, source: Source) -> DataFrame:
        df = source.read(self.table)
        required_columns = self.looked_at()
        return df.where(self.is_broken()).select(
            *(name for name in df.columns if name in required_columns)
        )


@dataclass(frozen=True)
class AcceptedValues(RowTest):
    """Reports one failure per distinct value that is not in `values`."""

    values: tuple[str, ...]
    kind = "accepted_values"

    def is_broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def failures(self, source: Source) -> DataFrame:
        return _count_occurrences(
            source.read(self.table).where(self.is_broken()), self.column
        )


@dataclass(frozen=True)
class ForeignKey(ColumnTest):
    """Reports one failure per row whose value has no matching key in the `parent` table."""

    parent: str
    kind = "relationships"

    def failures(self, source: Source) -> DataFrame:
        parent_keys_df = source.read(self.parent).select(
            F.col(SOURCE_TABLES[self.parent].key).alias(self.column)
        )
        child_df = source.read(self.table).select(
            SOURCE_TABLES[self.table].key, self.column
        )
        return anti_join_keys(
            child_df.where(F.col(self.column).isNotNull()), parent_keys_df
        )


COLUMN_TESTS = (
    *(
        test_class(table.name, table.key)
        for table in SOURCE_TABLES.values()
        for test_class in (Unique, NotNull)
    ),
    NotNull("products", "cost"),
    AcceptedValues("shop_orders", "status", ORDER_STATUSES),
    NotNull("shop_orders", "created_at"),
    NotNull("shop_orders", "returned_at", where="status = 'Returned'"),
    NotNull(
        "shop_orders",
        "shipped_at",
        where="delivered_at IS NOT NULL OR status = 'Shipped'",
    ),
    NotNull(
        "shop_orders",
        "delivered_at",
        where="returned_at IS NOT NULL OR status = 'Complete'",
    ),
    NotNull("shop_orders", "num_of_item"),
    NotNull("inventory_items", "product_id"),
    NotNull("order_items", "order_id"),
    ForeignKey("order_items", "order_id", "shop_orders"),
    NotNull("order_items", "user_id"),
    NotNull("order_items", "product_id"),
    ForeignKey("order_items", "product_id", "products"),
    NotNull("web_events", "sequence_number"),
    NotNull("web_events", "session_id"),
    AcceptedValues("web_events", "traffic_source", EVENT_TRAFFIC_SOURCES),
    AcceptedValues("web_events", "event_type", EVENT_TYPES),
)


def find_failing_rows(df: DataFrame, tests: Sequence[RowTest]) -> DataFrame:
    """Return the rows that fail any of `tests`, keeping only the columns those tests require."""
    required_columns = {name.lower() for test in tests for name in test.looked_at()}
    failing_df = df.where(any_of(test.is_broken() for test in tests))
    return failing_df.select(
        *(name for name in df.columns if name.lower() in required_columns)
    )


def find_duplicate_keys(source: Source) -> DataFrame:
    """Return each duplicate key with its `occurrences` and `distinct_rows`, which distinguishes retries from conflicts.

    Rows are compared by hash to keep the shuffle narrow, and exact duplicates are pre-aggregated within each task.
    """
    hashed_dfs = []
    for test in _get_tests_of_type(Unique):
        df = source.read(test.table).dropna(subset=[test.column])
        hash_columns = row_hash(df.columns)
        hashed_dfs.append(
            df.select(
                *alias_columns(table_name=F.lit(test.table), key_value=test.column),
                *hash_columns,
            )
        )
    combined_df = union_all(hashed_dfs)
    grouped_keys = (
        combined_df.groupBy(*combined_df.columns)
        .count()
        .groupBy("table_name", "key_value")
    )
    return grouped_keys.agg(
        *alias_columns(occurrences=F.sum("count"), distinct_rows=F.count("*"))
    ).where(F.col("occurrences") > 1)


def find_missing_values(source: Source) -> DataFrame:
    """Return each record and column where a required value is null, scanning each table once."""
    violation_dfs = []
    for name, table in SOURCE_TABLES.items():
        null_conditions = {
            test.column: test.is_broken()
            for test in _get_tests_of_type(NotNull)
            if test.table == name
        }
        missing_column = F.explode(
            F.array(
                *(
                    F.when(condition, column)
                    for column, condition in null_conditions.items()
                )
            )
        )
        failing_df = source.read(name).where(any_of(null_conditions.values()))
        violation_dfs.append(
            failing_df.select(
                *alias_columns(
                    table_name=F.lit(name),
                    column_name=missing_column,
                    record_id=table.key,
                )
            )
        )
    grouped_violations = (
        union_all(violation_dfs)
        .dropna(subset=["column_name"])
        .groupBy("table_name", "column_name", "record_id")
    )
    return grouped_violations.agg(F.count("*").alias("occurrences"))


def find_unaccepted_values(source: Source) -> DataFrame:
    """Return each value that is not among its column's accepted values, with its row count."""
    return union_all(
        test.failures(source).select(
            *alias_columns(
                table_name=F.lit(test.table),
                column_name=F.lit(test.column),
                bad_value=test.column,
            ),
            "occurrences",
        )
        for test in _get_tests_of_type(AcceptedValues)
    )


def find_foreign_key_violations(
    source: Source, table_name: str = "order_items"
) -> DataFrame:
    """Return each foreign key reference in the table that has no matching parent row."""
    table = SOURCE_TABLES[table_name]
    return union_all(
        test.failures(source).select(
            F.col(table.key).alias(table.staging_key),
            *alias_columns(column_name=F.lit(test.column), missing_value=test.column),
        )
        for test in _get_tests_of_type(ForeignKey)
        if test.table == table_name
    )


def _get_tests_of_type(test_class: type[ColumnTest]) -> list[ColumnTest]:
    return [test for test in COLUMN_TESTS if isinstance(test, test_class)]


def _count_occurrences(df: DataFrame, column_name: str) -> DataFrame:
    return (
        df.where(F.col(column_name).isNotNull())
        .groupBy(column_name)
        .agg(F.count("*").alias("occurrences"))
    )
