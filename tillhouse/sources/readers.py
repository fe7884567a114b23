"""Sources that read the shop's tables by name, decoupling jobs from where the data is stored."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tillhouse.functions.times import TimeWindow, timestamp_lit
from tillhouse.sources.registry import (
    UnknownTableError,
    cast_column_exprs,
    get_source_table,
)
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import RAW, Warehouse


class Source(ABC):
    """Base class for reading the shop's tables."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""

    def read_window(self, name: str, window: TimeWindow) -> DataFrame:
        """Read the rows created within `window`, or all rows if the table has no window column."""
        time_column = get_source_table(name).window_column
        return (
            self.read(name).where(window.holds(time_column))
            if time_column
            else self.read(name)
        )

    def read_updated(self, name: str, after: datetime) -> DataFrame:
        """Read the rows whose `updated_at` is strictly later than `after`."""
        return self.read(name).where(F.col("updated_at") > timestamp_lit(after))


@dataclass(frozen=True)
class ParquetFolder(Source):
    """A folder with one Parquet file or dataset, `<name>.parquet`, per table.

    Columns are read with their stored types and then cast to their declared types. Timestamps stored as strings are
    therefore accepted, and unparseable values become null without dropping the row.
    """

    spark: SparkSession
    folder: str
    _stored_schemas: dict[str, StructType] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def path(self, name: str) -> str:
        """Return the path of a table's Parquet file or dataset."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._stored_schemas:
            self._stored_schemas[name] = _to_ntz_schema(
                self.spark.read.parquet(self.path(name)).schema
            )
        schema = self._stored_schemas[name]
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*cast_column_exprs(name, schema.names))
        )

    def read_window(self, name: str, window: TimeWindow) -> DataFrame:
        df = super().read_window(name, window)
        return (
            _prune_by_key_range(df, name)
            if get_source_table(name).window_column
            else df
        )

    def read_updated(self, name: str, after: datetime) -> DataFrame:
        return _prune_by_key_range(super().read_updated(name, after), name)


@dataclass(frozen=True)
class DataFrameSource(Source):
    """A source backed by DataFrames. Any other table is read from `fallback`."""

    tables: Mapping[str, DataFrame]
    fallback: Source | None = None

    def read(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        if self.fallback is None:
            raise UnknownTableError(f"No rows were given for '{name}'.")
        return self.fallback.read(name)


@dataclass(frozen=True)
class RawLayer(Source):
    """A source backed by the warehouse's raw layer."""

    warehouse: Warehouse

    def table(self, name: str) -> Table:
        """Return the raw table for a source table, partitioned by its window column if it has one."""
        time_column = get_source_table(name).window_column
        return (
            self.warehouse.dated_table(RAW, name, time_column)
            if time_column
            else self.warehouse.table(RAW, name)
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_window(self, name: str, window: TimeWindow) -> DataFrame:
        table = self.table(name)
        time_column = get_source_table(name).window_column
        return (
            table.read(table.partitions_in(window)).where(window.holds(time_column))
            if time_column
            else table.read()
        )

    def read_updated(self, name: str, after: datetime) -> DataFrame:
        return _prune_by_key_range(super().read_updated(name, after), name)


def open_source(spark: SparkSession, folder: str) -> Source:
    """Return a source for `folder`: its raw layer if it is a warehouse, otherwise its Parquet files."""
    warehouse = Warehouse(spark, folder)
    return (
        RawLayer(warehouse)
        if warehouse.has_layer(RAW)
        else ParquetFolder(spark, folder)
    )


def _to_ntz_schema(schema: StructType) -> StructType:
    """Replace TIMESTAMP with TIMESTAMP_NTZ so that values are read as UTC; a cast would use the session time zone."""
    type_overrides = {TimestampType(): TimestampNTZType()}
    return StructType(
        [
            StructField(
                column.name, type_overrides.get(column.dataType, column.dataType)
            )
            for column in schema
        ]
    )


def _prune_by_key_range(df: DataFrame, name: str) -> DataFrame:
    """Add a key range filter, since Spark can skip Parquet row groups on integers but not on TIMESTAMP_NTZ.

    Only the key and timestamp columns are scanned to find the matching key range, and only that range is read in full.
    """
    key = F.col(get_source_table(name).key)
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return df.where(key.between(min_key, max_key) | key.isNull())
