"""Warehouse directory structure: a root with one subdirectory per layer, each holding its tables by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.session import create_scratch_folder
from tillhouse.storage.files import Files
from tillhouse.storage.layouts import (
    DEFAULT_PERIOD,
    UNPARTITIONED,
    TableLayout,
    partition_by_period,
)
from tillhouse.storage.table import Table

RAW = "raw"
QUARANTINE = "quarantine"
STAGING = "staging"
SNAPSHOTS = "snapshots"
INTERMEDIATE = "intermediate"
MARTS = "marts"
TEST_RESULTS = "test_results"
STREAM_STATE = "stream_state"
LAYERS = (
    RAW,
    QUARANTINE,
    STAGING,
    SNAPSHOTS,
    INTERMEDIATE,
    MARTS,
    TEST_RESULTS,
    STREAM_STATE,
)


@dataclass(frozen=True)
class Warehouse:
    """A warehouse at `root`. New time-partitioned tables have one partition per `period`: 'year', 'month' or 'day'."""

    spark: SparkSession
    root: str
    period: str = DEFAULT_PERIOD
    is_scratch: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse in the shared directory. It is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "warehouse"), is_scratch=True)

    def ensure_layer(self, layer: str) -> None:
        """Create a layer if it doesn't exist."""
        Files(self.spark, self.root).make_folder(self.layer_path(layer))

    def has_layer(self, layer: str) -> bool:
        """Return whether a layer exists."""
        return Files(self.spark, self.root).exists(self.layer_path(layer))

    def layer_path(self, layer: str) -> str:
        """Return the directory path of a layer."""
        return f"{self.root.rstrip('/')}/{layer}"

    def table_names(self, layer: str) -> list[str]:
        """List the names of the existing tables in a layer."""
        names = Files(self.spark, self.root).names(self.layer_path(layer))
        return [name for name in names if self.table(layer, name).exists()]

    def all_tables(self) -> dict[str, Table]:
        """Return all existing tables keyed by qualified name, such as `marts.fact_orders`."""
        return {
            f"{layer}.{name}": self.table(layer, name)
            for layer in LAYERS
            for name in self.table_names(layer)
        }

    def table(
        self, layer: str, name: str, layout: TableLayout = UNPARTITIONED
    ) -> Table:
        """Return the named table in a layer. Readers don't need to specify `layout`."""
        return Table(self.spark, f"{self.layer_path(layer)}/{name}", layout)

    def dated_table(self, layer: str, name: str, time_column: str) -> Table:
        """Return a table partitioned by a date or timestamp column."""
        return self.table(layer, name, partition_by_period(time_column, self.period))

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root.rstrip('/')}/checkpoints/{stream_name}"
