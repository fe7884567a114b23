"""Apply change feeds to base tables, and split feeds and extract series into batches.

A feed delivers full rows at least once and in any order. The latest row for a key is the one with the greatest
`updated_at` (nulls sort lowest), then the greatest `change_id`. On a tie, changes take precedence over base table rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_lit
from tillhouse.operators.frames import collect_distinct_values, union_all
from tillhouse.operators.merge import get_latest_per_key
from tillhouse.sources.readers import Source
from tillhouse.sources.registry import CHANGE_FEEDS, get_source_table

CHANGE_ORDER_COLUMNS = ("updated_at", "change_id")


def to_change_records(base_df: DataFrame) -> DataFrame:
    """Convert base table rows to change records with a null `change_id`, so that they rank lowest on ties."""
    return base_df.withColumn("change_id", F.lit(None).cast("bigint"))


def get_latest_records(key: str, *change_dfs: DataFrame) -> DataFrame:
    """Return the latest row per key across the given DataFrames, with the columns of the first."""
    return get_latest_per_key(
        union_all(change_dfs).selectExpr(*change_dfs[0].columns),
        [key],
        CHANGE_ORDER_COLUMNS,
    )


@dataclass(frozen=True)
class ChangeAppliedSource(Source):
    """The `base` source with change feeds applied to `tables`, optionally only up to and including `through_batch`."""

    base: Source
    through_batch: int | None = None
    tables: Collection[str] = tuple(CHANGE_FEEDS)

    def read(self, name: str) -> DataFrame:
        return self._latest(name, F.lit(True))

    def read_updated(self, name: str, after: datetime) -> DataFrame:
        # The latest row has the greatest `updated_at`, so it is safe to filter out older rows before deduplicating.
        return self._latest(name, F.col("updated_at") > timestamp_lit(after))

    def _latest(self, name: str, condition: Column) -> DataFrame:
        base_df = self.base.read(name).where(condition)
        if name not in self.tables:
            return base_df
        changes = self.base.read(CHANGE_FEEDS[name]).where(condition)
        if self.through_batch is not None:
            changes = changes.where(F.col("batch_no") <= self.through_batch)
        return get_latest_records(
            get_source_table(name).key, to_change_records(base_df), changes
        ).drop("change_id")


def list_batch_numbers(*feeds: DataFrame) -> list[int]:
    """Return the sorted, distinct batch numbers across the feeds."""
    return collect_distinct_values(
        union_all(feed.select("batch_no") for feed in feeds), "batch_no"
    )


def iter_batches(feed: DataFrame) -> Iterator[DataFrame]:
    """Yield the feed's batches in order."""
    for batch_no in list_batch_numbers(feed):
        yield feed.where(F.col("batch_no") == batch_no)


def iter_extracts(extracts: DataFrame) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield the timestamp and rows of each full extract, oldest first."""
    for extracted_at in collect_distinct_values(extracts, "extracted_at"):
        yield extracted_at, extracts.where(
            F.col("extracted_at") == timestamp_lit(extracted_at)
        ).drop("extracted_at")
