"""Partitioning and clustering layouts for stored tables."""

from __future__ import annotations

from typing import NamedTuple

PERIOD_DATE_FORMATS = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}
DEFAULT_PERIOD = "month"


class TableLayout(NamedTuple):
    """Physical layout of a table. `partition_by` is a SQL expression for each row's partition value.

    With `cluster_by`, a write first shuffles the rows into a few large files per partition, sorted by that column.
    A table with only a handful of partitions can skip that shuffle, since every task can write to all of them.
    """

    partition_by: str | None = None
    cluster_by: str | None = None


UNPARTITIONED = TableLayout()


def partition_by_period(time_column: str, period: str) -> TableLayout:
    """Return a layout partitioned by year, month or day, for tables that are loaded, repaired or read by time range."""
    partition_expr = (
        f"date_format(cast({time_column} as date), '{PERIOD_DATE_FORMATS[period]}')"
    )
    return TableLayout(partition_expr, cluster_by=time_column)
