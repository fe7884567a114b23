"""Helpers for unioning DataFrames and collecting small results to the driver."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row

MAX_COLLECT_ROWS = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_bounded(
    df: DataFrame, description: str, most: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect up to `most` rows to the driver. Raise `ValueError` rather than truncate if there are more."""
    rows = df.limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"There are over {most} {description}.")
    return rows


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the sorted, distinct, non-null values of a low-cardinality column, such as a run or batch ID."""
    return [
        row[0]
        for row in collect_bounded(
            df.select(column).dropna().distinct().orderBy(column), f"values of {column}"
        )
    ]
