"""Skew-tolerant lag, lead and running sums over ordered groups.

A window function sorts each group in a single task. To avoid that for hot keys, their rows are range-partitioned
into consecutive slices, which are processed in parallel and then combined with aggregates of the other slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_of, null_to_false, null_to_zero
from tillhouse.session import checkpoint_frame

MIN_HOT_ROWS = 50_000
MAX_HOT_KEYS = 4096
SAMPLED_SHARE = 0.01
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null value of a column in the group's preceding rows."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return F.expr(f"lag(`{self.column}`) IGNORE NULLS").over(window)

    def of_slice(self, position: Column) -> Column:
        return F.max_by(self.column, F.when(F.col(self.column).isNotNull(), position))

    def combine(self, intra_slice_column: str, cross_slice_column: str) -> Column:
        return F.coalesce(intra_slice_column, cross_slice_column)


@dataclass(frozen=True)
class NextValue:
    """The first non-null value of a column in the group's following rows."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return F.expr(f"lead(`{self.column}`) IGNORE NULLS").over(window)

    def of_slice(self, position: Column) -> Column:
        return F.min_by(self.column, F.when(F.col(self.column).isNotNull(), position))

    def combine(self, intra_slice_column: str, cross_slice_column: str) -> Column:
        return F.coalesce(intra_slice_column, cross_slice_column)


@dataclass(frozen=True)
class PrecedingSum:
    """The sum of a column over the group's preceding rows, or 0 if there are no values."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return null_to_zero(
            F.sum(self.column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    def of_slice(self, position: Column) -> Column:
        return F.sum(self.column)

    def combine(self, intra_slice_column: str, cross_slice_column: str) -> Column:
        return F.col(intra_slice_column) + F.col(cross_slice_column)


WindowMeasure = PreviousValue | NextValue | PrecedingSum


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the keys with more rows than an average shuffle partition, so at most one per partition.

    Counts are estimated from a sample of the key column. The keys only affect the execution plan of
    `with_window_measures`, never its result.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_keys = min(max(num_partitions, 16), MAX_HOT_KEYS)
    key_counts_df = (
        rows.select(key).dropna().sample(SAMPLED_SHARE, seed=0).rollup(key).count()
    )
    top_keys_df = (
        key_counts_df.where(F.col("count") >= MIN_HOT_ROWS * SAMPLED_SHARE)
        .orderBy(F.desc("count"))
        .limit(max_keys + 1)
    )
    counts = dict(top_keys_df.collect())
    total = counts.pop(None, 0)
    return [value for value, count in counts.items() if count * max_keys > total]


def with_window_measures(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    hot_keys: Sequence = (),
    drop_copies: bool = False,
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by `key` and sorted ascending by `order`.

    The `order` columns must uniquely identify a row within its group and can't all be null. `hot_keys` lists the keys
    to split into slices, usually from `find_hot_keys` on a DataFrame that is cheaper to compute than `rows`.
    `drop_copies` deduplicates rows as part of the same sort.
    """
    is_hot = null_to_false(F.col(key).isin(list(hot_keys)))
    unskewed_df = rows.where(~is_hot) if hot_keys else rows
    if drop_copies:
        window = Window.partitionBy(key).orderBy(*order)
        is_duplicate = all_of(
            F.col(name).eqNullSafe(F.lag(name).over(window)) for name in order
        )
        unskewed_df = (
            unskewed_df.withColumn("_is_copy", is_duplicate)
            .where("NOT _is_copy")
            .drop("_is_copy")
        )
    windowed_df = _scan(unskewed_df, [key], order, measures)
    if not hot_keys:
        return windowed_df
    skewed_df = rows.where(is_hot)
    return windowed_df.unionByName(
        _with_sliced_window_measures(
            skewed_df.distinct() if drop_copies else skewed_df, key, order, measures
        )
    )


def _scan(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumns(
        {name: measure.over(window) for name, measure in measures.items()}
    )


def _with_sliced_window_measures(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    # Range boundaries are sampled and could differ on recomputation, so checkpoint before reading the slices twice.
    sliced_df = checkpoint_frame(
        rows.repartitionByRange(key, *order).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    slice_aggs_df = sliced_df.groupBy(key, _SLICE_COLUMN).agg(
        *(
            measure.of_slice(F.struct(*order)).alias(name)
            for name, measure in measures.items()
        )
    )
    cross_slice_measures = {
        f"_outside_{name}": type(measure)(name) for name, measure in measures.items()
    }
    cross_slice_df = _scan(
        slice_aggs_df, [key], [_SLICE_COLUMN], cross_slice_measures
    ).drop(*measures)
    # Safe to broadcast: one row per slice and hot key, at most the shuffle partition count plus MAX_HOT_KEYS.
    joined_df = _scan(sliced_df, [key, _SLICE_COLUMN], order, measures).join(
        F.broadcast(cross_slice_df), [key, _SLICE_COLUMN]
    )
    combined_columns = {
        name: measure.combine(name, f"_outside_{name}")
        for name, measure in measures.items()
    }
    return joined_df.withColumns(combined_columns).drop(
        _SLICE_COLUMN, *cross_slice_measures
    )
