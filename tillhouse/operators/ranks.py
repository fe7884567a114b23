"""Exact ranks and percentiles without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns
from tillhouse.operators.joins import lookup


def value_distribution(
    df: DataFrame, group_columns: Sequence[str], value_column: str, block_width: float
) -> DataFrame:
    """Return one row per group and non-null value, with its `frequency`, the row count `below` it and the group `total`.

    Rows are first counted by value. Distinct values are then ranked within blocks of `block_width`, so only block
    totals need a window over the whole group. The width only affects performance; aim for thousands of blocks.
    """
    value_counts_df = (
        df.dropna(subset=[value_column])
        .groupBy(*group_columns, value_column)
        .agg(F.count("*").alias("frequency"))
    )
    value_counts_df = value_counts_df.withColumn(
        "_block", F.floor(F.col(value_column) / block_width)
    )

    block_sizes_df = value_counts_df.groupBy(*group_columns, "_block").agg(
        F.sum("frequency").alias("size")
    )
    group_window = Window.partitionBy(*group_columns)
    offsets_df = block_sizes_df.select(
        *group_columns,
        "_block",
        *alias_columns(
            _offset=F.sum("size").over(group_window.orderBy("_block")) - F.col("size"),
            total=F.sum("size").over(group_window),
        ),
    )

    block_window = Window.partitionBy(*group_columns, "_block").orderBy(value_column)
    ranked_df = value_counts_df.withColumn(
        "_up_to", F.sum("frequency").over(block_window)
    )
    count_below = F.col("_offset") + F.col("_up_to") - F.col("frequency")
    joined_df = lookup(
        ranked_df, offsets_df, [*group_columns, "_block"], nulls_match=True
    )
    return joined_df.select(
        *group_columns, value_column, "frequency", count_below.alias("below"), "total"
    )


def exact_percentiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    block_width: float,
) -> DataFrame:
    """Return nearest-rank percentiles per group: the smallest value with at least that percent of rows at or below it."""
    scaled_rank = (F.col("below") + F.col("frequency")) * 100
    agg_exprs = {
        name: F.min(
            F.when(scaled_rank >= F.col("total") * percent, F.col(value_column))
        )
        for name, percent in percentiles.items()
    }
    return (
        value_distribution(df, group_columns, value_column, block_width)
        .groupBy(*group_columns)
        .agg(*alias_columns(**agg_exprs))
    )
