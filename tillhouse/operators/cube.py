"""Cube aggregation over a small number of dimensions, with exact distinct counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns


def cube_with_distinct_counts(
    df: DataFrame,
    dimensions: Mapping[str, str],
    distinct: Mapping[str, str],
    sums: Sequence[str],
) -> DataFrame:
    """Aggregate to one row per grouping set and observed combination of dimension values.

    `dimensions` maps each dimension to a flag column that is true where it is rolled up. `distinct` maps each output
    count column to the ID column it counts; all ID columns must have the same type.

    The built-in `cube` would shuffle a copy of each row per grouping set and distinct count. This repartitions by ID
    first, so rows are expanded and deduplicated within a task. Pre-aggregation limits even a heavily skewed ID to
    one row per combination of values.
    """
    first_count_name = next(iter(distinct))
    id_structs = F.array(
        *(
            F.struct(*alias_columns(_count=F.lit(name), _id=column))
            for name, column in distinct.items()
        )
    )
    masked_measures = {
        name: F.when(F.col("_count") == first_count_name, F.col(name)) for name in sums
    }
    unpivoted = df.select(*dimensions, *sums, F.inline(id_structs)).withColumns(
        masked_measures
    )
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    pre_aggregated = (
        unpivoted.groupBy("_count", "_id", *dimensions)
        .agg(*sum_exprs)
        .repartition("_id")
    )

    flag_columns = list(dimensions.values())
    grouping_sets = (
        F.struct(
            *(
                F.lit(is_rolled_up).alias(name)
                for name, is_rolled_up in zip(flag_columns, flag_values, strict=True)
            )
        )
        for flag_values in product((False, True), repeat=len(flag_columns))
    )
    expanded = pre_aggregated.select("*", F.inline(F.array(*grouping_sets)))
    rolled_up = expanded.withColumns(
        {
            name: F.when(~F.col(flag_column), F.col(name))
            for name, flag_column in dimensions.items()
        }
    )
    totals_by_id = rolled_up.groupBy("_count", "_id", *dimensions, *flag_columns).agg(
        *sum_exprs
    )
    count_exprs = (
        F.count(F.when(F.col("_count") == name, F.col("_id"))).alias(name)
        for name in distinct
    )
    return totals_by_id.groupBy(*dimensions, *flag_columns).agg(
        *count_exprs, *sum_exprs
    )
