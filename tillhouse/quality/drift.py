"""Detect drift between an insert-only raw copy and its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns
from tillhouse.functions.times import seconds_between
from tillhouse.operators.frames import union_all
from tillhouse.sources.feeds import CHANGE_ORDER_COLUMNS, to_change_records


def find_stale_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return orders whose first version (kept by an insert-only copy) differs from the latest, with the changed columns."""
    changed_orders = orders.join(
        changes.select("order_id").distinct(), "order_id", "left_semi"
    )
    row = F.struct(*orders.columns)
    versions_by_order = union_all([to_change_records(changed_orders), changes]).groupBy(
        "order_id"
    )
    first_seen = F.min_by(row, F.struct("change_id"))
    latest = F.max_by(row, F.struct(*CHANGE_ORDER_COLUMNS))
    comparison_df = versions_by_order.agg(*alias_columns(raw=first_seen, source=latest))

    raw, source = F.col("raw"), F.col("source")
    changed_column_exprs = (
        F.when(~raw[name].eqNullSafe(source[name]), name)
        for name in sorted(orders.columns)
    )
    return comparison_df.where(raw != source).select(
        "order_id",
        *alias_columns(
            raw_status=raw["status"],
            source_status=source["status"],
            changed_columns=F.concat_ws(",", *changed_column_exprs),
            seconds_behind=seconds_between(raw["updated_at"], source["updated_at"]),
        ),
    )
