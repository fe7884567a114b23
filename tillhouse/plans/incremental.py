"""Incrementally refresh large tables by recomputing only changed rows or partitions."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_lit
from tillhouse.models.facts import fact_orders, fact_sales
from tillhouse.models.intermediate import order_items_enriched, order_lifecycle
from tillhouse.models.marts import fact_funnel
from tillhouse.models.staging import build_staging_view
from tillhouse.operators.joins import distinct_batch_keys, semi_join_keys
from tillhouse.session import checkpoint_frame, materialize, materialize_with_count
from tillhouse.sources.feeds import (
    CHANGE_ORDER_COLUMNS,
    to_change_records,
    get_latest_records,
)
from tillhouse.sources.readers import Source
from tillhouse.sources.registry import EVENTS, ORDER_ITEMS, ORDERS, SourceTable
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import INTERMEDIATE, STREAM_STATE, Warehouse

LOADED_AT_COLUMN = "loaded_at"
_WATERMARK_PROPERTY = "newest_update"
_BUILT_FROM_PROPERTY = "built_from"
_HAS_VERSIONS_PROPERTY = "has_versions"

# Returns the DataFrame for a staging view or model, given its name.
InputReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class IncrementalFact:
    """A fact table at the same grain as `source`. `updated_at` names its column holding the source's update time.

    The model's first input has the same grain, and `created_at` names the timestamp column that dates its rows.

    `rows_for` computes the fact rows for a batch of staged source rows, given the batch's row count. It first filters
    every large input to the batch's keys, so that none is shuffled or aggregated in full.
    """

    source: SourceTable
    created_at: str
    updated_at: str
    rows_for: Callable[[DataFrame, int, InputReader], DataFrame]

    @property
    def newest_update(self) -> str:
        """The SQL aggregate that provides the watermark for the first merge after a full build."""
        return f"max({self.updated_at})"


def _build_order_fact_rows(
    orders: DataFrame, count: int, read_input: InputReader
) -> DataFrame:
    order_ids = distinct_batch_keys(orders, "order_id", rows=count)
    items_df, item_count = materialize_with_count(
        semi_join_keys(read_input("stg_order_items"), order_ids)
    )
    inventory_df = semi_join_keys(
        read_input("stg_inventory_items"),
        distinct_batch_keys(items_df, "inventory_item_id", rows=item_count),
    )
    return fact_orders(orders, order_items_enriched(items_df, inventory_df))


def _build_sales_fact_rows(
    items_df: DataFrame, count: int, read_input: InputReader
) -> DataFrame:
    def filter_to_batch(name: str, join_key: str) -> DataFrame:
        return semi_join_keys(
            read_input(name), distinct_batch_keys(items_df, join_key, rows=count)
        )

    return fact_sales(
        order_items_enriched(
            items_df, filter_to_batch("stg_inventory_items", "inventory_item_id")
        ),
        filter_to_batch("stg_products", "product_id"),
        read_input("stg_distribution_centers"),
        filter_to_batch("stg_users", "user_id"),
        filter_to_batch("user_order_stats", "user_id"),
    )


INCREMENTAL_FACTS = {
    "fact_orders": IncrementalFact(
        ORDERS, "created_at", "order_updated_at", _build_order_fact_rows
    ),
    "fact_sales": IncrementalFact(
        ORDER_ITEMS,
        "order_item_created_at",
        "order_item_updated_at",
        _build_sales_fact_rows,
    ),
}


def with_loaded_at(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the `loaded_at` audit column, set to the run time."""
    return df.withColumn(LOADED_AT_COLUMN, timestamp_lit(run_time))


def merge_fact(
    table: Table,
    fact: IncrementalFact,
    raw: Source,
    read_input: InputReader,
    run_time: datetime,
) -> None:
    """Upsert the fact rows whose source was updated strictly after the table's watermark.

    Without a watermark, all rows are processed. Changes that arrive late, have no update time or occur only in a
    joined table are missed until a full refresh.
    """
    source_name = fact.source.name
    stored_watermark = table.mark(_WATERMARK_PROPERTY) or table.total(
        fact.newest_update
    )
    watermark = datetime.fromisoformat(stored_watermark) if stored_watermark else None
    # Checkpoint so that the new watermark matches exactly the merged rows, even if the source changes during the run.
    changed_df = checkpoint_frame(
        build_staging_view(
            fact.source,
            (
                raw.read(source_name)
                if watermark is None
                else raw.read_updated(source_name, watermark)
            ),
        )
    )
    count, watermark = changed_df.agg(F.count("*"), F.max("updated_at")).first()
    if count:
        properties = {_WATERMARK_PROPERTY: watermark.isoformat()} if watermark else None
        table.amend(
            with_loaded_at(fact.rows_for(changed_df, count, read_input), run_time),
            [fact.source.staging_key],
            marks=properties,
        )


def refresh_funnel(funnel_table: Table, raw_events_table: Table) -> set[str]:
    """Recompute the funnel for the raw event partitions changed since the last refresh, and return their names.

    Each funnel row depends on a single day's events, so this matches a full rebuild without scanning all events.
    """
    current_writes = raw_events_table.last_writes()
    previous_writes = json.loads(funnel_table.mark(_BUILT_FROM_PROPERTY) or "{}")
    changed_partitions = {
        partition
        for partition in current_writes | previous_writes
        if current_writes.get(partition) != previous_writes.get(partition)
    }
    funnel_df = fact_funnel(
        build_staging_view(EVENTS, raw_events_table.read(changed_partitions))
    )
    if previous_writes:
        existing_df = funnel_table.read().withColumn(
            EVENTS.window_column, F.col("event_creation_date")
        )
        funnel_df = funnel_df.unionByName(
            existing_df.where(
                ~raw_events_table.partition_name().isin(*changed_partitions)
            ).drop(EVENTS.window_column)
        )
    funnel_table.replace(funnel_df, {_BUILT_FROM_PROPERTY: json.dumps(current_writes)})
    return changed_partitions


def get_lifecycle_table(warehouse: Warehouse) -> Table:
    """Return the table of order lifecycle stages."""
    return warehouse.table(INTERMEDIATE, "order_lifecycle")


def refresh_lifecycle(
    warehouse: Warehouse, orders: DataFrame, batch_df: DataFrame | None = None
) -> None:
    """Rewrite the lifecycle stages of orders whose latest record in a change batch is newer than the stored version.

    All of an order's stages are replaced together, which avoids duplicates and removes retracted stages. `orders` is
    only read for a full load: when there is no batch, on the first run, or after another job has rebuilt the table.
    """
    table = get_lifecycle_table(warehouse)
    versions_table = warehouse.table(STREAM_STATE, "order_lifecycle_versions")
    version = F.struct(*CHANGE_ORDER_COLUMNS)
    if batch_df is None or not table.mark(_HAS_VERSIONS_PROPERTY):
        versions_table.replace(
            to_change_records(orders).select("order_id", version.alias("version"))
        )
        table.replace(order_lifecycle(orders), {_HAS_VERSIONS_PROPERTY: "yes"})
    if batch_df is None:
        return
    incoming_df = get_latest_records("order_id", batch_df).join(
        versions_table.read(keys=distinct_batch_keys(batch_df, "order_id")),
        "order_id",
        "left",
    )
    updates_df = materialize(
        incoming_df.where(F.col("version").isNull() | (version > F.col("version")))
    )
    if not updates_df.isEmpty():
        # Write the versions last, so that a retry after a failure between the two writes reprocesses the same orders.
        table.amend(
            order_lifecycle(updates_df),
            ["order_id"],
            removed_keys=updates_df.select("order_id"),
        )
        versions_table.amend(
            updates_df.select("order_id", version.alias("version")), ["order_id"]
        )
