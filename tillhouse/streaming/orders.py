"""Streaming jobs over the order and order item change feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import EXACT_AMOUNT_TYPE, to_exact_amount
from tillhouse.functions.columns import alias_columns, null_to_zero
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import distinct_batch_keys
from tillhouse.operators.merge import compact, get_latest_per_key
from tillhouse.operators.ordered import (
    NextValue,
    PreviousValue,
    find_hot_keys,
    with_window_measures,
)
from tillhouse.session import checkpoint_frame
from tillhouse.sources.feeds import CHANGE_ORDER_COLUMNS, get_latest_records
from tillhouse.sources.registry import ORDERS
from tillhouse.storage.warehouse import (
    INTERMEDIATE,
    MARTS,
    STAGING,
    STREAM_STATE,
    Warehouse,
)
from tillhouse.streaming.jobs import Delivery, StreamJob

# Structs that start with these fields compare by version, so a key's latest row is the greatest.
_VERSION_COLUMNS_DDL = "updated_at timestamp_ntz, change_id bigint"


class LatestItemState:
    """State table of each item's latest price and `group` columns, for aggregates that must retract superseded values.

    Each row stores the item's `latest` state and the one it `replaced`, so a micro-batch's deltas can be
    recovered if the job fails between updating this table and updating the aggregates.
    """

    def __init__(self, warehouse: Warehouse, name: str, group: dict[str, str]) -> None:
        self.table = warehouse.table(STREAM_STATE, name)
        self._group = list(group)
        group_ddl = ", ".join(
            f"{column} {data_type}" for column, data_type in group.items()
        )
        state_type = f"struct<{_VERSION_COLUMNS_DDL}, sale_price double, {group_ddl}>"
        self.table.create(f"id bigint, latest {state_type}, replaced {state_type}")

    def take(self, changes: DataFrame, batch: Delivery) -> DataFrame:
        """Upsert a micro-batch's changes and return the signed `units` and `revenue` deltas with their group columns."""
        if not batch.is_in(self.table):
            updates_df = self._winners(self.table.read(keys=batch.keys("id")), changes)
            self.table.amend(updates_df, ["id"], marks=batch.marks)
        changed_df = self.table.last_amended()
        deltas_df = changed_df.selectExpr(
            "stack(2, latest, 1L, replaced, -1L) AS (state, units)"
        ).dropna()
        revenue = to_exact_amount(F.col("state.sale_price") * F.col("units")).alias(
            "revenue"
        )
        return deltas_df.select(
            *(f"state.{column}" for column in self._group), "units", revenue
        )

    def _winners(self, stored_df: DataFrame, changes: DataFrame) -> DataFrame:
        state = F.struct(*CHANGE_ORDER_COLUMNS, "sale_price", *self._group)
        incoming_df = get_latest_records("id", changes).select(
            "id", state.alias("latest")
        )
        joined_df = incoming_df.join(
            stored_df.select("id", *alias_columns(replaced="latest")), "id", "left"
        )
        return joined_df.where("replaced IS NULL OR latest > replaced")


class CurrentOrders(StreamJob):
    """Maintain a table with the latest row per order, ignoring older versions that arrive late.

    Spark's state store holds the latest row per order and emits it for each order in a micro-batch, so no lookup in
    the table is needed. That state lives in the stream's checkpoint, which must be kept with the table.
    """

    name = "current_orders"
    inputs = ("order_changes",)

    _SCHEMA = f"{ORDERS.schema}, change_id bigint"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.first_rows = warehouse.table(STREAM_STATE, "current_orders_seed")
        self.orders = warehouse.table(STAGING, self.name)
        self.orders.create(self._SCHEMA)

    def seed(self, orders: DataFrame) -> None:
        """Stage the initial rows for the first micro-batch, since only the stream can populate the state store."""
        self.first_rows.replace(orders)

    def prepare(self, changes: DataFrame) -> DataFrame:
        reader = self.warehouse.spark.readStream.schema(self._SCHEMA)
        seed_streams = (
            reader.parquet(f"{self.first_rows.path}/{folder}")
            for folder in self.first_rows.version().folders_of()
        )
        state = F.struct(*dict.fromkeys([*CHANGE_ORDER_COLUMNS, *ORDERS.columns[1:]]))
        latest_df = (
            union_all([changes, *seed_streams])
            .groupBy("order_id")
            .agg(F.max(state).alias("latest"))
        )
        return latest_df.select("order_id", "latest.*")

    def apply(self, batch: Delivery) -> None:
        self.orders.amend(batch.rows, ["order_id"])

    def result(self) -> DataFrame:
        return self.orders.read().withColumnRenamed("change_id", "last_change_id")


class DailyRevenue(StreamJob):
    """Maintain units and revenue per sale date and item status by applying each micro-batch's deltas."""

    name = "daily_revenue"
    inputs = ("order_item_changes",)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.items = LatestItemState(
            warehouse, "daily_revenue_items", {"sale_date": "date", "status": "string"}
        )
        self.summary = warehouse.table(MARTS, self.name)
        self.summary.create(
            f"sale_date date, status string, units bigint, revenue {EXACT_AMOUNT_TYPE}"
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        return changes.select(
            "id",
            F.to_date("created_at").alias("sale_date"),
            "status",
            "sale_price",
            *CHANGE_ORDER_COLUMNS,
        )

    def apply(self, batch: Delivery) -> None:
        if batch.is_in(self.summary):
            return
        combined_df = union_all(
            [self.summary.read(), self.items.take(batch.rows, batch)]
        )
        totals_df = combined_df.groupBy("sale_date", "status").agg(
            *_running_total_columns()
        )
        self.summary.replace(totals_df.where(F.col("units") > 0), batch.marks)

    def result(self) -> DataFrame:
        return self.summary.read().withColumn(
            "revenue", F.round("revenue", 2).cast("double")
        )


class OrderCompleteness(StreamJob):
    """Reconcile each order's declared item count with the items received, regardless of which feed arrives first."""

    name = "order_completeness"
    inputs = ("order_changes", "order_item_changes")

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.items = LatestItemState(
            warehouse, "order_completeness_items", {"order_id": "bigint"}
        )
        self.matches = warehouse.table(INTERMEDIATE, self.name)
        header_type = f"struct<{_VERSION_COLUMNS_DDL}, num_of_item int>"
        self.matches.create(
            f"order_id bigint, header {header_type}, units bigint, revenue {EXACT_AMOUNT_TYPE}"
        )

    def prepare(self, order_changes: DataFrame, item_changes: DataFrame) -> DataFrame:
        headers_df = order_changes.select(
            "order_id", F.struct(*CHANGE_ORDER_COLUMNS, "num_of_item").alias("header")
        )
        return union_all(
            [
                headers_df,
                item_changes.select(
                    "id", "order_id", "sale_price", *CHANGE_ORDER_COLUMNS
                ),
            ]
        )

    def apply(self, batch: Delivery) -> None:
        if batch.is_in(self.matches):
            return
        is_header = F.col("header").isNotNull()
        deltas_df = self.items.take(batch.rows.where(~is_header), batch).dropna(
            subset=["order_id"]
        )
        updates_df = union_all(
            [batch.rows.where(is_header).select("order_id", "header"), deltas_df]
        )
        # A change affects at most two orders, since it may move an item from one order to another.
        stored_df = self.matches.read(
            keys=distinct_batch_keys(updates_df, "order_id", rows=2 * batch.size)
        )
        by_order = union_all([stored_df, updates_df]).groupBy("order_id")
        delta_keys = deltas_df.select("order_id").distinct()
        merged_df = by_order.agg(
            F.max("header").alias("header"), *_running_total_columns()
        )
        self.matches.amend(
            merged_df.where(is_header | (F.col("units") > 0)),
            ["order_id"],
            delta_keys,
            batch.marks,
        )

    def result(self) -> DataFrame:
        declared_items = F.col("header.num_of_item").cast("bigint")
        seen_items = F.col("units")
        match_state = (
            F.when(F.col("header").isNull(), "no_header")
            .when(seen_items == 0, "no_items")
            .when(seen_items == declared_items, "complete")
            .otherwise("mismatch")
        )
        revenue = F.col("revenue").cast("double")
        output_columns = alias_columns(
            declared_items=declared_items,
            seen_items=seen_items,
            item_revenue=revenue,
            match_state=match_state,
        )
        return self.matches.read().select("order_id", *output_columns)


class OrderStatusHistory(StreamJob):
    """Maintain each order's status history as SCD Type 2 validity periods.

    Every change is retained, since a late one can split any period. A micro-batch recomputes only its own orders.
    """

    name = "order_status_history"
    inputs = ("order_changes",)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.states = warehouse.dated_table(STREAM_STATE, "order_states", "updated_at")
        self.states.create(f"order_id bigint, status string, {_VERSION_COLUMNS_DDL}")
        self.history = warehouse.table(INTERMEDIATE, self.name)
        self.history.create(
            "order_id bigint, status string, valid_from timestamp_ntz, valid_to timestamp_ntz"
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        return changes.dropna(subset=["updated_at"]).select(
            "order_id", "status", *CHANGE_ORDER_COLUMNS
        )

    def apply(self, batch: Delivery) -> None:
        if batch.is_in(self.states):
            return
        states_df = checkpoint_frame(
            union_all([self.states.read(keys=batch.keys("order_id")), batch.rows])
        )
        self.history.amend(build_status_periods(states_df), ["order_id"])
        self.states.append(batch.rows, batch.marks)
        compact(self.states)

    def result(self) -> DataFrame:
        return self.history.read()


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Collapse each order's consecutive changes with the same status into periods. The highest `change_id` breaks timestamp ties."""
    hot_keys = find_hot_keys(changes, "order_id")
    deduplicated_df = get_latest_per_key(
        changes, ["order_id", "updated_at"], ["change_id"]
    )
    # Wrap the status in a struct to distinguish a null status from a missing previous row.
    wrapped_df = deduplicated_df.select(
        "order_id", *alias_columns(state=F.struct("status"), valid_from="updated_at")
    )
    lagged_df = with_window_measures(
        wrapped_df,
        "order_id",
        ["valid_from"],
        {"before": PreviousValue("state")},
        hot_keys,
    )
    period_starts_df = lagged_df.where("state IS DISTINCT FROM before").select(
        "order_id", "state.status", "valid_from"
    )
    return with_window_measures(
        period_starts_df,
        "order_id",
        ["valid_from"],
        {"valid_to": NextValue("valid_from")},
        hot_keys,
    )


def _running_total_columns() -> list[Column]:
    return alias_columns(
        units=null_to_zero(F.sum("units")), revenue=null_to_zero(F.sum("revenue"))
    )
