"""Dry runs of the batch jobs against a folder of the shop's Parquet tables.

Each function runs a job in a scratch warehouse, often with a simulated scheduler retry, and returns the contents of
the output tables. Use them to preview a job's effect on a dataset before running it against a real warehouse.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import RUN_TIME
from tillhouse.functions.columns import null_to_false, alias_columns
from tillhouse.functions.times import TimeWindow, timestamp_lit
from tillhouse.models.histories import PRODUCT_SNAPSHOT, USER_SNAPSHOT, Snapshot
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import upsert
from tillhouse.plans import csv_loads, refreshes
from tillhouse.plans.build import Build
from tillhouse.plans.incremental import (
    LOADED_AT_COLUMN,
    get_lifecycle_table,
    refresh_lifecycle,
)
from tillhouse.plans.snapshots import get_history_table, take_snapshot
from tillhouse.plans.staging_views import publish_staging
from tillhouse.session import run_concurrently, create_report_frame
from tillhouse.sources.feeds import (
    ChangeAppliedSource,
    to_change_records,
    list_batch_numbers,
    iter_batches,
    iter_extracts,
)
from tillhouse.sources.readers import DataFrameSource, ParquetFolder, RawLayer
from tillhouse.sources.registry import (
    CHANGE_FEEDS,
    CSV_RECORDS,
    EVENTS,
    EXTRACTS,
    ORDER_ITEMS,
    ORDERS,
    SOURCE_TABLES,
    USERS,
    SourceTable,
)
from tillhouse.storage.warehouse import MARTS, STAGING, Warehouse

ADDRESS_COLUMNS = (
    "street_address",
    "postal_code",
    "city",
    "state",
    "country",
    "latitude",
    "longitude",
)

# A control total for each lightweight mart that is easy to reconcile with the source tables.
_CONTROL_TOTALS = {
    "dim_date": "count_if(is_weekend)",
    "dim_products": "sum(available_quantity)",
    "dim_users": "sum(lifetime_orders)",
    "fact_orders": "sum(total_sale_amount)",
    "daily_kpis": "sum(total_units_sold)",
    "fact_funnel": "sum(total_sessions)",
    "product_performance": "sum(total_revenue)",
}
_NON_CANCELLED_REVENUE = {
    "fact_sales": "sum(sale_price) FILTER (WHERE NOT is_cancelled)",
    "cohort_retention": "sum(total_revenue)",
}


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV records that fail schema or primary key validation, and return them with the reason."""
    records_df = ParquetFolder(spark, data_dir).read(CSV_RECORDS)
    warehouse = Warehouse.scratch(spark)
    quarantine = csv_loads.quarantine_rejects(records_df, warehouse, RUN_TIME)
    return quarantine.read().select(
        "record_id", "table_name", "file_name", "reason", "column_name"
    )


def staging_layer_build(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Publish the folder's tables as views in the catalog's `staging` database, and profile each view.

    If a persistent warehouse already uses that database, this fails unless given a `prefix` for the database name.
    """
    views = publish_staging(
        Warehouse.scratch(spark), ParquetFolder(spark, data_dir), prefix
    )

    def profile_view(table: SourceTable) -> tuple:
        view_df = spark.table(views[table.name])
        time_bounds = (
            _time_bound(agg_func, view_df, "created_at") for agg_func in (F.min, F.max)
        )
        stats = view_df.agg(
            F.count("*"), F.count_distinct(view_df.columns[0]), *time_bounds
        ).first()
        return table.staging_name, view_df.columns[0], len(view_df.columns), *stats

    return create_report_frame(
        spark,
        run_concurrently(spark, profile_view, SOURCE_TABLES.values()),
        """view_name string, key_column string, column_count int, row_count bigint, distinct_keys bigint,
        first_created_at timestamp_ntz, last_created_at timestamp_ntz""",
    )


def snapshot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the product snapshot once per extract, and return the resulting SCD Type 2 history."""
    return _replay_snapshot_runs(spark, data_dir, PRODUCT_SNAPSHOT).drop("updated_at")


def snapshot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user snapshot once per extract, and return the resulting SCD Type 2 history."""
    return _replay_snapshot_runs(spark, data_dir, USER_SNAPSHOT)


def daily_marts_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily job twice, and return each lightweight mart's row count and control total."""
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        refreshes.daily_refresh(ParquetFolder(spark, data_dir), warehouse, run_time)
    report_rows = _compute_mart_totals(warehouse, _CONTROL_TOTALS)
    return create_report_frame(
        spark, report_rows, "mart string, row_count bigint, control_total double"
    )


def warehouse_full_build(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build and test the full warehouse, stopping and resuming once, and return the row count of every table and view."""
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_build = partial(
        refreshes.full_build, source, warehouse, run_time, prefix="rehearsal_"
    )
    run_build(stop_after="intermediate")
    row_counts = run_build().row_counts
    report_rows = [
        (layer, name, row_counts[name])
        for layer, names in refreshes.LAYER_CONTENTS.items()
        for name in names
    ]
    report_df = create_report_frame(
        spark, report_rows, "layer string, table_name string, row_count bigint"
    )
    return report_df.withColumn("has_rows", F.col("row_count") > 0)


def fact_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every change batch into the order fact, and return each order with the run that last wrote it."""
    return _replay_fact_runs(
        spark, data_dir, "fact_orders", [ORDERS.name, ORDER_ITEMS.name]
    ).select(
        *("order_id", "user_id", "order_status", "order_updated_at"),
        *("total_items", "total_sale_amount", "total_profit_amount", "written_by_run"),
    )


def fact_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every change batch into the sales fact, and return each item with the run that last wrote it."""
    return _replay_fact_runs(spark, data_dir, "fact_sales", [ORDER_ITEMS.name]).select(
        *(
            "order_item_id",
            "order_id",
            "sale_date",
            "sale_status",
            "order_item_updated_at",
        ),
        *(
            "sale_price",
            "gross_profit",
            "product_brand",
            "customer_country",
            "written_by_run",
        ),
    )


def order_lifecycle_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every change batch to the order lifecycle table, retrying the last batch, and return the result."""
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    batches = list(iter_batches(source.read("order_changes")))
    for batch_df in [None, *batches, *batches[-1:]]:
        refresh_lifecycle(warehouse, source.read(ORDERS.name), batch_df)
    return get_lifecycle_table(warehouse).read()


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order change batches in arrival order, and label each order as kept, updated or inserted."""
    source = ParquetFolder(spark, data_dir)
    original_df = source.read(ORDERS.name)
    table = Warehouse.scratch(spark).table(STAGING, ORDERS.name)
    table.replace(to_change_records(original_df))
    for batch_df in iter_batches(source.read("order_changes")):
        upsert(table, batch_df.drop("batch_no"), [ORDERS.key], order=["change_id"])

    flagged_df = table.read().join(
        original_df.select(ORDERS.key, F.lit(True).alias("existed")), ORDERS.key, "left"
    )
    action = (
        F.when(F.col("change_id").isNull(), "kept")
        .when(F.col("existed"), "updated")
        .otherwise("inserted")
    )
    return flagged_df.select(*ORDERS.columns, action.alias("action"))


def user_address_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user extract, updating only the address columns of existing users."""
    table = Warehouse.scratch(spark).table(STAGING, USERS.name)
    table.create(USERS.schema)
    for _, extract_df in iter_extracts(
        ParquetFolder(spark, data_dir).read("user_extracts")
    ):
        upsert(table, extract_df, [USERS.key], ADDRESS_COLUMNS)
    return table.read().select(*USERS.columns)


def _replay_snapshot_runs(
    spark: SparkSession, data_dir: str, snapshot: Snapshot
) -> DataFrame:
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for extracted_at, extract_df in iter_extracts(
        source.read(EXTRACTS[snapshot.table.name])
    ):
        take_snapshot(warehouse, snapshot, extract_df, extracted_at)
    table = get_history_table(warehouse, snapshot)
    return (table.read() if table.exists() else snapshot.replayed(source)).drop(
        "recorded_at"
    )


def _replay_fact_runs(
    spark: SparkSession, data_dir: str, fact_name: str, changed_tables: list[str]
) -> DataFrame:
    """Return the fact after an initial load (run 0) and one daily run per change batch of `changed_tables`.

    Nothing reads the fact between runs, so only the last run compacts it.
    """
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    batch_numbers = list_batch_numbers(
        *(source.read(CHANGE_FEEDS[name]) for name in changed_tables)
    )
    for day, run_source in enumerate(
        [
            source,
            *(
                ChangeAppliedSource(source, batch_no, changed_tables)
                for batch_no in batch_numbers
            ),
        ]
    ):
        Build(
            run_source,
            warehouse,
            RUN_TIME + timedelta(days=day),
            fold=day == len(batch_numbers),
        ).write(fact_name)
    run_number = F.get(
        F.lit([0, *batch_numbers]),
        F.datediff(LOADED_AT_COLUMN, timestamp_lit(RUN_TIME)),
    )
    return (
        warehouse.table(MARTS, fact_name)
        .read()
        .withColumn("written_by_run", run_number)
    )


def _compute_mart_totals(
    warehouse: Warehouse, totals: dict[str, str]
) -> list[tuple[str, int, float]]:
    def summarize_mart(mart: str) -> tuple[str, int, float]:
        row_count, total = (
            warehouse.table(MARTS, mart)
            .read()
            .selectExpr("count(*)", totals[mart])
            .first()
        )
        return mart, row_count, float(total or 0)

    return run_concurrently(warehouse.spark, summarize_mart, totals)


def _time_bound(
    agg_func: Callable[[Column], Column], rows: DataFrame, time_column: str
) -> Column:
    return agg_func(
        F.col(time_column)
        if time_column in rows.columns
        else F.lit(None).cast("timestamp_ntz")
    )
