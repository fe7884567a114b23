"""Scheduled jobs: the daily refresh, the weekly refresh and the full build.

Each job writes its tables in stages. Tables within a stage are independent and are built concurrently. Every write
is atomic and idempotent, so an interrupted job leaves all tables readable and can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.models.histories import ALL_SNAPSHOTS
from tillhouse.models.staging import staging_filter_expr
from tillhouse.plans.build import (
    BUILT_FOR_PROPERTY,
    STAGING_VIEWS,
    Build,
    get_layer_models,
)
from tillhouse.plans.incremental import INCREMENTAL_FACTS
from tillhouse.plans.raw_loads import WriteMode, write_rows
from tillhouse.plans.staging_views import publish_staging
from tillhouse.quality.profile import require_rows, row_counts
from tillhouse.quality.suite import (
    SuiteReport,
    build_business_rule_checks,
    build_column_checks,
    run_checks,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.readers import DataFrameSource, RawLayer, Source
from tillhouse.sources.registry import SOURCE_TABLES, SourceTable
from tillhouse.storage.catalog import publish_layer
from tillhouse.storage.table import ROW_COUNT_EXPR
from tillhouse.storage.warehouse import (
    INTERMEDIATE,
    LAYERS,
    MARTS,
    RAW,
    SNAPSHOTS,
    STAGING,
    Warehouse,
)

HEAVY_MARTS = ("fact_sales", "cohort_retention")
LIGHT_MARTS = tuple(name for name in get_layer_models(MARTS) if name not in HEAVY_MARTS)
_DIMENSION_INPUTS = (
    "inventory_availability",
    "user_order_stats",
    "user_closest_center",
)

# Table and view names per layer, with the layers in build order.
LAYER_CONTENTS = {
    RAW: list(SOURCE_TABLES),
    STAGING: list(STAGING_VIEWS),
    SNAPSHOTS: list(ALL_SNAPSHOTS),
    INTERMEDIATE: get_layer_models(INTERMEDIATE),
    MARTS: get_layer_models(MARTS),
}

# Staging contains only views, so it has no stage. Two marts depend on other marts and need a second stage.
_BUILD_STAGES = {
    SNAPSHOTS: [LAYER_CONTENTS[SNAPSHOTS]],
    INTERMEDIATE: [LAYER_CONTENTS[INTERMEDIATE]],
    MARTS: [
        [
            "fact_sales",
            "fact_orders",
            "dim_users",
            "dim_products",
            "cohort_retention",
            "fact_funnel",
            "dim_date",
        ],
        ["product_performance", "daily_kpis"],
    ],
}


@dataclass(frozen=True)
class BuildReport:
    """Row counts by table or view name, and the data test results."""

    row_counts: dict[str, int]
    tests: SuiteReport


def daily_refresh(
    raw_source: Source,
    warehouse: Warehouse,
    run_time: datetime,
    full_refresh: bool = False,
    min_rows: int = 1,
) -> dict[str, int]:
    """Take snapshots, merge the order fact and rebuild the other light marts. Return the light marts' row counts."""
    build = Build(_compact_raw_updates(raw_source), warehouse, run_time, full_refresh)
    build.write(
        "fact_orders", *ALL_SNAPSHOTS, *_DIMENSION_INPUTS, "fact_funnel", "dim_date"
    )
    build.write("dim_products", "dim_users", "daily_kpis")
    build.write("product_performance")
    return _validate_row_counts(build, LIGHT_MARTS, min_rows)


def weekly_refresh(
    raw_source: Source,
    warehouse: Warehouse,
    run_time: datetime,
    full_refresh: bool = False,
) -> None:
    """Refresh the dimensions and the order fact, then merge the sales fact and rebuild cohort retention."""
    build = Build(_compact_raw_updates(raw_source), warehouse, run_time, full_refresh)
    # When both facts are fully rebuilt, materialize the join of order items and inventory once for both to reuse.
    shared_models = (
        [] if any(map(build.merges, INCREMENTAL_FACTS)) else ["order_items_enriched"]
    )
    build.write(*shared_models, *ALL_SNAPSHOTS, *_DIMENSION_INPUTS, "cohort_users")
    build.write("fact_orders", "dim_products", "dim_users")
    build.write(*HEAVY_MARTS)


def full_build(
    source: Source,
    warehouse: Warehouse,
    run_time: datetime,
    stop_after: str | None = None,
    min_rows: int = 1,
    resume: bool = True,
    prefix: str = "",
) -> BuildReport | None:
    """Build every layer from the source, then run all data tests.

    With `resume`, a rerun for the same run time skips completed tables. With `stop_after`, the build ends after that
    layer and returns None. Test failures are stored and reported, but only a mart below `min_rows` fails the build.
    The staging views are registered in the Spark catalog, in the database named `prefix` followed by 'staging'.
    """
    if stop_after not in (None, *LAYER_CONTENTS):
        raise ValueError(
            f"Can't stop after '{stop_after}'; choose from {', '.join(LAYER_CONTENTS)}."
        )
    raw_source = _load_raw_layer(source, warehouse, run_time, resume)
    build = Build(raw_source, warehouse, run_time, full_refresh=True, resume=resume)
    for layer in LAYER_CONTENTS:
        warehouse.ensure_layer(layer)
        if layer == STAGING:
            publish_staging(warehouse, prefix=prefix)
        for stage in _BUILD_STAGES.get(layer, []):
            build.write(*stage)
        if layer == stop_after:
            return None

    test_report = _run_all_checks(build)
    counts = {}
    for layer in (RAW, STAGING, SNAPSHOTS, INTERMEDIATE):
        counts |= (
            _count_staging_rows(warehouse)
            if layer == STAGING
            else _count_layer_rows(warehouse, layer, LAYER_CONTENTS[layer])
        )
    return BuildReport(
        counts | _validate_row_counts(build, LAYER_CONTENTS[MARTS], min_rows),
        test_report,
    )


def check_warehouse(warehouse: Warehouse, run_time: datetime) -> SuiteReport:
    """Run all data tests against the raw layer and the stored history and fact tables."""
    build = Build(RawLayer(warehouse), warehouse, run_time)
    build.use_stored(*ALL_SNAPSHOTS, *INCREMENTAL_FACTS)
    return _run_all_checks(build)


def publish_warehouse(warehouse: Warehouse, prefix: str = "") -> list[str]:
    """Register all layers as SQL views, such as `marts.fact_orders`, and return the view names."""
    views = [
        view
        for layer in LAYERS
        if warehouse.has_layer(layer)
        for view in publish_layer(warehouse, layer, prefix)
    ]
    if set(SOURCE_TABLES) <= set(warehouse.table_names(RAW)):
        views += publish_staging(warehouse, prefix=prefix).values()
    return views


def _compact_raw_updates(raw_source: Source) -> Source:
    """Compact pending updates in the raw layer once, before multiple models read it."""
    if isinstance(raw_source, RawLayer):
        run_concurrently(
            raw_source.warehouse.spark,
            lambda name: raw_source.table(name).fold(),
            SOURCE_TABLES,
        )
    return raw_source


def _load_raw_layer(
    source: Source, warehouse: Warehouse, run_time: datetime, resume: bool
) -> DataFrameSource:
    """Copy the source tables into the raw layer, listing each table's files only once for the whole build."""
    run_id = run_time.isoformat()

    def load_table(name: str) -> DataFrame:
        table = (
            RawLayer(warehouse)
            .table(name)
            .noting(ROW_COUNT_EXPR, _staging_count_expr(SOURCE_TABLES[name]))
        )
        if not (resume and table.mark(BUILT_FOR_PROPERTY) == run_id):
            write_rows(
                table,
                source.read(name),
                WriteMode.TRUNCATE,
                {BUILT_FOR_PROPERTY: run_id},
            )
        return table.read()

    return DataFrameSource(
        dict(
            zip(
                SOURCE_TABLES,
                run_concurrently(warehouse.spark, load_table, SOURCE_TABLES),
                strict=True,
            )
        )
    )


def _run_all_checks(build: Build) -> SuiteReport:
    return run_checks(
        build.warehouse,
        {
            **build_business_rule_checks(build.rows, build.run_time),
            **build_column_checks(build.raw),
        },
    )


def _staging_count_expr(table: SourceTable) -> str:
    """Return a SQL aggregate that counts the raw rows included in the table's staging view."""
    return f"count_if({staging_filter_expr(table)})"


def _count_staging_rows(warehouse: Warehouse) -> dict[str, int]:
    raw_source = RawLayer(warehouse)
    return {
        view: int(raw_source.table(table.name).total(_staging_count_expr(table)))
        for view, table in STAGING_VIEWS.items()
    }


def _count_layer_rows(
    warehouse: Warehouse, layer: str, table_names: Sequence[str]
) -> dict[str, int]:
    return row_counts(
        warehouse.spark, {name: warehouse.table(layer, name) for name in table_names}
    )


def _validate_row_counts(
    build: Build, mart_names: Sequence[str], min_rows: int
) -> dict[str, int]:
    counts = _count_layer_rows(build.warehouse, MARTS, mart_names)
    require_rows(counts, min_rows)
    return counts
