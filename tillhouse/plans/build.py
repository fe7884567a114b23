"""Build the warehouse models: resolve each model's dependencies and materialize it."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models import dimensions, facts, intermediate, marts
from tillhouse.models.histories import ALL_SNAPSHOTS
from tillhouse.models.staging import build_staging_view
from tillhouse.operators.history import build_initial_versions
from tillhouse.operators.lots import Lots
from tillhouse.plans.incremental import (
    INCREMENTAL_FACTS,
    merge_fact,
    refresh_funnel,
    with_loaded_at,
)
from tillhouse.plans.snapshots import get_history_table, take_snapshot
from tillhouse.session import run_concurrently
from tillhouse.sources.readers import RawLayer, Source
from tillhouse.sources.registry import EVENTS, SOURCE_TABLES
from tillhouse.storage.table import ROW_COUNT_EXPR, Table, partition_name
from tillhouse.storage.warehouse import INTERMEDIATE, MARTS, SNAPSHOTS, Warehouse

logger = logging.getLogger(__name__)

BUILT_FOR_PROPERTY = "built_for"


@dataclass(frozen=True)
class Model:
    """A table computed from named inputs. Large tables are clustered by `dated_by` to speed up downstream reads."""

    layer: str
    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    dated_by: str | None = None


STAGING_VIEWS = {table.staging_name: table for table in SOURCE_TABLES.values()}

MODELS = {
    model.compute.__name__: model
    for model in (
        Model(
            INTERMEDIATE,
            intermediate.order_items_enriched,
            ("stg_order_items", "stg_inventory_items"),
        ),
        Model(INTERMEDIATE, intermediate.order_lifecycle, ("stg_orders",)),
        Model(
            INTERMEDIATE,
            intermediate.user_closest_center,
            ("stg_users", "stg_distribution_centers"),
        ),
        Model(
            INTERMEDIATE, intermediate.inventory_availability, ("stg_inventory_items",)
        ),
        Model(INTERMEDIATE, intermediate.user_order_stats, ("stg_orders",)),
        Model(INTERMEDIATE, intermediate.cohort_users, ("stg_orders",)),
        Model(MARTS, dimensions.dim_date, ()),
        Model(
            MARTS,
            dimensions.dim_products,
            ("snapshot_products", "inventory_availability", "stg_distribution_centers"),
        ),
        Model(
            MARTS,
            dimensions.dim_users,
            ("snapshot_users", "user_order_stats", "user_closest_center"),
        ),
        Model(
            MARTS,
            facts.fact_orders,
            ("stg_orders", "order_items_enriched"),
            dated_by="order_date",
        ),
        Model(
            MARTS,
            facts.fact_sales,
            (
                "order_items_enriched",
                "stg_products",
                "stg_distribution_centers",
                "stg_users",
                "user_order_stats",
            ),
            dated_by="sale_date",
        ),
        Model(MARTS, marts.daily_kpis, ("fact_orders", "stg_order_items")),
        Model(MARTS, marts.fact_funnel, ("stg_events",)),
        Model(
            MARTS, marts.product_performance, ("dim_products", "order_items_enriched")
        ),
        # Read staged orders directly: the incremental order fact misses late-arriving changes, which would shift cohorts.
        Model(MARTS, marts.cohort_retention, ("stg_orders", "stg_order_items")),
    )
}


def get_layer_models(layer: str) -> list[str]:
    """Return the names of the models in a layer."""
    return [name for name, model in MODELS.items() if model.layer == layer]


@dataclass
class Build:
    """A run at `run_time` that computes models from the tables in `raw` and writes them to `warehouse`.

    A model reads an input's stored table only if this run has refreshed it, and otherwise computes the input as a
    view, so models are never built from stale data. `ready` holds the up-to-date inputs and can be prepopulated.
    With `resume`, tables already written for this run time are skipped.

    Fact tables are compacted right after a merge so that readers get a plain scan. Jobs with frequent small merges
    can defer compaction to a later run by disabling `fold`.
    """

    raw: Source
    warehouse: Warehouse
    run_time: datetime
    full_refresh: bool = False
    resume: bool = False
    fold: bool = True
    ready: dict[str, DataFrame] = field(default_factory=dict)

    def rows(self, name: str) -> DataFrame:
        """Return the DataFrame for a staging view, snapshot or model as of this run."""
        if name not in self.ready:
            self.ready[name] = self._computed(name)
        return self.ready[name]

    def use_stored(self, *names: str) -> None:
        """Reuse the existing tables, if any, for the named snapshots and models, even if they are stale."""
        for name in names:
            table = self.warehouse.table(
                SNAPSHOTS if name in ALL_SNAPSHOTS else MODELS[name].layer, name
            )
            if table.exists():
                self.ready[name] = table.read()

    def merges(self, name: str) -> bool:
        """Return whether this run merges into a model incrementally instead of rebuilding it."""
        return (
            name in INCREMENTAL_FACTS
            and not self.full_refresh
            and self._table(name).exists()
        )

    def write(self, *names: str) -> None:
        """Write snapshots and models concurrently. Write upstream inputs in an earlier call than their dependents."""
        self.ready.update(
            zip(
                names,
                run_concurrently(self.warehouse.spark, self._stored, names),
                strict=True,
            )
        )

    def _computed(self, name: str) -> DataFrame:
        if name in STAGING_VIEWS:
            return build_staging_view(
                STAGING_VIEWS[name], self.raw.read(STAGING_VIEWS[name].name)
            )
        if name in ALL_SNAPSHOTS:
            table = ALL_SNAPSHOTS[name].table
            rule = ALL_SNAPSHOTS[name].rule
            return build_initial_versions(
                self.raw.read(table.name), table.key, rule, self.run_time
            )
        model = MODELS[name]
        return (
            model.compute(*map(self.rows, model.inputs))
            if model.inputs
            else model.compute(self.warehouse.spark)
        )

    def _stored(self, name: str) -> DataFrame:
        if name in ALL_SNAPSHOTS:
            snapshot = ALL_SNAPSHOTS[name]
            take_snapshot(
                self.warehouse,
                snapshot,
                self.raw.read(snapshot.table.name),
                self.run_time,
            )
            return get_history_table(self.warehouse, snapshot).read()

        table = self._table(name).noting(ROW_COUNT_EXPR)
        run_id = self.run_time.isoformat()
        if self.resume and table.mark(BUILT_FOR_PROPERTY) == run_id:
            logger.info("%s is already built for %s", name, run_id)
        elif self.merges(name):
            merge_fact(
                table, INCREMENTAL_FACTS[name], self.raw, self.rows, self.run_time
            )
            if self.fold:
                table.fold()
        elif (
            name == "fact_funnel"
            and isinstance(self.raw, RawLayer)
            and not self.full_refresh
        ):
            refresh_funnel(table, self.raw.table(EVENTS.name))
        elif name in INCREMENTAL_FACTS:
            fact_df = with_loaded_at(self._gathered_fact(name, table), self.run_time)
            table.noting(INCREMENTAL_FACTS[name].newest_update).replace(
                fact_df, {BUILT_FOR_PROPERTY: run_id}, gathered=True
            )
        else:
            table.replace(self._computed(name), {BUILT_FOR_PROPERTY: run_id})
        return table.read()

    def _gathered_fact(self, name: str, table: Table) -> DataFrame:
        """Compute a full fact table, bucketing rows by date partition while they are narrow and joining within buckets."""
        model = MODELS[name]
        fact = INCREMENTAL_FACTS[name]
        base_df, *other_dfs = map(self.rows, model.inputs)
        dated_df = base_df.withColumn(model.dated_by, F.to_date(fact.created_at))
        buckets = Lots.of(
            dated_df, partition_name(table.layout), fact.source.staging_key
        )
        return model.compute(buckets.rows(), *other_dfs, join=buckets.lookup)

    def _table(self, name: str) -> Table:
        layer = MODELS[name].layer
        date_column = MODELS[name].dated_by
        return (
            self.warehouse.dated_table(layer, name, date_column)
            if date_column
            else self.warehouse.table(layer, name)
        )
