"""Publish the staging layer as views in the Spark catalog."""

from __future__ import annotations

from tillhouse.models.staging import staging_select_exprs, staging_filter_expr
from tillhouse.session import run_concurrently
from tillhouse.sources.readers import ParquetFolder, RawLayer
from tillhouse.sources.registry import SOURCE_TABLES, SourceTable, cast_column_exprs
from tillhouse.storage.catalog import (
    ensure_database,
    parquet_relation_sql,
    publish_view,
    table_relation_sql,
)
from tillhouse.storage.warehouse import STAGING, Warehouse


def publish_staging(
    warehouse: Warehouse, parquet_source: ParquetFolder | None = None, prefix: str = ""
) -> dict[str, str]:
    """Create the seven staging views, such as `staging.stg_users`, and return their qualified names by source table.

    The views read the raw layer as of publish time, or `parquet_source` if the raw tables are stored there.
    Every column is cast to its declared type, so an unparseable timestamp string becomes null.
    """
    database = ensure_database(warehouse, STAGING, prefix)

    def create_view(table: SourceTable) -> str:
        if parquet_source is None:
            relation = table_relation_sql(RawLayer(warehouse).table(table.name))
        else:
            relation = parquet_relation_sql([parquet_source.path(table.name)])
        cast_subquery = (
            f"(SELECT {', '.join(cast_column_exprs(table.name))} FROM {relation})"
        )
        query = f"SELECT {', '.join(staging_select_exprs(table))} FROM {cast_subquery} WHERE {staging_filter_expr(table)}"
        return publish_view(warehouse.spark, database, table.staging_name, query)

    return dict(
        zip(
            SOURCE_TABLES,
            run_concurrently(warehouse.spark, create_view, SOURCE_TABLES.values()),
            strict=True,
        )
    )
