"""Publish tables to the Spark catalog for SQL access, with one database per layer."""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import SparkSession

from tillhouse.functions.columns import sql_text
from tillhouse.storage.amendments import apply_amendments_sql
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

_DATABASE_COMMENT_PREFIX = "It holds views of the warehouse at "


class LiveDatabaseError(RuntimeError):
    """A scratch warehouse attempted to replace the views of a persistent warehouse."""


def parquet_relation_sql(paths: Sequence[str]) -> str:
    """Return a SQL relation over one or more Parquet files or folders."""
    if len(paths) == 1:
        return f"parquet.{_quote_identifier(paths[0])}"
    parent = commonprefix(paths).rpartition("/")[0] + "/"
    relative_paths = ",".join(path.removeprefix(parent) for path in paths)
    return f"parquet.{_quote_identifier(parent + '{' + relative_paths + '}')}"


def table_relation_sql(table: Table) -> str:
    """Return a SQL relation over the current version of a stored table."""
    version = table.version()
    if version.folders:
        base_relation = parquet_relation_sql(
            [f"{table.path}/{folder}" for folder in version.folders_of()]
        )
    else:
        null_exprs = ", ".join(
            f"CAST(NULL AS {data_type}) AS {_quote_identifier(name)}"
            for name, data_type in table.read().dtypes
        )
        base_relation = f"(SELECT {null_exprs} WHERE false)"
    if not version.amendments:
        return base_relation
    return apply_amendments_sql(
        base_relation,
        parquet_relation_sql(
            [f"{table.path}/{folder}" for folder in version.amendments]
        ),
        version.key,
    )


def ensure_database(warehouse: Warehouse, layer: str, prefix: str = "") -> str:
    """Create the layer's database if it doesn't exist, and return its name, `prefix + layer`.

    A persistent warehouse marks its databases with a comment, and scratch warehouses may not use marked databases.
    """
    spark, name = warehouse.spark, prefix + layer
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {sql_text(warehouse.layer_path(layer))}"
    )
    if not warehouse.is_scratch:
        spark.sql(
            f"COMMENT ON DATABASE {_quote_identifier(name)} IS {sql_text(_DATABASE_COMMENT_PREFIX + warehouse.root)}"
        )
    elif (
        comment := spark.catalog.getDatabase(_quote_identifier(name)).description or ""
    ).startswith(_DATABASE_COMMENT_PREFIX):
        raise LiveDatabaseError(
            f"A rehearsal can't use the database '{name}'; give it a prefix. {comment}"
        )
    return name


def publish_view(spark: SparkSession, database: str, name: str, query: str) -> str:
    """Create or replace a view and return its fully qualified name."""
    view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    return view


def publish_layer(warehouse: Warehouse, layer: str, prefix: str = "") -> list[str]:
    """Publish each table in a layer as a view pinned to its current version. Republish after each refresh."""
    database = ensure_database(warehouse, layer, prefix)
    return [
        publish_view(
            warehouse.spark,
            database,
            name,
            f"SELECT * FROM {table_relation_sql(warehouse.table(layer, name))}",
        )
        for name in warehouse.table_names(layer)
    ]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
