"""Staging layer: standardize key names, safely cast timestamps and drop rows with null keys.

No other cleaning is applied. Strings keep their case and whitespace, and duplicates are retained.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import registry
from tillhouse.sources.readers import Source, open_source
from tillhouse.sources.registry import SourceTable

# The products table's `updated_at` is unreliable, so it is excluded from staging.
_EXCLUDED_COLUMNS = {(registry.PRODUCTS.name, "updated_at")}


def staging_select_exprs(table: SourceTable) -> list[str]:
    """Return a staging view's select expressions, as SQL so that catalog views and DataFrames can share them."""
    select_exprs = [f"{table.key} AS {table.staging_key}"]
    for name in table.columns[1:]:
        if (table.name, name) not in _EXCLUDED_COLUMNS:
            is_timestamp = table.types[name] == "timestamp_ntz"
            select_exprs.append(
                f"try_cast({name} AS timestamp_ntz) AS {name}" if is_timestamp else name
            )
    return select_exprs


def staging_filter_expr(table: SourceTable) -> str:
    """Return the SQL predicate that filters out rows with a null key."""
    return f"{table.key} IS NOT NULL"


def build_staging_view(table: SourceTable, source_df: DataFrame) -> DataFrame:
    """Apply the staging filter and projection to a source table's rows."""
    return source_df.where(staging_filter_expr(table)).selectExpr(
        *staging_select_exprs(table)
    )


@dataclass(frozen=True)
class Staging:
    """Accessors for the seven staging views of a source."""

    source: Source

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> Staging:
        """Create staging views over a directory of Parquet tables or a warehouse."""
        return cls(open_source(spark, data_dir))

    def view(self, table: SourceTable) -> DataFrame:
        """Return the staging view for the given source table."""
        return build_staging_view(table, self.source.read(table.name))

    @property
    def centers(self) -> DataFrame:
        return self.view(registry.DISTRIBUTION_CENTERS)

    @property
    def products(self) -> DataFrame:
        return self.view(registry.PRODUCTS)

    @property
    def users(self) -> DataFrame:
        return self.view(registry.USERS)

    @property
    def orders(self) -> DataFrame:
        return self.view(registry.ORDERS)

    @property
    def inventory(self) -> DataFrame:
        return self.view(registry.INVENTORY_ITEMS)

    @property
    def items(self) -> DataFrame:
        return self.view(registry.ORDER_ITEMS)

    @property
    def events(self) -> DataFrame:
        return self.view(registry.EVENTS)
