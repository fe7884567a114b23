"""Source table registry: the single source of truth for table names, schemas, keys and load windows."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property


class UnknownTableError(ValueError):
    """The table name is not in the registry."""


@dataclass(frozen=True)
class SourceTable:
    """A table in the shop's database. Its first column is the primary key.

    A table with a `window_column` can be loaded incrementally by time window; the others are always fully reloaded.
    """

    name: str
    schema: str
    staging_name: str
    staging_key: str
    window_column: str | None = "created_at"

    @cached_property
    def types(self) -> dict[str, str]:
        """Column types by name, in schema order."""
        return _parse_column_types(self.schema)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]


DISTRIBUTION_CENTERS = SourceTable(
    name="distribution_centers",
    schema="id bigint, name string, latitude double, longitude double",
    staging_name="stg_distribution_centers",
    staging_key="distribution_center_id",
    window_column=None,
)
PRODUCTS = SourceTable(
    name="products",
    schema="""id bigint, cost double, category string, name string, brand string, retail_price double,
        department string, sku string, distribution_center_id bigint, updated_at timestamp_ntz""",
    staging_name="stg_products",
    staging_key="product_id",
    window_column=None,
)
USERS = SourceTable(
    name="shop_users",
    schema="""id bigint, first_name string, last_name string, email string, age int, gender string, state string,
        street_address string, postal_code string, city string, country string, latitude double, longitude double,
        traffic_source string, created_at timestamp_ntz, updated_at timestamp_ntz""",
    staging_name="stg_users",
    staging_key="user_id",
)
ORDERS = SourceTable(
    name="shop_orders",
    schema="""order_id bigint, user_id bigint, status string, gender string, created_at timestamp_ntz,
        updated_at timestamp_ntz, returned_at timestamp_ntz, shipped_at timestamp_ntz, delivered_at timestamp_ntz,
        num_of_item int""",
    staging_name="stg_orders",
    staging_key="order_id",
)
INVENTORY_ITEMS = SourceTable(
    name="inventory_items",
    schema="""id bigint, product_id bigint, created_at timestamp_ntz, sold_at timestamp_ntz, cost double,
        product_category string, product_name string, product_brand string, product_retail_price double,
        product_department string, product_sku string, product_distribution_center_id bigint""",
    staging_name="stg_inventory_items",
    staging_key="inventory_item_id",
)
ORDER_ITEMS = SourceTable(
    name="order_items",
    schema="""id bigint, order_id bigint, user_id bigint, product_id bigint, inventory_item_id bigint, status string,
        created_at timestamp_ntz, updated_at timestamp_ntz, shipped_at timestamp_ntz, delivered_at timestamp_ntz,
        returned_at timestamp_ntz, sale_price double""",
    staging_name="stg_order_items",
    staging_key="order_item_id",
)
EVENTS = SourceTable(
    name="web_events",
    schema="""id bigint, user_id bigint, sequence_number int, session_id string, created_at timestamp_ntz,
        ip_address string, city string, state string, postal_code string, browser string, traffic_source string,
        uri string, event_type string""",
    staging_name="stg_events",
    staging_key="event_id",
)

# Parent tables come before the tables that reference them.
SOURCE_TABLES = {
    table.name: table
    for table in (
        DISTRIBUTION_CENTERS,
        PRODUCTS,
        USERS,
        ORDERS,
        INVENTORY_ITEMS,
        ORDER_ITEMS,
        EVENTS,
    )
}

# Full extract series and change feeds, keyed by source table name.
EXTRACTS = {PRODUCTS.name: "product_extracts", USERS.name: "user_extracts"}
CHANGE_FEEDS = {ORDERS.name: "order_changes", ORDER_ITEMS.name: "order_item_changes"}

# Landing table for CSV files, with one row per data line.
CSV_RECORDS = "csv_records"

_SCHEMAS = {
    **{name: table.schema for name, table in SOURCE_TABLES.items()},
    **{
        extract: f"{SOURCE_TABLES[name].schema}, extracted_at timestamp_ntz"
        for name, extract in EXTRACTS.items()
    },
    **{
        feed: f"change_id bigint, batch_no int, {SOURCE_TABLES[name].schema}"
        for name, feed in CHANGE_FEEDS.items()
    },
    CSV_RECORDS: "record_id bigint, table_name string, file_name string, header_line string, record_line string",
}
INPUT_NAMES = tuple(_SCHEMAS)


def get_source_table(name: str) -> SourceTable:
    """Return the definition of one of the seven source tables."""
    if name not in SOURCE_TABLES:
        raise UnknownTableError(
            f"Unknown table '{name}'; choose from {', '.join(SOURCE_TABLES)}."
        )
    return SOURCE_TABLES[name]


def get_schema(name: str) -> str:
    """Return the DDL schema of a source table, extract series, change feed or the CSV landing table."""
    if name not in _SCHEMAS:
        raise UnknownTableError(
            f"Unknown input '{name}'; choose from {', '.join(_SCHEMAS)}."
        )
    return _SCHEMAS[name]


def cast_column_exprs(
    name: str, stored_columns: Collection[str] | None = None
) -> list[str]:
    """Return SQL expressions that cast an input to its declared types. Invalid values and missing columns become null."""
    types = _parse_column_types(get_schema(name))
    available_columns = (
        types
        if stored_columns is None
        else {column.lower() for column in stored_columns}
    )
    return [
        f"try_cast({column if column in available_columns else 'NULL'} AS {data_type}) AS {column}"
        for column, data_type in types.items()
    ]


def _parse_column_types(schema: str) -> dict[str, str]:
    return dict(declaration.split() for declaration in schema.split(","))
