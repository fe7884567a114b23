"""Shop domain constants and expressions: statuses, event types, page URIs and event ordering within a session.

String comparisons are exact, and a null status or event type matches no value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, column

# Values expected from the shop's source systems.
ORDER_STATUSES = ("Processing", "Cancelled", "Shipped", "Complete", "Returned")
EVENT_TYPES = ("cancel", "cart", "department", "home", "purchase", "product")
EVENT_TRAFFIC_SOURCES = ("Adwords", "Organic", "Facebook", "Email", "YouTube")

# Event types of the sales funnel, ordered from top to bottom.
FUNNEL_STAGES = ("product", "cart", "purchase")


def has_status(value: str, status: ColumnOrName = "status") -> Column:
    """Return whether an order or item has the given status."""
    return column(status).eqNullSafe(value)


def is_not_cancelled(status: ColumnOrName = "status") -> Column:
    """Return whether an order or item is not cancelled, and so counts toward business metrics."""
    return ~has_status("Cancelled", status)


def has_event_type(event_type: str) -> Column:
    """Return whether an event has the given type."""
    return F.col("event_type").eqNullSafe(event_type)


def strip_query_string(uri: ColumnOrName = "uri") -> Column:
    """Remove the query string from a URI."""
    return F.substring_index(uri, "?", 1)


def event_sort_key() -> Column:
    """Return a sort key that orders events by sequence number, nulls last."""
    return F.coalesce(F.col("sequence_number").cast("bigint"), F.lit(2**63 - 1))
