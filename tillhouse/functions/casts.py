"""Casts that return null for malformed values instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, column

# Expected export format of each type. Spark's own casts are far more lenient, accepting e.g. 'NaN' or a bare year.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?: UTC)?",
}


def safe_timestamp(value: ColumnOrName) -> Column:
    """Cast to a timestamp without time zone, returning null on failure."""
    return column(value).try_cast("timestamp_ntz")


def safe_date(value: ColumnOrName) -> Column:
    """Cast to a date, returning null on failure."""
    return column(value).try_cast("date")


def safe_integer(value: ColumnOrName) -> Column:
    """Cast to a 64-bit integer, returning null on failure."""
    return column(value).try_cast("bigint")


def safe_decimal(value: ColumnOrName, precision: int = 38, scale: int = 9) -> Column:
    """Cast to a decimal, returning null on failure."""
    return column(value).try_cast(f"decimal({precision},{scale})")


def parse_field(text: ColumnOrName, data_type: str) -> Column:
    """Parse an exported field as `data_type`, returning null if it is malformed, invalid or out of range."""
    text = column(text)
    if data_type == "string":
        return text
    value = (
        safe_timestamp(text)
        if data_type == "timestamp_ntz"
        else text.try_cast(data_type)
    )
    is_valid = text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
    if data_type == "double":
        is_valid &= F.abs(value) < float("inf")
    return F.when(is_valid, value)
