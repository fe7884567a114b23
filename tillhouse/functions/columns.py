"""Column helpers for aliasing, null handling and comparison."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**exprs: ColumnOrName) -> list[Column]:
    """Alias each expression to its keyword name, for use in `select` and `agg`."""
    return [column(expr).alias(name) for name, expr in exprs.items()]


def sql_text(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_to_false(condition: Column) -> Column:
    """Replace null with false in a boolean condition."""
    return condition.eqNullSafe(True)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def row_hash(column_names: Iterable[str]) -> list[Column]:
    """Return a 128-bit row hash as two columns. Spark's hash functions skip nulls, so null flags are hashed too."""
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in column_names)
    return [
        F.expr(f"xxhash64({seed}, {hash_args})").alias(f"fingerprint_{seed}")
        for seed in (1, 2)
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)
