"""Many-to-one joins that stay parallel when the many side is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum batch row count for broadcasting its keys, which corresponds to tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup `table` with few rows per key, keeping only the join key columns from `rows`.

    No join hints are used. Spark broadcasts `table` if it is small enough; otherwise adaptive query execution (AQE)
    splits the partitions of skewed keys, including null, across tasks. This prevents reuse of adjacent
    shuffles, so use a plain join when the keys cannot be skewed.
    """
    join_keys = [on] if isinstance(on, str) else on
    if not nulls_match:
        # Spark can't infer IS NOT NULL filters through the wrapped join keys, so add them explicitly for pushdown.
        not_null_filter = " AND ".join(f"`{key}` IS NOT NULL" for key in join_keys)
        rows = rows.where(not_null_filter) if how in ("inner", "left_semi") else rows
        table = table.where(not_null_filter)
    key_aliases = {key: f"_wanted_{key}" for key in join_keys}
    equality_op = "<=>" if nulls_match else "="
    join_condition = F.expr(
        " AND ".join(
            f"{_force_shuffle_expr(key)} {equality_op} {_force_shuffle_expr(alias)}"
            for key, alias in key_aliases.items()
        )
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def distinct_batch_keys(
    batch: DataFrame, *key_columns: str, rows: int | None = None
) -> DataFrame:
    """Return a batch's distinct keys, for filtering a much larger table without shuffling it.

    `rows` is the batch's row count, computed if omitted. The keys are broadcast if it is at most `MAX_BROADCAST_KEYS`;
    otherwise they are returned without a hint.
    """
    keys = batch.select(*key_columns).distinct()
    return (
        F.broadcast(keys)
        if (batch.count() if rows is None else rows) <= MAX_BROADCAST_KEYS
        else keys
    )


def semi_join_keys(
    rows: DataFrame, keys: DataFrame, nulls_match: bool = False
) -> DataFrame:
    """Return the rows that have a match in `keys`, joining on all columns of `keys`."""
    return lookup(rows, keys, keys.columns, "left_semi", nulls_match)


def anti_join_keys(
    rows: DataFrame, keys: DataFrame, nulls_match: bool = False
) -> DataFrame:
    """Return the rows that have no match in `keys`, joining on all columns of `keys`."""
    return lookup(rows, keys, keys.columns, "left_anti", nulls_match)


def _force_shuffle_expr(key: str) -> str:
    """Wrap a join key in a no-op SQL expression so that it doesn't match the partitioning of adjacent operators.

    AQE only splits a skewed join if both sides come directly from a shuffle and its output partitioning isn't
    reused. An upstream or downstream aggregate or window on the same key would silently disable the optimization.
    """
    return f"greatest(`{key}`, `{key}`)"
