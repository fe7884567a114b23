"""Incremental table writes: upsert by key, overwrite a time window, or append new rows.

Each operation writes only the changed rows or their partitions, in a single commit.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, null_to_false, alias_columns
from tillhouse.functions.times import TimeWindow
from tillhouse.operators.joins import (
    distinct_batch_keys,
    semi_join_keys,
    anti_join_keys,
)
from tillhouse.operators.lots import Lots
from tillhouse.session import materialize
from tillhouse.storage.table import PARTITION_COLUMN, Table

ColumnNames = Sequence[str]

MAX_FOLDERS_PER_PARTITION = 32

# Limits on the duplicates of one key in a bucket, and on the outlier keys broadcast for separate deduplication.
MAX_DUPLICATES_PER_BUCKET = 100
MAX_OUTLIER_KEYS = 100_000


class NullKeyError(ValueError):
    """Raised when a batch contains nulls in its primary key columns."""


def get_latest_per_key(
    df: DataFrame, keys: ColumnNames, order: ColumnNames
) -> DataFrame:
    """Return the latest row per key by `order`, treating nulls as earliest.

    Spark also applies the rank limit before the shuffle, so each task emits only one row even for a skewed key.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    return (
        df.withColumn("_rank", F.row_number().over(latest_first))
        .where("_rank = 1")
        .drop("_rank")
    )


def deduplicate_by_key(df: DataFrame, key: str, within: ColumnNames = ()) -> DataFrame:
    """Deduplicate by `key` without comparing other columns, assuming that rows with the same key are identical.

    Input already partitioned by one of the `within` columns is not reshuffled, and ends up sorted by those columns.
    """
    return get_latest_per_key(df, [*within, key], [key])


def upsert(
    table: Table,
    batch: DataFrame,
    conflict_keys: ColumnNames,
    update_columns: ColumnNames | None = None,
    order: ColumnNames = (),
) -> bool:
    """Insert new keys and overwrite `update_columns` (by default, all non-key columns) for existing keys.

    Rows with the same key behave as if applied sequentially by `order`, which defaults to all columns so that
    retries are deterministic. An empty batch writes nothing and returns False. Any null key rejects the entire
    batch with `NullKeyError`.
    """
    non_key_columns = [name for name in batch.columns if name not in conflict_keys]
    updated_columns = (
        non_key_columns if update_columns is None else list(update_columns)
    )
    if unknown_columns := set(updated_columns) - set(non_key_columns):
        raise ValueError(
            f"Can't overwrite {sorted(unknown_columns)}: not among the batch's non-key columns."
        )
    insert_only_columns = [
        name for name in non_key_columns if name not in updated_columns
    ]
    order = order or batch.columns

    row_count, null_key_count = batch.agg(
        F.count("*"), F.count_if(any_of(map(F.isnull, conflict_keys)))
    ).first()
    if null_key_count:
        raise NullKeyError(
            f"{null_key_count} of the batch's {row_count} rows have a null in {list(conflict_keys)}."
        )
    if not row_count:
        return False
    if insert_only_columns:
        table.create(batch.schema)
        existing = table.read(
            keys=distinct_batch_keys(batch, *conflict_keys, rows=row_count)
        )
        table.amend(
            _merge_partial_updates(
                existing,
                batch,
                conflict_keys,
                insert_only_columns,
                updated_columns,
                order,
            ),
            conflict_keys,
        )
    else:
        table.amend(get_latest_per_key(batch, conflict_keys, order), conflict_keys)
    return True


def find_new_rows(
    table: Table, batch: DataFrame, key: str
) -> tuple[DataFrame, set[str]]:
    """Return the deduplicated rows whose key is not in the table, and the partitions that `batch` falls into.

    Keys must be non-null integers, and rows with the same key must be identical. The scan is pruned to the batch's
    partitions and key range, which skips nearly all files for sequential keys. The remaining rows are filtered to
    the batch's keys before any shuffle.
    """
    partition_stats = (
        batch.groupBy(table.partition_name())
        .agg(F.min(key), F.max(key), F.count("*"))
        .collect()
    )
    if not partition_stats:
        return batch, set()
    partitions, min_keys, max_keys, row_counts = zip(*partition_stats, strict=True)
    keys_in_range = (
        table.read(partitions)
        .select(key)
        .where(F.col(key).between(min(min_keys), max(max_keys)))
    )
    existing_keys = keys_in_range.join(
        distinct_batch_keys(batch, key, rows=sum(row_counts)), key, "left_semi"
    )
    return deduplicate_by_key(batch, key).join(existing_keys, key, "left_anti"), set(
        partitions
    )


def replace_window(
    table: Table,
    time_column: str,
    window: TimeWindow,
    df: DataFrame,
    key: str | None = None,
) -> None:
    """Overwrite a time window of a time-partitioned table with the rows of `df` that fall in that window.

    If `key` is given, the incoming rows are deduplicated by it.
    """
    partitions = table.partitions_in(window)
    earlier_partitions = (
        table.partitions_in(TimeWindow(None, window.start)) if window.start else set()
    )
    later_partitions = table.partitions_in(TimeWindow(window.end, datetime.max))
    in_window = window.holds(time_column)
    # Only partitions that extend beyond the window have rows to retain; the others are never read.
    retained_rows = table.read(
        partitions & (earlier_partitions | later_partitions)
    ).where(~null_to_false(in_window))
    df = df.where(in_window)
    if (
        key
        and table.version().layout.cluster_by == time_column
        and set(df.dtypes) == set(retained_rows.dtypes)
    ):
        table.replace_partitions(
            partitions,
            retained_rows,
            gathered_rows=_deduplicate_into_buckets(table, df, time_column, key),
        )
    else:
        table.replace_partitions(
            partitions,
            retained_rows.unionByName(deduplicate_by_key(df, key) if key else df),
        )


def compact(table: Table, max_folders: int = MAX_FOLDERS_PER_PARTITION) -> set[str]:
    """Compact partitions that appends have fragmented into more than `max_folders` folders, and return their names."""
    version = table.version()
    fragmented_partitions = {
        partition
        for partition, folders in version.folders.items()
        if len(folders) > max_folders
    }
    if fragmented_partitions:
        df = table.read(fragmented_partitions)
        table.replace_partitions(
            fragmented_partitions,
            df if version.layout.cluster_by else df.hint("rebalance"),
        )
    return fragmented_partitions


def _deduplicate_into_buckets(
    table: Table, df: DataFrame, time_column: str, key: str
) -> DataFrame:
    """Deduplicate by key, bucket by table partition and sort in storage order, with one shuffle and sort of full rows.

    Duplicates share a timestamp, so they land in the same bucket. A first pass over keys and timestamps sizes the
    buckets and finds outlier keys, which have multiple timestamps or enough duplicates to skew a bucket. Those
    are deduplicated beforehand.
    """
    key_stats = df.groupBy(key).agg(
        *alias_columns(
            _first=F.min(time_column), _last=F.max(time_column), _copies=F.count("*")
        )
    )
    is_outlier = (F.col("_first") < F.col("_last")) | (
        F.col("_copies") > MAX_DUPLICATES_PER_BUCKET
    )
    partition_stats = (
        key_stats.withColumn(time_column, F.col("_first"))
        .groupBy(table.partition_name().alias("name"))
        .agg(
            *alias_columns(
                size=F.sum(F.when(is_outlier, 1).otherwise(F.col("_copies"))),
                unusual=F.count_if(is_outlier),
            )
        )
        .collect()
    )
    partition_sizes = [(row.name, row.size) for row in partition_stats]
    outlier_count = sum(row.unusual for row in partition_stats)
    if outlier_count > MAX_OUTLIER_KEYS:
        df = materialize(deduplicate_by_key(df, key))
        partition_sizes = None
    elif outlier_count:
        outlier_keys = F.broadcast(key_stats.where(is_outlier).select(key))
        deduplicated_outliers = deduplicate_by_key(
            semi_join_keys(df, outlier_keys, nulls_match=True), key
        )
        df = anti_join_keys(df, outlier_keys, nulls_match=True).unionByName(
            deduplicated_outliers
        )
    bucketed = (
        Lots.of(df, table.partition_name(), key, partition_sizes)
        .rows()
        .withColumn(PARTITION_COLUMN, table.partition_name())
    )
    return deduplicate_by_key(
        bucketed, key, within=[PARTITION_COLUMN, time_column, "_lot"]
    ).drop("_lot")


def _merge_partial_updates(
    existing: DataFrame,
    batch: DataFrame,
    keys: ColumnNames,
    insert_only_columns: ColumnNames,
    updated_columns: ColumnNames,
    order: ColumnNames,
) -> DataFrame:
    """Return the rows that a batch inserts or changes.

    `insert_only_columns` keep the values from a key's original insert; `updated_columns` come from its latest write.
    """
    insert_only_struct = F.struct(*insert_only_columns)
    update_struct = F.struct(*updated_columns)
    sort_key = F.struct(*order)
    incoming = batch.groupBy(*keys).agg(
        *alias_columns(
            _first=F.min_by(insert_only_struct, sort_key),
            _last=F.max_by(update_struct, sort_key),
        )
    )
    joined = incoming.join(
        existing.select(
            *keys, *alias_columns(_kept=insert_only_struct, _old=update_struct)
        ),
        list(keys),
        "left",
    )
    changed = joined.where("_last IS DISTINCT FROM _old").withColumn(
        "_kept", F.coalesce("_kept", "_first")
    )
    return changed.select(*keys, "_kept.*", "_last.*")
