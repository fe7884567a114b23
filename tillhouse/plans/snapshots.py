"""Maintain the SCD Type 2 history tables in the snapshots layer."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import row_hash
from tillhouse.functions.times import timestamp_lit
from tillhouse.models.histories import Snapshot
from tillhouse.operators.history import (
    roll_back_run,
    find_changed_keys,
    current_versions,
    build_initial_versions,
    merge_versions,
)
from tillhouse.operators.joins import MAX_BROADCAST_KEYS, semi_join_keys, anti_join_keys
from tillhouse.session import materialize_with_count
from tillhouse.sources.readers import Source
from tillhouse.sources.registry import EXTRACTS, cast_column_exprs
from tillhouse.storage.layouts import TableLayout
from tillhouse.storage.table import ROW_COUNT_EXPR, ProgressMarkers, Table
from tillhouse.storage.warehouse import SNAPSHOTS, Warehouse

logger = logging.getLogger(__name__)

_LAST_RUN = "last_run"
_LAST_EXTRACT = "last_extract"
_OPEN, _CLOSED = "open", "closed"


class OutdatedRunError(RuntimeError):
    """Raised when a run has changes for a history table that a later run has already updated."""


def get_history_table(warehouse: Warehouse, snapshot: Snapshot) -> Table:
    """Return the history table. Closed versions have their own partition, which incremental runs only append to."""
    return warehouse.table(
        SNAPSHOTS,
        snapshot.name,
        TableLayout(f"if(valid_to IS NULL, '{_OPEN}', '{_CLOSED}')"),
    )


def take_snapshot(
    warehouse: Warehouse, snapshot: Snapshot, extract_df: DataFrame, run_time: datetime
) -> bool:
    """Merge a full extract into the history table as of `run_time`.

    Rerunning the latest run with a corrected extract rolls it back and reapplies it. If the extract matches the last
    one applied, the latest or an earlier run is a no-op and returns False. An earlier run with a different extract
    raises `OutdatedRunError`.
    """
    table = get_history_table(warehouse, snapshot)
    key = snapshot.table.key
    rule = snapshot.rule
    conformed_df = _conform_extract(snapshot, extract_df)
    markers = {
        _LAST_RUN: run_time.isoformat(),
        _LAST_EXTRACT: _compute_checksum(conformed_df),
    }
    last_run = (
        datetime.fromisoformat(last_run_iso)
        if (last_run_iso := table.mark(_LAST_RUN))
        else None
    )
    if last_run is None:
        table.noting(ROW_COUNT_EXPR).replace(
            build_initial_versions(conformed_df, key, rule, run_time), markers
        )
    elif run_time > last_run:
        _merge_snapshot_run(table, snapshot, conformed_df, run_time, markers)
    elif markers[_LAST_EXTRACT] == table.mark(_LAST_EXTRACT):
        logger.info(
            "%s has taken this extract at %s; leaving out the run of %s",
            snapshot.name,
            last_run,
            run_time,
        )
        return False
    elif run_time == last_run:
        rolled_back_df = roll_back_run(table.read(), key, run_time)
        closed_df = rolled_back_df.where(F.col("valid_to").isNotNull())
        merged_df = merge_versions(
            current_versions(rolled_back_df),
            closed_df,
            conformed_df,
            key,
            rule,
            run_time,
        )
        table.replace(closed_df.unionByName(merged_df), markers)
    else:
        raise OutdatedRunError(
            f"{snapshot.name} stands at {last_run} and can't take changes as of {run_time}."
        )
    return True


def rebuild_history(
    warehouse: Warehouse, snapshot: Snapshot, source: Source
) -> DataFrame:
    """Rebuild the history from the source's archived extracts and return it. Later snapshots continue from it."""
    extracts_df = source.read(EXTRACTS[snapshot.table.name])
    markers = {}
    if last_run := extracts_df.agg(F.max("extracted_at")).first()[0]:
        last_extract_df = _conform_extract(
            snapshot,
            extracts_df.where(F.col("extracted_at") == timestamp_lit(last_run)),
        )
        markers = {
            _LAST_RUN: last_run.isoformat(),
            _LAST_EXTRACT: _compute_checksum(last_extract_df),
        }
    table = get_history_table(warehouse, snapshot)
    table.replace(snapshot.replayed(source), markers)
    return table.read()


def _merge_snapshot_run(
    table: Table,
    snapshot: Snapshot,
    extract_df: DataFrame,
    run_time: datetime,
    markers: ProgressMarkers,
) -> None:
    """Merge an extract, shuffling full rows only for changed keys unless there are too many keys to broadcast."""
    key, rule = snapshot.table.key, snapshot.rule
    open_df = table.read([_OPEN])
    closed_df = table.read([_CLOSED])
    changed_keys_df, changed_count = materialize_with_count(
        find_changed_keys(open_df, extract_df, key, rule)
    )
    if not changed_count:
        table.append(open_df.limit(0), markers)
    elif changed_count <= MAX_BROADCAST_KEYS:
        keys_df = F.broadcast(changed_keys_df)
        merged_df = merge_versions(
            *(semi_join_keys(df, keys_df) for df in (open_df, closed_df, extract_df)),
            key,
            rule,
            run_time,
        )
        table.replace_partitions(
            [_OPEN], anti_join_keys(open_df, keys_df).unionByName(merged_df), markers
        )
    else:
        table.replace_partitions(
            [_OPEN],
            merge_versions(open_df, closed_df, extract_df, key, rule, run_time),
            markers,
        )


def _conform_extract(snapshot: Snapshot, extract_df: DataFrame) -> DataFrame:
    return extract_df.selectExpr(*cast_column_exprs(snapshot.table.name)).where(
        F.col(snapshot.table.key).isNotNull()
    )


def _compute_checksum(df: DataFrame) -> str:
    """Return a checksum of the extract that is independent of row order."""
    hashes_df = df.select(*row_hash(df.columns))
    return "/".join(
        map(
            str, hashes_df.agg(F.count("*"), *map(F.bit_xor, hashes_df.columns)).first()
        )
    )
