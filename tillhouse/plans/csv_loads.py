"""Load CSV exports: strict bootstrap loads, permissive staging loads and quarantine of rejected records."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns
from tillhouse.models.staging import build_staging_view
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.session import checkpoint_frame, run_concurrently
from tillhouse.sources.csv_files import (
    HEADER_ALIASES,
    MALFORMED,
    DUPLICATE_KEY,
    CsvExports,
    parse_records,
)
from tillhouse.sources.readers import RawLayer
from tillhouse.sources.registry import SOURCE_TABLES, SourceTable, get_source_table
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import QUARANTINE, RAW, STAGING, Warehouse

logger = logging.getLogger(__name__)


class BootstrapError(RuntimeError):
    """Raised when a bootstrap cannot load one or more tables."""


class LoadStatus(StrEnum):
    """The outcome of loading a table during a bootstrap. Tables with no records are skipped."""

    LOADED = "loaded"
    SKIPPED = "skipped"
    FAILED = "failed"


@dataclass(frozen=True)
class TableReport:
    """The status, record counts and error message, if any, for one table in a bootstrap."""

    table_name: str
    status: LoadStatus
    records_read: int = 0
    bad_records: int = 0
    rows_loaded: int = 0
    error: str | None = None


@dataclass(frozen=True)
class BootstrapReport:
    """The per-table results of a bootstrap, which passes if no table failed."""

    tables: tuple[TableReport, ...]

    @property
    def errors(self) -> dict[str, str]:
        return {
            table.table_name: table.error
            for table in self.tables
            if table.status == LoadStatus.FAILED
        }

    @property
    def passed(self) -> bool:
        return not self.errors

    def raise_on_failure(self) -> None:
        if not self.passed:
            raise BootstrapError(f"Tables not loaded: {self.errors}")


def bootstrap(
    exports: CsvExports, warehouse: Warehouse, run_time: datetime
) -> BootstrapReport:
    """Recreate the seven raw tables and load them from a folder of CSV exports.

    Each table is either fully loaded or left empty, as in a database that enforces column types and a primary key.
    Missing or failed tables don't block the others. The job fails before writing anything if the folder is missing,
    or if it has no records and existing raw tables would be truncated.
    """
    records_df = exports.records()
    if warehouse.table_names(RAW) and records_df.isEmpty():
        raise BootstrapError(
            f"{exports.folder} has no records of any table; the raw layer is left as it is."
        )
    warehouse.ensure_layer(RAW)

    def load_table(table: SourceTable) -> TableReport:
        try:
            return _bootstrap_table(
                parse_records(records_df, table, run_time), table, RawLayer(warehouse)
            )
        except Exception as error:
            logger.exception("Loading %s failed", table.name)
            return TableReport(table.name, LoadStatus.FAILED, error=str(error))

    report = BootstrapReport(
        tuple(run_concurrently(warehouse.spark, load_table, SOURCE_TABLES.values()))
    )
    if not report.passed:
        logger.error("The bootstrap failed for %s", report.errors)
    return report


def stage_csv(
    records_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    run_time: datetime,
    renames: Mapping[str, str] = HEADER_ALIASES,
) -> int:
    """Append a table's records to its staging table (see `get_staged_csv_table`) and return the number of rows added.

    Unparseable values become null. Only malformed records and those with no key are dropped, with a warning.
    """
    table = get_source_table(table_name)
    target = get_staged_csv_table(warehouse, table_name)
    observation = Observation()
    parsed_df = parse_records(records_df, table, run_time, renames).observe(
        observation, F.count("*").alias("records")
    )
    initial_count = target.read().count() if target.exists() else 0
    target.append(
        build_staging_view(
            table,
            parsed_df.where(~F.col("fault").eqNullSafe(MALFORMED)).select("row.*"),
        )
    )
    added_count = target.read().count() - initial_count
    logger.info("Staged %d rows of %s from CSV", added_count, table_name)
    if dropped_count := observation.get.get("records", 0) - added_count:
        logger.warning(
            "Left out %d records of %s that don't split or have no key",
            dropped_count,
            table_name,
        )
    return added_count


def get_staged_csv_table(warehouse: Warehouse, table_name: str) -> Table:
    """Return the staging table that `stage_csv` appends to."""
    return warehouse.table(STAGING, f"csv_{table_name}")


def quarantine_rejects(
    records_df: DataFrame, warehouse: Warehouse, run_time: datetime
) -> Table:
    """Quarantine every record that would fail a bootstrap, with its raw text, `reason` and offending column.

    Records must have a `record_id`. Among otherwise valid records with the same key, all but the first are rejected.
    """
    validated_df = checkpoint_frame(
        union_all(
            parse_records(records_df, table, run_time).select(
                "record_id",
                "table_name",
                "fault",
                *alias_columns(column_name="faulty_column", key=f"row.{table.key}"),
            )
            for table in SOURCE_TABLES.values()
        )
    )
    valid_df = validated_df.where(F.col("fault").isNull())
    key_counts_df = valid_df.groupBy("table_name", "key").agg(
        *alias_columns(first_id=F.min("record_id"), uses=F.count("*"))
    )
    duplicates_df = lookup(
        valid_df, key_counts_df.where(F.col("uses") > 1), ["table_name", "key"], "inner"
    ).where("record_id > first_id")
    rejected_df = union_all(
        [
            validated_df.where(F.col("fault").isNotNull()),
            duplicates_df.withColumn("fault", F.lit(DUPLICATE_KEY)),
        ]
    )

    quarantine = warehouse.table(QUARANTINE, "csv_rejects")
    quarantine.replace(
        records_df.join(
            rejected_df.select(
                "record_id", *alias_columns(reason="fault"), "column_name"
            ),
            "record_id",
        )
    )
    return quarantine


class _LoadRejectedError(Exception):
    """Raised during validation to prevent a written table from being published."""

    def __init__(self, report: TableReport) -> None:
        self.report = report


def _bootstrap_table(
    parsed_df: DataFrame, table: SourceTable, raw: RawLayer
) -> TableReport:
    """Parse and write a table in one pass. Bad records get a null key, so validation only needs the written files."""
    output_df = parsed_df.select("row.*", "fault").withColumn(
        table.key, F.when(F.col("fault").isNull(), F.col(table.key))
    )

    def validate(written_df: DataFrame) -> None:
        record_count, valid_count, distinct_key_count = written_df.agg(
            F.count("*"), F.count(table.key), F.count_distinct(table.key)
        ).first()
        if not record_count:
            logger.warning("There are no CSV records for %s; skipping it", table.name)
            raise _LoadRejectedError(TableReport(table.name, LoadStatus.SKIPPED))
        if distinct_key_count < record_count:
            error = f"{record_count - valid_count} bad records and {valid_count - distinct_key_count} repeated keys"
            raise _LoadRejectedError(
                TableReport(
                    table.name,
                    LoadStatus.FAILED,
                    record_count,
                    record_count - valid_count,
                    error=error,
                )
            )

    target = raw.table(table.name)
    try:
        target.replace(output_df.drop("fault"), check=validate)
    except _LoadRejectedError as exc:
        target.clear(table.schema)
        return exc.report
    loaded_count = target.read().count()
    return TableReport(
        table.name,
        LoadStatus.LOADED,
        records_read=loaded_count,
        rows_loaded=loaded_count,
    )
