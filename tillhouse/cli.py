"""The command line: one command per job, for a scheduler or a person to call.

A command exits with 0 if it did its work, and with 1 if the data failed a test or a load was refused.
"""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.sketches import (
    get_activity_table,
    merge_daily_activity,
    estimate_monthly_activity,
)
from tillhouse.functions.times import TimeWindow, parse_time
from tillhouse.models.histories import ALL_SNAPSHOTS
from tillhouse.models.staging import Staging, build_staging_view
from tillhouse.operators import merge
from tillhouse.plans import csv_loads, raw_loads, refreshes
from tillhouse.plans.build import MODELS, Build
from tillhouse.plans.incremental import refresh_lifecycle
from tillhouse.plans.snapshots import OutdatedRunError, rebuild_history, take_snapshot
from tillhouse.quality.profile import TooFewRowsError, null_counts
from tillhouse.quality.suite import DataQualityError
from tillhouse.queries import QUERIES
from tillhouse.session import build_session
from tillhouse.sources.csv_files import HEADER_ALIASES, CsvExports, numbered
from tillhouse.sources.database import Database
from tillhouse.sources.readers import ParquetFolder, RawLayer, Source
from tillhouse.sources.registry import (
    CHANGE_FEEDS,
    EVENTS,
    ORDERS,
    SOURCE_TABLES,
    cast_column_exprs,
)
from tillhouse.storage.files import Files
from tillhouse.storage.layouts import DEFAULT_PERIOD, PERIOD_DATE_FORMATS
from tillhouse.storage.warehouse import STAGING, Warehouse
from tillhouse.streaming.catalog import STREAM_JOBS
from tillhouse.streaming.jobs import FILES_PER_DELIVERY

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

_DATA_ERRORS = (
    csv_loads.BootstrapError,
    raw_loads.TargetNotEmptyError,
    merge.NullKeyError,
    OutdatedRunError,
    DataQualityError,
    TooFewRowsError,
)


def bootstrap(spark: SparkSession, given: Namespace) -> None:
    """Recreate the raw tables from a folder of CSV exports."""
    report = csv_loads.bootstrap(
        _create_csv_exports(spark, given),
        _create_warehouse(spark, given),
        given.run_time,
    )
    for table in report.tables:
        print(
            f"{table.table_name}: {table.status}, {table.rows_loaded} of {table.records_read} records loaded"
        )
    report.raise_on_failure()


def stage_csv(spark: SparkSession, given: Namespace) -> None:
    """Append one table's CSV exports to the staging layer, turning unreadable values into null."""
    records = _create_csv_exports(spark, given).records([given.table])
    renames = HEADER_ALIASES | dict(given.rename)
    added = csv_loads.stage_csv(
        records, _create_warehouse(spark, given), given.table, given.run_time, renames
    )
    print(f"{given.table}: {added} rows staged")


def quarantine(spark: SparkSession, given: Namespace) -> None:
    """Store the CSV records that would break a bootstrap, with the reason."""
    records = numbered(_create_csv_exports(spark, given).records())
    rejects = csv_loads.quarantine_rejects(
        records, _create_warehouse(spark, given), given.run_time
    )
    print(f"{rejects.read().count()} records quarantined")


def load(spark: SparkSession, given: Namespace) -> None:
    """Copy one source table, or all, into the raw layer."""
    source = _create_source(spark, given)
    warehouse = _create_warehouse(spark, given)
    results = raw_loads.load_tables(
        source, warehouse, given.table, given.mode, given.create_layer
    )
    for result in results:
        print(f"{result.table_name}: {result.outcome}, {result.target_rows} rows")
    raw_loads.raise_on_refusal(results)


def load_window(spark: SparkSession, given: Namespace) -> None:
    """Add the rows created in a time window to the raw layer, and reload the static tables."""
    raw_loads.incremental_load(
        _create_source(spark, given),
        _create_warehouse(spark, given),
        given.start,
        given.end,
    )


def load_updates(spark: SparkSession, given: Namespace) -> None:
    """Replace the rows of a raw table that the source has updated after a time."""
    outcome = raw_loads.update_load(
        _create_source(spark, given),
        _create_warehouse(spark, given),
        given.table,
        given.after,
    )
    print(f"{given.table}: {outcome}")


def backfill(spark: SparkSession, given: Namespace) -> None:
    """Reload one time window of a raw table, leaving all other rows alone."""
    raw_loads.backfill(
        _create_source(spark, given),
        _create_warehouse(spark, given),
        given.table,
        given.start,
        given.end,
    )


def upsert(spark: SparkSession, given: Namespace) -> None:
    """Insert a Parquet batch's new keys into a table of the staging layer, and overwrite its existing ones."""
    table = _create_warehouse(spark, given).table(STAGING, given.name)
    merge.upsert(
        table, spark.read.parquet(given.batch), given.key, given.overwrite, given.order
    )


def snapshot(spark: SparkSession, given: Namespace) -> None:
    """Merge the source's present products or accounts into their history."""
    chosen = ALL_SNAPSHOTS[given.name]
    take_snapshot(
        _create_warehouse(spark, given),
        chosen,
        _create_source(spark, given).read(chosen.table.name),
        given.run_time,
    )


def replay(spark: SparkSession, given: Namespace) -> None:
    """Rebuild a history from a folder's archived extracts."""
    rebuild_history(
        _create_warehouse(spark, given),
        ALL_SNAPSHOTS[given.name],
        ParquetFolder(spark, given.data),
    )


def daily(spark: SparkSession, given: Namespace) -> None:
    """Refresh the histories and the light marts from the raw layer."""
    warehouse = _create_warehouse(spark, given)
    counts = refreshes.daily_refresh(
        RawLayer(warehouse),
        warehouse,
        given.run_time,
        given.full_refresh,
        given.min_rows,
    )
    _print_counts(counts)


def weekly(spark: SparkSession, given: Namespace) -> None:
    """Refresh the sales fact and cohort retention from the raw layer."""
    warehouse = _create_warehouse(spark, given)
    refreshes.weekly_refresh(
        RawLayer(warehouse), warehouse, given.run_time, given.full_refresh
    )


def refresh(spark: SparkSession, given: Namespace) -> None:
    """Refresh just the named models from the raw layer and the stored histories."""
    warehouse = _create_warehouse(spark, given)
    build = Build(
        RawLayer(warehouse),
        warehouse,
        given.run_time,
        given.full_refresh,
        fold=given.fold,
    )
    build.use_stored(*ALL_SNAPSHOTS)
    build.write(*dict.fromkeys(given.models))


def lifecycle(spark: SparkSession, given: Namespace) -> None:
    """Apply a Parquet batch of order changes to the table of order stages, which the raw orders fill at first."""
    warehouse = _create_warehouse(spark, given)
    batch = spark.read.parquet(given.batch)
    changes = batch.selectExpr(
        *cast_column_exprs(CHANGE_FEEDS[ORDERS.name], batch.columns)
    )
    refresh_lifecycle(warehouse, Staging(RawLayer(warehouse)).orders, changes)


def activity(spark: SparkSession, given: Namespace) -> None:
    """Add a time window of raw events to the daily sketches, and show the estimated users and sessions by month."""
    warehouse = _create_warehouse(spark, given)
    events = RawLayer(warehouse).read_window(
        EVENTS.name, TimeWindow.parse(given.start, given.end)
    )
    merge_daily_activity(
        get_activity_table(warehouse), build_staging_view(EVENTS, events)
    )
    _write_or_show(
        estimate_monthly_activity(get_activity_table(warehouse).read()), given
    )


def build(spark: SparkSession, given: Namespace) -> None:
    """Build and test the whole warehouse from the source. Run it again with the same run time to resume."""
    options = {
        name: getattr(given, name)
        for name in ("stop_after", "min_rows", "resume", "prefix")
    }
    if report := refreshes.full_build(
        _create_source(spark, given),
        _create_warehouse(spark, given),
        given.run_time,
        **options,
    ):
        _print_counts(report.row_counts)
        print(f"Failed data tests: {', '.join(report.tests.failed_names) or 'none'}")
        report.tests.raise_on_failure()


def check(spark: SparkSession, given: Namespace) -> None:
    """Run the data tests on the warehouse as it stands, store what fails, and warn of nulls."""
    warehouse = _create_warehouse(spark, given)
    null_counts(spark, {name: RawLayer(warehouse).read(name) for name in SOURCE_TABLES})
    report = refreshes.check_warehouse(warehouse, given.run_time)
    for result in report.results:
        print(
            f"{result.name}: {'passed' if result.passed else result.error or f'{result.failures} failures'}"
        )
    report.raise_on_failure()


def stream(spark: SparkSession, given: Namespace) -> None:
    """Apply arriving files to a streamed table: until it has caught up, or for good with --every."""
    warehouse = _create_warehouse(spark, given)
    job = STREAM_JOBS[given.name](warehouse)
    if given.seed:
        job.seed_from(RawLayer(warehouse))
    job.start(
        *given.folders, every=given.every, files_per_delivery=given.files_per_delivery
    ).awaitTermination()


def publish(spark: SparkSession, given: Namespace) -> None:
    """Publish the present state of all tables as views in Spark's catalog, one database per layer."""
    print(
        *refreshes.publish_warehouse(_create_warehouse(spark, given), given.prefix),
        sep="\n",
    )


def sql(spark: SparkSession, given: Namespace) -> None:
    """Publish the warehouse and run a SQL query on it."""
    refreshes.publish_warehouse(_create_warehouse(spark, given), given.prefix)
    _write_or_show(spark.sql(given.statement), given)


def query(spark: SparkSession, given: Namespace) -> None:
    """Run a report, prediction, data test or job rehearsal over a folder of the shop's tables."""
    _write_or_show(QUERIES[given.name](spark, given.data), given)


def unused(spark: SparkSession, given: Namespace) -> None:
    """List the folders that no table uses any more. They can be removed while no job runs."""
    for table in _create_warehouse(spark, given).all_tables().values():
        for folder in table.unused_folders():
            print(folder)


# The options from which each command takes its own.
_ARGUMENTS = {
    "--warehouse": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the warehouse's root",
    },
    "--period": {
        "choices": list(PERIOD_DATE_FORMATS),
        "default": DEFAULT_PERIOD,
        "help": "the partitions of new tables",
    },
    "--source": {
        "required": True,
        "help": "a folder of Parquet tables, or a .json file that describes a database",
    },
    "--exports": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where the CSV exports lie",
    },
    "--files": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("TABLE", "PATTERN"),
    },
    "--multi-line": {
        "action": "store_true",
        "help": "let quoted fields hold line breaks; files are then not split",
    },
    "--data": {
        "required": True,
        "metavar": "FOLDER",
        "help": "a folder of Parquet tables",
    },
    "--run-time": {
        "required": True,
        "type": parse_time,
        "help": "the ISO time that this run stands for",
    },
    "--table": {"required": True, "choices": list(SOURCE_TABLES)},
    "--start": {"required": True, "help": "ISO time, included"},
    "--end": {"required": True, "help": "ISO time, excluded"},
    "--after": {"required": True, "type": parse_time, "help": "ISO time, excluded"},
    "--mode": {
        "choices": [mode.value for mode in raw_loads.WriteMode],
        "default": raw_loads.WriteMode.TRUNCATE,
    },
    "--create-layer": {
        "action": "store_true",
        "help": "create the raw layer if it is missing",
    },
    "--rename": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("HEADER", "COLUMN"),
    },
    "--batch": {
        "required": True,
        "metavar": "PATH",
        "help": "the Parquet rows to write",
    },
    "--key": {
        "required": True,
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "the columns that identify a row",
    },
    "--overwrite": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "overwrite only these columns of existing rows",
    },
    "--order": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "the order in which rows with one key are written",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the facts instead of merging changes into them",
    },
    "--no-fold": {
        "dest": "fold",
        "action": "store_false",
        "help": "leave folding the merged rows to a later run",
    },
    "--no-resume": {
        "dest": "resume",
        "action": "store_false",
        "help": "redo the tables built for this run time",
    },
    "--min-rows": {"type": int, "default": 1, "help": "fail if a mart has fewer rows"},
    "--stop-after": {
        "choices": list(refreshes.LAYER_CONTENTS),
        "help": "the last layer to build",
    },
    "--seed": {
        "action": "store_true",
        "help": "on the first start, begin with the rows of the raw layer",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, and look for files so often, such as '1 minute'",
    },
    "--files-per-delivery": {"type": int, "default": FILES_PER_DELIVERY},
    "--prefix": {
        "default": "",
        "help": "put before each layer's name to name its database",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "write all rows to this new Parquet folder instead of showing a few",
    },
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the command that the arguments name, and give its exit code."""
    given = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        given.command(SparkSession.getActiveSession() or build_session(), given)
    except _DATA_ERRORS as fault:
        logger.error("%s", fault)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *options: str) -> ArgumentParser:
        own = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        for option in options:
            own.add_argument(option, **_ARGUMENTS[option])
        return own

    target = ("--warehouse", "--period")
    exports = ("--exports", "--files", "--multi-line")
    add(bootstrap, *target, *exports, "--run-time")
    add(stage_csv, *target, *exports, "--run-time", "--table", "--rename")
    add(quarantine, *target, *exports, "--run-time")
    loading = add(load, *target, "--source", "--mode", "--create-layer")
    loading.add_argument(
        "--table",
        choices=[*SOURCE_TABLES, raw_loads.ALL_TABLES],
        default=raw_loads.ALL_TABLES,
    )
    add(load_window, *target, "--source", "--start", "--end")
    add(load_updates, *target, "--source", "--table", "--after")
    add(backfill, *target, "--source", "--table", "--start", "--end")
    add(upsert, *target, "--batch", "--key", "--overwrite", "--order").add_argument(
        "name", help="the table's name"
    )
    add(snapshot, *target, "--source", "--run-time").add_argument(
        "name", choices=list(ALL_SNAPSHOTS)
    )
    add(replay, *target, "--data").add_argument("name", choices=list(ALL_SNAPSHOTS))
    add(daily, *target, "--run-time", "--full-refresh", "--min-rows")
    add(weekly, *target, "--run-time", "--full-refresh")
    refreshing = add(refresh, *target, "--run-time", "--full-refresh", "--no-fold")
    refreshing.add_argument("models", nargs="+", choices=list(MODELS))
    add(lifecycle, *target, "--batch")
    add(activity, *target, "--start", "--end", "--output")
    add(
        build,
        *target,
        "--source",
        "--run-time",
        "--stop-after",
        "--min-rows",
        "--no-resume",
        "--prefix",
    )
    add(check, *target, "--run-time")
    streaming = add(stream, *target, "--seed", "--every", "--files-per-delivery")
    streaming.add_argument("name", choices=list(STREAM_JOBS))
    streaming.add_argument(
        "folders",
        nargs="+",
        help="where the files arrive, one folder per input of the job",
    )
    add(publish, *target, "--prefix")
    add(sql, *target, "--prefix", "--output").add_argument("statement")
    add(query, "--data", "--output").add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    add(unused, *target)
    return parser


def _create_warehouse(spark: SparkSession, given: Namespace) -> Warehouse:
    return Warehouse(
        spark, Files(spark, given.warehouse).absolute(given.warehouse), given.period
    )


def _create_csv_exports(spark: SparkSession, given: Namespace) -> CsvExports:
    return CsvExports(spark, given.exports, dict(given.files), given.multi_line)


def _create_source(spark: SparkSession, given: Namespace) -> Source:
    """A database is described in a file, which keeps its password off the command line."""
    if given.source.endswith(".json"):
        return Database(
            spark, **json.loads(Path(given.source).read_text(encoding="utf-8"))
        )
    return ParquetFolder(spark, given.source)


def _write_or_show(rows: DataFrame, given: Namespace) -> None:
    if given.output:
        rows.write.parquet(given.output)
    else:
        rows.show(truncate=False)


def _print_counts(counts: dict[str, int]) -> None:
    for name, count in counts.items():
        print(f"{name}: {count} rows")
