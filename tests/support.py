"""Test helpers for building small tables, simulating job failures, inspecting query plans and comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tillhouse.definitions import expand_sql_references, get_sql_definition
from tillhouse.session import to_struct_type, create_empty_frame
from tillhouse.sources.readers import DataFrameSource
from tillhouse.sources.registry import INPUT_NAMES, get_schema
from tillhouse.storage.files import Files
from tillhouse.storage.layouts import TableLayout

START = datetime(2025, 1, 1)
ID_RANGE_LAYOUT = TableLayout("id div 16", cluster_by="id")
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a job."""


def sample_data_dir(name: str) -> str:
    """Return the path of a sample dataset directory, such as sf0.001."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_timestamp(**offset: float) -> datetime:
    """Return a timestamp at the given offset from 2025-01-01 00:00."""
    return START + timedelta(**offset)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input's schema. Columns missing from a row are null."""
    column_defs = (column_def.split() for column_def in get_schema(name).split(","))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in column_defs
    )
    rows = list(rows)
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Return the result of `make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_struct_type(get_schema(name))
    )


def make_source(spark: SparkSession, **tables: Iterable[dict]) -> DataFrameSource:
    """Build a source from the given rows. All other input tables are empty."""
    empty_dfs = {
        name: create_empty_frame(spark, get_schema(name))
        for name in INPUT_NAMES
        if name not in tables
    }
    return DataFrameSource(
        empty_dfs | {name: table(spark, name, rows) for name, rows in tables.items()}
    )


def write_parquet_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write the given rows as Parquet tables and return the directory path. All other input tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_NAMES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@contextmanager
def stopping_before_commit(table_name: str) -> Iterator[None]:
    """Make every write to a table raise `SimulatedCrash` after writing its data files but before committing."""
    original_create_text = Files.create_text

    def crash_or_create_text(fs: Files, path: str, text: str) -> None:
        if f"/{table_name}/" in path:
            raise SimulatedCrash(path)
        original_create_text(fs, path, text)

    with patch.object(Files, "create_text", crash_or_create_text):
        yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_stage_task_counts(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run an action and return the number of completed tasks in each executed stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        info.numCompletedTasks
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plans of DataFrames collected, counted or written as Parquet within the context."""
    plans = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(instance: DataFrame | DataFrameWriter, *args: object) -> object:
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(instance, *args)

        return wrapper

    with (
        patch.object(
            ClassicDataFrame, "collect", with_plan_capture(ClassicDataFrame.collect)
        ),
        patch.object(
            ClassicDataFrame, "count", with_plan_capture(ClassicDataFrame.count)
        ),
        patch.object(
            DataFrameWriter, "parquet", with_plan_capture(DataFrameWriter.parquet)
        ),
    ):
        yield plans


def count_file_scans(plans: Iterable[str], path: str) -> int:
    """Count the file scans in the plans that read from the given path."""
    return sum(
        "FileScan" in line and path in line
        for plan in plans
        for line in plan.splitlines()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After `collect`, this is the final adaptive (AQE) plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def find_shuffled_scans(df: DataFrame) -> list[str]:
    """Return the file scans whose rows are shuffled before being filtered by a broadcast join."""
    scans, ancestors = [], {}
    for line in get_physical_plan(df).splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        ancestors = {
            level: ancestor for level, ancestor in ancestors.items() if level < depth
        }
        if node.startswith(("Exchange", "BroadcastHashJoin")):
            ancestors[depth] = node
        elif (
            node.startswith("FileScan")
            and ancestors
            and ancestors[max(ancestors)].startswith("Exchange")
        ):
            scans.append(node)
    return scans


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows are equal, tolerating floating-point error caused by summation order."""
    actual, expected = ([*map(tuple, rows)] for rows in (actual, expected))
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_duckdb_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query in DuckDB against a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_NAMES:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference the library's SQL definitions as `$name`."""
    return run_duckdb_query(expand_sql_references(sql), data_dir)[1]


def assert_matches_reference_sql(
    result_df: DataFrame, query: Callable, data_dir: str, ordered: bool = False
) -> None:
    columns, rows = run_duckdb_query(get_sql_definition(query), data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows, ordered)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so floating-point error can't reorder rows that differ in those columns."""
    exact_keys = [
        (value is None, "" if isinstance(value, float) else value) for value in row
    ]
    return [(is_null, 0 if is_null else value) for is_null, value in exact_keys], [
        v for v in row if isinstance(v, float)
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right and type(left) is type(right)
