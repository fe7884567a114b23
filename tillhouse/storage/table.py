"""A versioned Parquet table with atomic writes.

Overwriting a Parquet directory deletes it first, so a job can't read the data it is replacing and a failure
loses the table. Instead, each change is written to a new directory and committed through a small version file
that lists the table's directories. Unchanged directories are referenced by the new version, not copied.
A table supports one writer at a time, and no data is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.times import TimeWindow
from tillhouse.operators.joins import (
    MAX_BROADCAST_KEYS,
    distinct_batch_keys,
    semi_join_keys,
    anti_join_keys,
)
from tillhouse.session import to_struct_type, create_empty_frame, materialize
from tillhouse.storage.amendments import (
    apply_amendments,
    amendment_schema,
    build_amendment,
    filter_superseded,
    extract_data_rows,
)
from tillhouse.storage.files import Files
from tillhouse.storage.layouts import UNPARTITIONED, TableLayout

ProgressMarkers = Mapping[str, str] | None
Validator = Callable[[DataFrame], None] | None

# Compaction thresholds: amendments are merged into the base data once they exceed this fraction of its size,
# and into a single amendment once they reach this count.
MAX_AMENDED_SHARE = 0.5
MAX_AMENDMENTS = 64

ROW_COUNT_EXPR = "count(*)"

# Temporary column that holds each row's partition value during a write.
PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "none"

# The version file marks a write as committed, so Spark's _SUCCESS file isn't needed.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one version of a table.

    Lists the data directories per partition, the amendment directories and their merge `key`, and the progress
    markers stored by jobs. `totals` maps SQL aggregates to their values over exactly this version's rows.
    """

    number: int = 0
    schema: dict | None = None
    layout: TableLayout = UNPARTITIONED
    folders: dict[str, list[str]] = field(default_factory=dict)
    amendments: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    marks: dict[str, str] = field(default_factory=dict)
    totals: dict[str, str | None] = field(default_factory=dict)

    def folders_of(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data directories of the given partitions, or of all partitions by default."""
        selected = (
            folders
            for name, folders in self.folders.items()
            if partitions is None or name in partitions
        )
        return [folder for folders in selected for folder in folders]


class Table:
    """A versioned table at `path`. Between full overwrites, it is updated either by partition or by amendment (upsert).

    `layout` takes effect when the table is created or replaced. All other writes use the stored layout.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = UNPARTITIONED
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self._files = Files(spark, path)
        self._known: TableVersion | None = None
        self._noted: tuple[str, ...] = ()

    def noting(self, *aggregates: str) -> Table:
        """Register SQL aggregates that `replace` computes while writing and caches for `total`. Return this table."""
        self._noted += aggregates
        return self

    def version(self) -> TableVersion:
        """Return the current version. Its number is 0 if the table has never been written."""
        # Streams commit a version per micro-batch, so only list the versions again if another writer has added one.
        if self._known is None or self._files.exists(
            self._version_path(self._known.number + 1)
        ):
            self._known = self._last_version()
        return self._known

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self.version().number > 0

    def mark(self, name: str) -> str | None:
        """Return the latest value of the named progress marker, or None if it isn't set."""
        return self.version().marks.get(name)

    def read(
        self, partitions: Collection[str] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered by partition or distinct `keys`. Later writes don't affect it."""
        version = self.version()
        if version.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        if (
            version.amendments
            and keys is not None
            and not set(keys.columns) <= set(version.key)
        ):
            raise ValueError(
                f"{self.path} is kept by {version.key}, not by {keys.columns}."
            )
        df = self._scan(
            version.folders_of(partitions), StructType.fromJson(version.schema), keys
        )
        if not version.amendments:
            return df
        df = apply_amendments(df, self._amendments(version, keys), version.key)
        return (
            df
            if partitions is None
            else df.where(partition_name(version.layout).isin(*partitions))
        )

    def total(self, aggregate: str) -> str | None:
        """Return the value of a SQL aggregate as a string, scanning the table unless the last write cached it."""
        totals = self.version().totals
        return (
            totals[aggregate]
            if aggregate in totals
            else self.read().agg(_aggregate_as_string(aggregate)).first()[0]
        )

    def count(self) -> int:
        """Return the row count, without a scan if the last write cached `ROW_COUNT_EXPR`."""
        return int(self.total(ROW_COUNT_EXPR))

    def last_writes(self) -> dict[str, str]:
        """Map each partition to a token that changes whenever the partition is written to."""
        return {
            partition: folders[-1]
            for partition, folders in self.version().folders.items()
        }

    def unused_folders(self) -> list[str]:
        """List directories orphaned by superseded or failed writes. A retention job may delete them while no job runs."""
        version = self.version()
        referenced = {*version.folders_of(), *version.amendments}
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for write_dir in (
            f"data/{name}" for name in self._files.names(f"{self.path}/data")
        ):
            candidates += (
                self._partition_folders(write_dir).values()
                if write_dir in referenced_parents
                else [write_dir]
            )
        return [
            f"{self.path}/{folder}" for folder in candidates if folder not in referenced
        ]

    def partition_name(self) -> Column:
        """Return the expression for each row's partition value. The layout bounds its cardinality."""
        return partition_name(self.version().layout)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of `rows`."""
        return {
            row[0] for row in rows.select(self.partition_name()).distinct().collect()
        }

    def partitions_in(self, window: TimeWindow) -> set[str]:
        """Return the stored partitions that may overlap `window`. The table must be time-partitioned or unpartitioned."""
        version = self.version()
        if version.layout == UNPARTITIONED:
            return set(version.folders)
        lower_bound = window.start.isoformat() if window.start else ""
        upper_bound = (window.end - timedelta(microseconds=1)).isoformat()
        return {
            period
            for period in version.folders
            if lower_bound[: len(period)] <= period <= upper_bound[: len(period)]
        }

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self.clear(schema)

    def clear(self, schema: StructType | str) -> None:
        """Create or replace the table as an empty table with the given schema."""
        self._publish(
            TableVersion(
                self.version().number, to_struct_type(schema).jsonValue(), self.layout
            )
        )

    def replace(
        self,
        rows: DataFrame,
        marks: ProgressMarkers = None,
        check: Validator = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the table with `rows` and replace all its progress markers with `marks`.

        `check` validates the written rows before they are committed. If it raises, the table is left unchanged.
        Set `gathered` to skip the shuffle when each partition's rows are already colocated in a few tasks.
        """
        observation = Observation() if self._noted else None
        self._add(
            TableVersion(self.version().number, layout=self.layout),
            rows,
            marks,
            check,
            gathered,
            observation,
        )

    def append(self, rows: DataFrame, marks: ProgressMarkers = None) -> None:
        """Append `rows`, creating the table if needed."""
        self.replace_partitions((), rows, marks)

    def replace_partitions(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        marks: ProgressMarkers = None,
        gathered_rows: DataFrame | None = None,
    ) -> None:
        """Atomically drop the given partitions and append `rows`.

        `gathered_rows` are also appended, without a shuffle. They must have each partition colocated in a few tasks
        and include `PARTITION_COLUMN`, so that Spark can detect whether they are already sorted.
        """
        version = self.version()
        if version.amendments:
            raise ValueError(f"{self.path} is kept by key; amend or replace it.")
        retained = {
            partition: folders
            for partition, folders in version.folders.items()
            if partition not in partitions
        }
        if gathered_rows is not None:
            columns = self._like_stored(
                gathered_rows.drop(PARTITION_COLUMN), version
            ).columns
            new_folders = self._write(
                gathered_rows.select(*columns, PARTITION_COLUMN),
                version.layout,
                gathered=True,
            )
            retained |= {
                partition: [*retained.get(partition, []), folder]
                for partition, folder in new_folders.items()
            }
        self._add(replace(version, folders=retained), rows, marks)

    def amend(
        self,
        rows: DataFrame,
        key: Sequence[str],
        removed_keys: DataFrame | None = None,
        marks: ProgressMarkers = None,
    ) -> None:
        """Upsert by `key`: replace all stored rows whose key is in `rows` or `removed_keys`. Keys need not be unique."""
        version = self._tidied()
        if version.amendments and version.key != list(key):
            raise ValueError(
                f"{self.path} is kept by {version.key}; replace it to change its key."
            )
        if not version.folders and not version.amendments:
            self._add(version, rows, marks)
            return
        new_folders = self._write(
            build_amendment(
                version.number, self._like_stored(rows, version), removed_keys
            )
        )
        self._publish(
            replace(
                version,
                amendments=[*version.amendments, *new_folders.values()],
                key=list(key),
            ),
            marks,
        )

    def last_amended(self) -> DataFrame:
        """Read only the rows from the last write, which must have been an `amend`."""
        version = self.version()
        if not version.amendments:
            return self.read()
        return extract_data_rows(
            self._amendments(replace(version, amendments=version.amendments[-1:]))
        )

    def fold(self) -> None:
        """Compact the amendments into the affected partitions, so that reading the table is a plain scan again.

        A clustered partition's largest directory is copied without a shuffle, excluding the replaced rows. Its other
        directories are shuffled together with the new rows, so repeated compactions don't accumulate small files.
        """
        version = self.version()
        if not version.amendments:
            return
        schema = StructType.fromJson(version.schema)
        amendments_df = self._amendments(version)
        # The first amendment can't supersede another, so a single amendment needs no join.
        later_df = self._amendments(replace(version, amendments=version.amendments[1:]))
        keys = distinct_batch_keys(amendments_df, *version.key)
        upserts_df = extract_data_rows(
            filter_superseded(amendments_df, later_df, version.key)
        )
        replaced_df = self._scan(version.folders_of(), schema, keys)
        replaced_df = materialize(
            replaced_df.select(*version.key, self.partition_name().alias("_partition"))
        )
        partition_counts = dict(replaced_df.groupBy("_partition").count().collect())
        affected = set(partition_counts) | self.partitions_of(upserts_df)
        replaced_count = sum(partition_counts.values())
        replaced_keys = distinct_batch_keys(
            replaced_df, *version.key, rows=replaced_count
        )
        retained = {
            partition: folders
            for partition, folders in version.folders.items()
            if partition not in affected
        }
        largest_folders = set()
        if version.layout.cluster_by and replaced_count <= MAX_BROADCAST_KEYS:
            largest_folders = {
                self._largest(folders)
                for partition, folders in version.folders.items()
                if partition in affected
            }
            copied_folders = self._write(
                anti_join_keys(
                    self._scan(sorted(largest_folders), schema), replaced_keys
                ),
                version.layout,
                gathered=True,
            )
            retained |= {
                partition: [folder] for partition, folder in copied_folders.items()
            }
        remaining_df = self._scan(
            [
                folder
                for folder in version.folders_of(affected)
                if folder not in largest_folders
            ],
            schema,
        )
        self._add(
            replace(version, folders=retained, amendments=[]),
            anti_join_keys(remaining_df, replaced_keys).unionByName(upserts_df),
        )

    def _tidied(self) -> TableVersion:
        """Compact the amendments if they hit the size or count threshold, then return the current version."""
        version = self.version()
        if not version.amendments:
            return version
        if self._bytes(version.amendments) > MAX_AMENDED_SHARE * self._bytes(
            version.folders_of()
        ):
            self.fold()
        elif len(version.amendments) >= MAX_AMENDMENTS:
            amendments_df = self._amendments(version)
            new_folders = self._write(
                filter_superseded(amendments_df, amendments_df, version.key).hint(
                    "rebalance"
                )
            )
            self._publish(replace(version, amendments=list(new_folders.values())))
        return self.version()

    def _add(
        self,
        base_version: TableVersion,
        rows: DataFrame,
        marks: ProgressMarkers = None,
        check: Validator = None,
        gathered: bool = False,
        observation: Observation | None = None,
    ) -> None:
        """Write `rows` and commit them together with the data retained in `base_version`."""
        rows = self._like_stored(rows, base_version)
        folders = dict(base_version.folders)
        new_folders = self._write(rows, base_version.layout, gathered, observation)
        if check:
            check(self._scan(new_folders.values(), rows.schema))
        for partition, folder in new_folders.items():
            folders[partition] = [*folders.get(partition, []), folder]
        pending_version = replace(
            base_version, schema=rows.schema.jsonValue(), folders=folders
        )
        self._publish(pending_version, marks, observation.get if observation else None)

    def _publish(
        self,
        pending_version: TableVersion,
        marks: ProgressMarkers = None,
        totals: dict[str, str | None] | None = None,
    ) -> None:
        marks = {**pending_version.marks, **(marks or {})}
        version = replace(
            pending_version,
            number=pending_version.number + 1,
            marks=marks,
            totals=totals or {},
        )
        self._files.create_text(
            self._version_path(version.number), json.dumps(asdict(version))
        )
        self._known = version

    def _last_version(self) -> TableVersion:
        version_files = [
            name
            for name in self._files.names(f"{self.path}/versions")
            if name.endswith(".json")
        ]
        if not version_files:
            return TableVersion(layout=self.layout)
        metadata = json.loads(
            self._files.read_text(f"{self.path}/versions/{version_files[-1]}")
        )
        return TableVersion(**metadata | {"layout": TableLayout(*metadata["layout"])})

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"

    def _write(
        self,
        rows: DataFrame,
        layout: TableLayout = UNPARTITIONED,
        gathered: bool = False,
        observation: Observation | None = None,
    ) -> dict[str, str]:
        """Write `rows` to a new directory and return the relative path of each partition."""
        write_dir = f"data/{uuid.uuid4().hex}"
        if layout != UNPARTITIONED and not (
            gathered and PARTITION_COLUMN in rows.columns
        ):
            rows = rows.withColumn(PARTITION_COLUMN, partition_name(layout))
        if layout.cluster_by and not gathered:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            rows = rows.hint("rebalance", PARTITION_COLUMN)
        if observation:
            # Observe after the last shuffle, where a retried task is still counted only once.
            rows = rows.observe(observation, *map(_aggregate_as_string, self._noted))
        if layout == UNPARTITIONED:
            rows.write.options(**_WRITE_OPTIONS).parquet(f"{self.path}/{write_dir}")
            return {_DEFAULT_PARTITION: write_dir}
        if layout.cluster_by:
            rows = rows.sortWithinPartitions(PARTITION_COLUMN, layout.cluster_by)
        rows.write.options(**_WRITE_OPTIONS).partitionBy(PARTITION_COLUMN).parquet(
            f"{self.path}/{write_dir}"
        )
        return self._partition_folders(write_dir)

    def _like_stored(self, rows: DataFrame, version: TableVersion) -> DataFrame:
        """Reorder the columns to match the stored schema. Raise `ValueError` if their names or types differ."""
        if version.schema is None:
            return rows
        stored_types = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(version.schema)
        }
        if mismatches := sorted(set(rows.dtypes) ^ set(stored_types.items())):
            raise ValueError(
                f"The rows don't fit {self.path}: {mismatches}. Replace it to change its columns."
            )
        return (
            rows if rows.columns == list(stored_types) else rows.select(*stored_types)
        )

    def _scan(
        self, folders: Iterable[str], schema: StructType, keys: DataFrame | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        df = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_frame(self.spark, schema)
        )
        return df if keys is None else semi_join_keys(df, keys)

    def _amendments(
        self, version: TableVersion, keys: DataFrame | None = None
    ) -> DataFrame:
        return self._scan(
            version.amendments,
            amendment_schema(StructType.fromJson(version.schema)),
            keys,
        )

    def _bytes(self, folders: Iterable[str]) -> int:
        write_dirs = {
            folder.partition(f"/{PARTITION_COLUMN}=")[0] for folder in folders
        }
        return sum(
            self._files.size(f"{self.path}/{write_dir}") for write_dir in write_dirs
        )

    def _largest(self, folders: Sequence[str]) -> str:
        return max(
            folders, key=lambda folder: self._files.size(f"{self.path}/{folder}")
        )

    def _partition_folders(self, write_dir: str) -> dict[str, str]:
        prefix = f"{PARTITION_COLUMN}="
        names = self._files.names(f"{self.path}/{write_dir}")
        return {
            name.removeprefix(prefix): f"{write_dir}/{name}"
            for name in names
            if name.startswith(prefix)
        }


def partition_name(layout: TableLayout) -> Column:
    """Return the expression for each row's partition value under `layout`."""
    return F.expr(
        f"coalesce(cast({layout.partition_by or 'NULL'} as string), '{_DEFAULT_PARTITION}')"
    )


def _aggregate_as_string(aggregate: str) -> Column:
    return F.expr(aggregate).cast("string").alias(aggregate)
