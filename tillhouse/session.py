"""Session settings, shared scratch space and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.storage.files import Files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

DEFAULT_SPARK_CONF = {
    # Rely on adaptive query execution to choose broadcast joins from runtime sizes and to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when all partitions of one side are small, which avoids sorting both sides.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Enlarge the codegen cache: a refresh runs hundreds of distinct stages, and streams rerun the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Concurrent writers let a task write to a few partitions without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Listing a few years of monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Keep streaming state on disk instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `master` defaults to the value from spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by `spark.checkpoint.dir`.

    Only a local session may do without the setting, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = f"{tempfile.gettempdir()}/tillhouse-{uuid.uuid4().hex}"
        Files(spark, folder).make_temporary_folder(folder)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary subfolder of the shared folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/tillhouse-{purpose}-{uuid.uuid4().hex}"
    Files(spark, folder).make_temporary_folder(folder)
    return folder


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Unlike `checkpoint_frame`, this gives data skipping and accurate size stats.

    Iterative jobs need accurate stats. A checkpoint keeps its plan's size estimate, which every join multiplies, so
    after a dozen iterations the estimate itself has millions of digits.
    """
    folder = f"{create_scratch_folder(df.sparkSession, 'step')}/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count, observed during the write to avoid another scan."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, so that no table waits on another's straggler tasks.

    Results are returned in the order of `items`. All actions finish before the first error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def create_report_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from a job's report rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that it can eliminate joins against it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in to_struct_type(schema)
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
