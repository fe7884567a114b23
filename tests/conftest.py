"""Shared fixtures: the Spark session, input data directories and a temporary warehouse."""

import sys

import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import write_parquet_tables
from tillhouse.session import build_session
from tillhouse.storage.warehouse import Warehouse

# On tiny datasets, the optimizing JIT compiler costs more than it saves, and Hadoop's subprocess per new file adds up.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with DST, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        # Avoid writing a checksum file for each of the many small files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse partitioned by month, so that a few rows span several partitions."""
    return Warehouse(spark, str(tmp_path / "warehouse"), period="month")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_parquet_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_parquet_tables(tmp_path_factory.mktemp("empty"), {})
