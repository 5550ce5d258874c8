"""Shared Spark session and test data directory fixtures."""

import os

import pyarrow.parquet as pq
import pytest

from holdfast.session import session_builder
from tests import odd_tables

# Tests run many short, one-off jobs, so the optimizing JIT compiler and a concurrent GC only add overhead.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("holdfast tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.getbasetemp() / "shared"))
        .config("spark.driver.memory", "4g")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_data_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for name, table in odd_tables.build().items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, table in odd_tables.build().items():
        pq.write_table(table.slice(0, 0), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def setting(spark):
    """Override Spark session configuration for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(setting):
    """Disable AQE partition coalescing so that small shuffles still exercise partition boundaries."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
