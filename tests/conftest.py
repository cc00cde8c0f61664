import os
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from celltide import Warehouse, build_session
from celltide.operators.skew import BLOCK_ROWS_CONFIG_KEY
from tests.support import connect_duckdb


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", default="sf0.01", help="folder below TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "celltide-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Short runs don't benefit from the slower, optimizing JIT compiler (C2).
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone. This one leaves DST on 2025-11-02.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("databases")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(pytestconfig: pytest.Config) -> str:
    """Return the directory of input tables for end-to-end query tests."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("--tables"))


@pytest.fixture(scope="session")
def duck(tables: str) -> duckdb.DuckDBPyConnection:
    return connect_duckdb(tables)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["small", "large"])
def any_size(
    request: pytest.FixtureRequest, configure: Callable[[str, object], None]
) -> None:
    """Run a test twice: with defaults, and with simulated key skew and auto-broadcast disabled."""
    if request.param == "large":
        configure(BLOCK_ROWS_CONFIG_KEY, 5)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
