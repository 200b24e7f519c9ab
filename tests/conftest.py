import os
from collections.abc import Callable, Iterator
from functools import cache, partial

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.support import run_statement


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the subfolder of TEST_DATA_DIR to run the queries on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST and a large UTC offset, since results must not depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request: pytest.FixtureRequest) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def by_sql(tables: str) -> Callable[[str], pa.Table]:
    """Return a function that runs one of the library's SQL statements by name and caches the result."""
    return cache(partial(run_statement, tables))


@pytest.fixture
def folder(tmp_path) -> str:
    """Return a temporary output path that does not exist yet."""
    return str(tmp_path / "output")
