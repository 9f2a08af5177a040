import itertools
import os
from pathlib import Path

import pytest

from planwright.session import build_session
from planwright.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_rows
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Compilation dominates thousands of tiny queries, so use the fast JIT tier and cache code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST exposes unintended time zone conversions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture
def tables(tmp_path):
    """Return a factory that writes the given rows to a new data directory.

    All other tables are empty, except for the default fiscal calendar.
    """
    counter = itertools.count()
    return lambda **rows: write_tables(tmp_path / f"data{next(counter)}", **rows)


@pytest.fixture
def warehouse_of(spark, tables):
    return lambda **rows: Warehouse(spark, tables(**rows))
