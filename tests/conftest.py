import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lotline.session import build_session
from lotline.sources.landed import SOURCE_COLUMNS
from lotline.warehouse import Warehouse
from tests.messy import write_messy_tables
from tests.support import add_lines


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a shared session, deliberately far from UTC to catch results that depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def folder(tmp_path: Path) -> str:
    return str(tmp_path)


def sample_tables_path(scale: str) -> str:
    return f"{os.environ.get('TEST_DATA_DIR') or pytest.skip('TEST_DATA_DIR is not set.')}/{scale}"


@pytest.fixture(scope="session")
def small() -> str:
    return sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    path = tmp_path_factory.mktemp("messy")
    write_messy_tables(path)
    return str(path)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    path = tmp_path_factory.mktemp("empty")
    for table in SOURCE_COLUMNS:
        add_lines(path, table, [])
    return str(path)
