"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from casetrends.schema import TABLE_SCHEMAS
from casetrends.session import build_session
from tests.odd_rows import edge_case_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with a half-hour offset and daylight saving time exposes any UTC assumptions.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("casetrends tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("odd"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture(scope="session", params=["medium", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
