import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_desk import generate_edge_case_tables
from tests.support import large_table_plans, write_desk


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # The remaining settings only speed up the suite's many short queries.
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_desk() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_desk() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_desk(tmp_path_factory) -> str:
    return write_desk(
        tmp_path_factory.mktemp("odd_desk"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_desk(tmp_path_factory) -> str:
    return write_desk(tmp_path_factory.mktemp("empty_desk"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with large_table_plans(spark):
        yield
