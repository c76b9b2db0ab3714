import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.logs import write_data_folder
from tests.unruly import generate_fuzzed_tables
from turnledger import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with DST and a half-hour offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("unruly"), **generate_fuzzed_tables()
    )


@pytest.fixture(scope="session")
def eventless_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory with saved selections and drilldown requests, but no events or prices."""
    tables = generate_fuzzed_tables()
    selected_tables = {
        name: tables[name] for name in ("saved_selections", "drilldowns")
    }
    return write_data_folder(tmp_path_factory.mktemp("eventless"), **selected_tables)
