import os
from pathlib import Path

import pytest

from tallyframe.session import build_session
from tallyframe.sources.schemas import SCHEMAS
from tests.awkward import write_edge_case_tables
from tests.helpers import LARGE_DATA_SETTINGS, settings, write_table


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    return build_session(
        "tallyframe tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(input_dir, seed=2)
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(input_dir, table_name, [])
    return str(input_dir)


@pytest.fixture
def large_data_plans(spark):
    """Force large-data query plans on small tables: multiple partitions and shuffle joins."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
