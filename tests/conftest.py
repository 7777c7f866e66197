import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hextrail.broadcasts import BROADCAST_BYTES_SETTING
from hextrail.session import build_session, temporary_settings
from hextrail.sources.tables import SCHEMAS
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone far from UTC to verify that wall-clock times do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def city_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Create a dataset in which every table is empty except the vocabulary and encoder tables."""
    tables_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(tables_dir)
    for name in SCHEMAS.keys() - {"saved_vocab", "encoder_tokens", "encoder_matrices"}:
        write_table(tables_dir, name, [])
    return str(tables_dir)


@pytest.fixture(params=["awkward_tables", "city_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_broadcasts(spark) -> Iterator[None]:
    """Set the broadcast threshold to zero so that every lookup table is too large to broadcast."""
    with temporary_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        yield
