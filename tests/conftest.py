import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfgap.operators.skew import BROADCAST_BYTES_SETTING, SLICE_ROWS_SETTING
from shelfgap.session import create_local_session
from shelfgap.sources.tables import SCHEMAS
from tests.support.awkward import edge_case_tables
from tests.support.tables import save_table, settings

# These settings make a few dozen rows exercise the same code paths as a large, skewed table.
LARGE_DATA_SETTINGS = {
    SLICE_ROWS_SETTING: "4",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # This time zone has a DST transition within the test data's dates, which must not affect results.
    timezone_conf = {"spark.sql.session.timeZone": "America/New_York"}
    session = create_local_session(memory="4g", settings=timezone_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in edge_case_tables(seed=7).items():
        save_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        save_table(folder / f"{name}.parquet", name, [])
    return str(folder)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Return each dataset directory in turn; the edge-case dataset uses ``LARGE_DATA_SETTINGS``."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
