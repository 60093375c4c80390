import os

import pytest

from firmrisk.session import BROADCAST_BYTES, TASK_ROWS, create_session
from firmrisk.sources.store import Store
from tests.awkward_tables import write_edge_case_tables
from tests.support import session_conf


def sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture
def many_pieces(spark):
    """Force large-table code paths on small inputs by using many ranges and partitions and disabling broadcasts."""
    settings = {
        TASK_ROWS: "64",
        BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
        "spark.sql.session.timeZone": "America/Asuncion",
    }
    with session_conf(spark, settings):
        yield


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    """Return the sample data directory, or the edge-case directory with large-table code paths forced."""
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("many_pieces")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))
