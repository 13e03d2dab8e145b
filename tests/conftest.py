import os
import sys
import time
import uuid
from subprocess import Popen

import pyarrow.parquet as pq
import pytest

from cardsieve.sources.tables import SCHEMAS
from cardsieve.workspace import Workspace
from tests.awkward_tables import write_edge_case_tables
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Spark converts collected timestamps to the Python process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    return create_local_session(tmp_path_factory.mktemp("spark"))


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: item.get_closest_marker("full_size") is not None)


@pytest.fixture(scope="session", autouse=True)
def full_size_result(request, tmp_path_factory):
    """Start the queries that the selected ``full_size`` tests are named after and yield a result path getter."""
    names = [
        item.name.removeprefix("test_")
        for item in request.session.items
        if item.get_closest_marker("full_size")
    ]
    if not names:
        yield None
        return
    output_dir = tmp_path_factory.mktemp("full_size")

    def get_result_path(name):
        process.wait()
        assert (output_dir / name / "_SUCCESS").exists(), (
            output_dir / "log"
        ).read_text()[-20_000:]
        return str(output_dir / name)

    command = [sys.executable, "-m", "tests.full_size", str(output_dir), *names]
    with open(output_dir / "log", "w") as log, Popen(
        command, cwd=request.config.rootpath, stderr=log
    ) as process:
        yield get_result_path
        process.terminate()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a non-UTC session with automatic broadcast joins disabled to exercise large-table query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), output_dir
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"), f"test_{uuid.uuid4().hex}")
