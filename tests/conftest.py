import os
import uuid

import pytest

from cellmeter.serving.jdbc import JdbcStore
from cellmeter.serving.parquet import ParquetStore
from cellmeter.session import build_session, new_temp_path
from cellmeter.workspace import Workspace
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "cellmeter-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


class DataDirs(dict):
    """Resolves the realistic and large datasets lazily, so other tests can run without them."""

    def __missing__(self, name):
        return os.path.join(
            os.environ["TEST_DATA_DIR"], {"realistic": "sf0.01", "large": "sf0.1"}[name]
        )


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Input directories for the realistic, large, edge-case and empty datasets."""
    return DataDirs(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def jdbc_store(spark):
    """A store backed by the embedded Derby database that ships with Spark. It runs in the test JVM and opens no port."""
    return JdbcStore(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        connections=3,
        text_length=32672,
    )


@pytest.fixture
def parquet_store(spark):
    return ParquetStore(spark, new_temp_path(spark), key_shards=4)


@pytest.fixture(params=["parquet_store", "jdbc_store"])
def store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def workspace(spark, parquet_store):
    return Workspace.at(spark, new_temp_path(spark), parquet_store)


@pytest.fixture
def lasting(spark, tmp_path):
    """A persistent workspace outside this run's temp directory, simulating one left by an earlier process."""
    return Workspace.at(spark, str(tmp_path / "lasting"))
