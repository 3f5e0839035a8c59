import os
import uuid

import pytest

from cellmeter.session import build_session
from cellmeter.sinks.tables import StreamTarget
from cellmeter.store import JdbcStore, ParquetStore
from tests import awkward_data
from tests.support import FileTopic


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "cellmeter-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.maxMetadataStringLength": "400",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a Spark config setter and restore the original values after the test."""
    original_conf = {}

    def set_option(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcasting so joins are planned as if both sides were large."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_data():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR names no sample data"
    )


@pytest.fixture(scope="session")
def tiny_dir(sample_data):
    return f"{sample_data}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(sample_data):
    return f"{sample_data}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(sample_data):
    return f"{sample_data}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def jdbc_url():
    """Return the URL of a new in-memory Derby database in the driver JVM (no server or port)."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["parquet", "jdbc"])
def any_store(request, spark, store, jdbc_url):
    return store if request.param == "parquet" else JdbcStore(spark, jdbc_url)


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, tmp_path / "topic")


@pytest.fixture
def target(store, tmp_path):
    return StreamTarget(str(tmp_path / "live"), store)
