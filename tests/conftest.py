import os

import pytest

from strikewise.runtime import BROADCAST_BYTES, session_builder
from tests import markets
from tests.support import session_settings, write_tables

# The test tables are so small that the JVM's optimizing compiler costs more than it saves.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("strikewise tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that every lookup uses its large-table fallback."""
    thresholds = {BROADCAST_BYTES: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, thresholds):
        yield


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def worked_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"), **markets.build_worked_example()
    )


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **markets.generate_dirty_market()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
