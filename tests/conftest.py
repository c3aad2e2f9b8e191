"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid

import pytest
from pyspark.sql import SparkSession

from bankmart.session import session_settings
from bankmart.sources.versioned import VersionedTables
from tests.odd_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight-saving time zone to expose time-zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    # The tests run thousands of tiny jobs, so favour fast compilation and reuse generated code.
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    java_options = f"{jit_options} -Dderby.system.home={temp_dir}"
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", java_options)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable auto-broadcast and partition coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def rows_read_by(spark):
    """Return a function that runs an action and counts the rows its tasks read from files."""
    sc = spark.sparkContext
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()

    def count_input_records(action):
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        return sum(
            status_store.lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    return count_input_records


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path):
    return VersionedTables(spark, str(tmp_path / "store"))
