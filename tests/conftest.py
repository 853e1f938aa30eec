import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from coverbook.operators import skew
from coverbook.session import build_session
from tests.odd_book import generate_edge_case_tables
from tests.support import write_book

# The tests only read stage completion events from the event log.
UNLOGGED_EVENTS = (
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "coverbook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
            # DST in this zone used to skip midnight, which exposes time zone dependencies.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def split_even_tiny_tables():
    """Lower the skew threshold so small test tables exercise the salting and slicing paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_ROWS_PER_SHARE", skew.SAMPLES_PER_SHARE)
        yield


@pytest.fixture
def configure(spark):
    """Override session configs for one test and restore them afterwards."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_book():
    """Return the path to a realistic book of about 5,000 customers."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds the sample book sf0.01."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_book(tmp_path_factory):
    return write_book(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory):
    return write_book(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_book", "odd_book"])
def any_book(request):
    return request.getfixturevalue(request.param)
