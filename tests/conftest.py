import os
from pathlib import Path

import pytest

from runlens.operators import ordering
from runlens.session import build_session
from tests import odd_tables
from tests.builders import write_tables

LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with daylight saving time, to expose any time zone dependence."""
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("runlens-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf, monkeypatch):
    """Force large-data code paths on small tables: multiple tasks, hot-key splitting and no automatic broadcast joins."""
    for key, value in LARGE_DATA_SETTINGS.items():
        set_conf(key, value)
    monkeypatch.setattr(ordering, "MIN_HOT_ROWS", 0)


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
