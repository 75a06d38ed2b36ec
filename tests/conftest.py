from __future__ import annotations

import logging
import uuid

import pytest

from skytally.session import build_session
from skytally.sources.database import DatabaseSettings
from skytally.sources.store import DatabaseStore, FolderStore
from skytally.streaming.runner import StreamSettings
from tests import odd_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session config values for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "store"))


@pytest.fixture
def database(spark):
    """Return a store backed by an in-memory Derby database embedded in the driver JVM."""
    return DatabaseStore(
        spark, DatabaseSettings(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    )


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "checkpoint"), until_caught_up=True)


@pytest.fixture
def reports(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, "skytally")
    return caplog
