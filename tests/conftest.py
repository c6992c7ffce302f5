"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_tables
from tests.builders import write_tables
from tillhouse.session import build_session

pytest.register_assert_rewrite("tests.comparison")

_DATABASE_SETTINGS = ("TILLHOUSE_JDBC_URL", "PGDATABASE")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_log_path = tmp_path_factory.mktemp("logs") / "derby.log"
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={derby_log_path}",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        # Tests must never connect to a database configured in the developer's environment.
        for name in _DATABASE_SETTINGS:
            monkeypatch.delenv(name, raising=False)
        session = build_session("local[*]", spark_conf)
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def configure(spark):
    """Override the Spark configuration for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and auto-broadcast so small tables behave like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
