"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from countersign.session import build_session
from countersign.sources.stored import StoredTable
from tests.awkward import generate_edge_case_tables
from tests.support import rows_of, write_inputs

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "2g",
    # Use a time zone with daylight saving to expose unintended time zone conversions.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample tables.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def deliver(tmp_path):
    """Return a function that appends rows to the test's input tables and returns their directory."""
    return lambda **tables: write_inputs(tmp_path / "in", **tables)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def stored(spark, output_dir):
    """Return a function that reads some or all columns of one of the test's output tables."""
    return lambda name, *columns: rows_of(
        StoredTable(spark, output_dir, name).read(), *columns
    )


@pytest.fixture
def configure(spark) -> Iterator:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE coalescing so small inputs span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def stopping_at(monkeypatch):
    """Simulate a crash while writing the named table, leaving a directory without ``_SUCCESS``."""
    original_write = StoredTable._write

    @contextmanager
    def inject_failure(table_name: str) -> Iterator[None]:
        def failing_write(table: StoredTable, *args, **kwargs) -> bool:
            was_written = original_write(table, *args, **kwargs)
            if was_written and table.name == table_name:
                max(Path(table.path).glob("*/_SUCCESS")).unlink()
                raise InterruptedError("stopped by the test")
            return was_written

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(StoredTable, "_write", failing_write)
            yield

    return inject_failure
