"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from batchlens.session import build_session
from batchlens.sources.scratch import CHECKPOINT_SETTING
from tests.helpers import shrink_size_limits
from tests.odd_tables import EDGE_CASE_ROWS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session in a time zone with DST and a half-hour offset, which must not affect results."""
    session = build_session(
        "batchlens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.default.parallelism": "4",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory with a few rows covering the edge cases of every rule."""
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def everything_is_large(monkeypatch: pytest.MonkeyPatch) -> None:
    shrink_size_limits(monkeypatch)
