"""Shared fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airloom.operators.skew import MIN_BLOCK_ROWS_SETTING
from airloom.plans.lake import Lake
from airloom.session import CHECKPOINT_SETTING, build_session
from tests.awkward import generate_edge_case_tables
from tests.by_hand import QueryRunner
from tests.samples import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in UTC+05:45 to catch results that depend on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        CHECKPOINT_SETTING: str(temp_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the path to sample tables large enough for model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with edge cases, corrupt records and hot keys, and return their path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def small_blocks(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum block size so that a few dozen rows per key trigger skew handling."""
    spark.conf.set(MIN_BLOCK_ROWS_SETTING, "1")
    yield
    spark.conf.unset(MIN_BLOCK_ROWS_SETTING)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Return an empty data lake in a temporary directory."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> QueryRunner:
    """Return a query runner that accepts input tables as lists of records."""
    return QueryRunner(spark, tmp_path)
