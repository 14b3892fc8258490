"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing the sample datasets."""

import os
from pathlib import Path

import pytest

from ripplewatch.models.bundle import ModelBundle
from ripplewatch.operators.cuts import MIN_BLOCK_ROWS_SETTING
from ripplewatch.operators.joins import BROADCAST_BYTES_SETTING
from ripplewatch.session import session_builder
from ripplewatch.sources.storage import Folder
from tests.rough_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A non-UTC zone with a DST change within the two weeks of data. No result may depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = (
        session_builder("tests").master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """A Spark session that forces small inputs through the code paths for large, skewed data."""
    session = spark.newSession()
    session.conf.set(MIN_BLOCK_ROWS_SETTING, "3")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
    return session


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            f"set TEST_DATA_DIR to the folder that holds the data set {name}",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory, small_dir) -> str:
    data_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(data_dir, models_from=Path(small_dir))
    return str(data_dir)


@pytest.fixture(scope="session")
def models(spark, small_dir) -> ModelBundle:
    return ModelBundle.load(Folder(spark, small_dir))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path)
