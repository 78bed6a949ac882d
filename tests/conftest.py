"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
import uuid
from pathlib import Path
from types import FunctionType

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from mirsad.session import local_session
from mirsad.sources import csv_pieces
from mirsad.sources.files import Location
from mirsad.sources.review_store import ReviewStore
from mirsad.sources.staging import StagingArea
from tests import odd_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a non-UTC time zone with daylight saving time, to catch time zone dependencies."""
    session = local_session(cores=4)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(autouse=True)
def tasks_need_no_installed_package(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail if library code is pickled by reference: local workers can import it, but cluster executors cannot."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def reduce_by_value_only(pickler: cloudpickle.Pickler, value: object) -> object:
        reduced = original_reducer(pickler, value)
        if reduced is NotImplemented and isinstance(value, (type, FunctionType)):
            assert not value.__module__.startswith(
                "mirsad"
            ), f"a task would have to import {value}"
        return reduced

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", reduce_by_value_only)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over three datasets: realistic, edge-case and empty."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def staging(folder: Location) -> StagingArea:
    return StagingArea(folder / "staging")


@pytest.fixture
def cutting_staging(
    staging: StagingArea, monkeypatch: pytest.MonkeyPatch
) -> StagingArea:
    """Return the same staging area, configured to split files over 200 bytes into chunks of a few lines."""
    monkeypatch.setattr(csv_pieces, "LINES_PER_PIECE", 3)
    return StagingArea(staging.root, whole_file_bytes=200)


@pytest.fixture
def store(folder: Location) -> ReviewStore:
    """Return a review store that has not been created yet."""
    return ReviewStore(folder / "store", f"test_{uuid.uuid4().hex}")
