"""Shared test fixtures, including a small local Spark session."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from cropledger.session import build_session
from cropledger.sources.catalogues import Catalogues
from cropledger.sources.folder import TableFolder
from cropledger.sources.store import Store
from tests.builders import CATALOGUE_ROWS, write_tables
from tests.odd_tables import generate_edge_case_tables

# Tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        action="append",
        default=[],
        help="also compare every query with its SQL on this data set, such as sf0.01",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.log.level": "OFF",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def catalogue_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("catalogues"), CATALOGUE_ROWS)


@pytest.fixture(scope="session")
def catalogues(spark, catalogue_folder) -> Catalogues:
    return Catalogues(TableFolder(spark, catalogue_folder))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def write_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each Parquet write during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL configs for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
