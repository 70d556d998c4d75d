"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from searchlens.session import build_session

PROJECT_TABLES = ("markets", "countries", "tracked_terms", "trend_regions",
                  "related_queries", "related_topics", "fetch_runs")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("searchlens-tests", master="local[8]",
                            extra={"spark.sql.shuffle.partitions": "8",
                                   "spark.ui.showConsoleProgress": "false",
                                   # Few cores: list partition folders with few tasks.
                                   "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck_for(folder: str, files: str = "") -> duckdb.DuckDBPyConnection:
    """Views over a folder of tables; ``files`` is the pattern of files in tables that are folders."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet", files).rstrip("/")
        if not glob.glob(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)
