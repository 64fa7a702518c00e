"""Shared fixtures: one local Spark session and DuckDB views over the sf0.01 tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from comparisons import data_dir
from pyspark.sql import SparkSession

TABLES = ["customer_feed", "customer_history", "contract_feed", "landing_files", "load_config", "load_runs",
          "customer", "orders", "lineitem", "events"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.python.sql.dataFrameDebugging.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()
