"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR must name the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

INPUT_TABLES = ("taxi_trips", "vendor_lookup", "payment_lookup_lines", "topic_records")


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    assert os.path.isdir(root), f"TEST_DATA_DIR is not a folder: {root}"
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="taxilens-test-")
    session = (SparkSession.builder.master("local[4]").appName("taxilens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", scratch)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of a folder as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(rows, places: int = 6):
    """Rows as sortable tuples with floats rounded, for order-free comparison."""
    import math
    out = []
    for r in rows:
        vals = []
        for x in r:
            if isinstance(x, float):
                vals.append("nan" if math.isnan(x) else round(x, places))
            elif hasattr(x, "tzinfo") and getattr(x, "tzinfo", None) is not None:
                vals.append(x.replace(tzinfo=None))
            elif isinstance(x, (bytes, bytearray)):
                vals.append(bytes(x))
            else:
                vals.append(x)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))
