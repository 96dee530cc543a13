"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

from wattline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    # A session without a shared checkpoint folder gets a private one, as tests do.
    if not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="wattline-test-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="wattline-case-")


GEN_COLS = ["period", "location", "state_description", "sectorid", "sector_description", "fueltypeid",
            "fuel_type_description", "generation", "generation_units"]
PRICE_COLS = ["period", "stateid", "state_description", "sectorid", "sector_name", "price", "price_units"]
GAS_COLS = ["period", "duoarea", "area_name", "product", "product_name", "process", "process_name", "series",
            "value", "units"]


def text_frame(spark, columns, rows):
    """A DataFrame of text columns from CSV-like lines; an empty field is NULL."""
    from pyspark.sql import types as T
    parsed = []
    for line in rows:
        cells = line.split(",") if isinstance(line, str) else list(line)
        cells = [None if c == "" else c for c in cells]
        cells += [None] * (len(columns) - len(cells))
        parsed.append(tuple(cells))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.createDataFrame(parsed, schema)


def gas_rows(lines):
    """period,duoarea,product_name,process,value lines as full gas feed rows."""
    out = []
    for line in lines:
        period, duoarea, product_name, process, value = line.split(",")
        out.append((period, duoarea, None, None, product_name, process, None, None, value or None, None))
    return out
