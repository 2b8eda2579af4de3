"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake.session import build_session
from chartlake.sources.lakehouse import Lakehouse
from tests.awkward import generate_edge_case_data
from tests.support import (
    MANY_TASKS_CONF,
    SMALL_SESSION_CONF,
    settings,
    write_landing_data,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "chartlake-tests",
        {
            **SMALL_SESSION_CONF,
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Use a large, fractional-hour UTC offset to catch time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "shared"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_delivery() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_landing_data(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_data(seed=1)
    )


@pytest.fixture(scope="session")
def empty_delivery(tmp_path_factory) -> str:
    return write_landing_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_delivery", "awkward", "empty_delivery"])
def delivery(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_tasks(spark):
    with settings(spark, MANY_TASKS_CONF):
        yield


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema string and row tuples."""

    def create_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))

    return create_df


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that adds one file per table to the landing zone and returns its path."""
    return lambda **tables: write_landing_data(tmp_path / "landing", **tables)
