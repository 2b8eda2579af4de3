"""Deterministic Hypothesis settings and a fixture for writing per-test corpus tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from pyspark.sql import DataFrame

settings.register_profile("repeatable", deadline=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture
def corpus(tmp_path):
    """Return a helper that writes each DataFrame to Parquet and returns the corpus directory."""

    def write_tables(**tables: DataFrame) -> str:
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables
