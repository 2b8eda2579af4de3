"""Unique key and foreign key validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join, anti_join_aggregated
from chartlake.operators.staging import materialize

KEY_SEPARATOR = "|"


class DuplicateKeyError(ValueError):
    """Raised when multiple rows share a key that must be unique."""


def format_key(key_cols: Sequence[str]) -> Column:
    """Format a single-column or composite key as a readable string."""
    return F.concat_ws(
        KEY_SEPARATOR, *(F.col(column).cast("string") for column in key_cols)
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each duplicate ``key_value`` with its ``row_count`` and ``distinct_rows``.

    ``distinct_rows`` is 1 for exact duplicates. Rows with a null in any key column are excluded.

    Keys are counted first, so full rows are shuffled only for duplicate keys.
    """
    keyed = df.dropna(subset=list(key_cols)).withColumn(
        "key_value", format_key(key_cols)
    )
    duplicates = materialize(keyed.groupBy("key_value").count().filter("count > 1"))
    versions = (
        lookup_join(keyed, duplicates, "key_value", "left_semi")
        .groupBy(*keyed.columns)
        .count()
    )
    return versions.groupBy("key_value").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )


def require_unique(df: DataFrame, key_cols: Sequence[str], table_name: str) -> None:
    """Raise ``DuplicateKeyError`` with an example if ``df`` is not unique on ``key_cols``."""
    example = df.groupBy(*key_cols).count().filter("count > 1").first()
    if example is not None:
        raise DuplicateKeyError(f"{table_name} repeats its key: {example.asDict()}")


def find_orphan_keys(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return non-null foreign keys absent from ``parent``, as ``missing_value`` and ``row_count``.

    Rows are aggregated before the join, so each value contributes one row regardless of frequency.
    """
    counts = df.dropna(subset=[column]).groupBy(column).count()
    return anti_join_aggregated(counts, parent, [column]).toDF(
        "missing_value", "row_count"
    )
