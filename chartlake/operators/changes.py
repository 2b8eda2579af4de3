"""Upserts and change data capture between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from chartlake.operators.joins import lookup_join


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` rows into ``existing``. Keys must be unique on both sides.

    The ``change`` column marks each row as ``inserted``, ``updated`` or ``unchanged``.
    """
    change_sql = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL OR old <=> new THEN 'unchanged'
        ELSE 'updated'
    END"""
    return _compare_versions(existing, incoming, keys, change_sql)


def compute_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return changed rows, with ``change`` set to ``inserted``, ``updated`` or ``deleted``.

    Deleted rows have their old values and all others their new values. Key matching is null-safe.
    """
    change_sql = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'deleted'
        WHEN NOT old <=> new THEN 'updated'
    END"""
    return _compare_versions(old, new, keys, change_sql).filter("change IS NOT NULL")


def apply_changes(old: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the output of ``compute_changes`` to ``old`` and return the new table version."""
    unchanged = lookup_join(
        old, changes.select(*keys), keys, "left_anti", match_nulls=True
    )
    return unchanged.unionByName(changes.filter("change != 'deleted'").drop("change"))


def replace_by_key(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete all existing rows whose key appears in ``incoming``, then insert the incoming rows."""
    unchanged = lookup_join(existing, incoming.select(*keys), keys, "left_anti")
    return incoming.select(*existing.columns).unionByName(unchanged)


def date_partition_filter(incoming: DataFrame, column: str) -> Column:
    """Build a predicate that selects the date partitions present in ``incoming``.

    Dates are collected to the driver to enable partition pruning at planning time. This is safe
    because dates have low cardinality.
    """
    if not isinstance(incoming.schema[column].dataType, DateType):
        raise TypeError(f"{column} is not a date")
    date_literals = [
        f"DATE '{day}'" for day in incoming.agg(F.collect_set(column)).first()[0]
    ]
    return F.expr(
        f"{column} IN ({', '.join(date_literals)})" if date_literals else "false"
    )


def _compare_versions(
    old: DataFrame, new: DataFrame, keys: Sequence[str], change_sql: str
) -> DataFrame:
    """Return the latest row per key, labelled by ``change_sql`` over structs ``old`` and ``new``."""
    key_struct = F.struct(*keys).alias("key")
    row_struct = F.struct(*old.columns)
    return (
        old.select(key_struct, row_struct.alias("old"))
        .join(new.select(key_struct, row_struct.alias("new")), "key", "full")
        .selectExpr("coalesce(new, old) AS latest", f"{change_sql} AS change")
        .select("latest.*", "change")
    )
