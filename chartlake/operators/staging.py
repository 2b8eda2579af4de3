"""Materialize intermediate results to avoid recomputing them on each use."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.session import run_concurrently
from chartlake.sources.storage import CreatedFolder, create_scratch_folder

# Scratch folders of the DataFrames this application has materialized and not yet deleted.
_MATERIALIZED_DIRS: dict[DataFrame, CreatedFolder] = {}


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to the cluster's shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so the result is broadcast in a join only if it is small enough.
    The files are deleted when the application exits, or earlier by ``delete_materialized``.
    """
    folder = create_scratch_folder(rows.sparkSession, "staged")
    folder.remove_on_exit()
    materialized = _write_and_reload(folder, rows)
    _MATERIALIZED_DIRS[materialized] = folder
    return materialized


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames. Call only after their last read."""
    for df in dfs:
        if folder := _MATERIALIZED_DIRS.pop(df, None):
            folder.remove()


def delete_all_materialized(spark: SparkSession) -> None:
    """Free a long-lived session's scratch space. Call only when no job's result is still needed."""
    delete_materialized(
        *(df for df in list(_MATERIALIZED_DIRS) if df.sparkSession is spark)
    )


def materialize_all(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    tasks = [partial(materialize, df) for df in dfs]
    return run_concurrently(dfs[0].sparkSession, tasks) if dfs else []


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on context exit. For long-running streams."""
    folder = create_scratch_folder(rows.sparkSession, "staged")
    try:
        yield _write_and_reload(folder, rows)
    finally:
        folder.remove()


def prevent_recomputation(expensive_expr: Column) -> Column:
    """Wrap an expression so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines projected expressions into filters, which would parse a document
    once per filtered field. The optimizer does not push these filters below a generator.
    """
    return F.explode(F.array(expensive_expr))


def _write_and_reload(folder: CreatedFolder, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)
