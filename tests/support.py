"""Test helpers for writing small landing datasets and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from inspect import signature
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from chartlake import schemas
from chartlake.jobs.registry import get_reference_sql

# Spark config for a quiet local session that runs many tiny tasks.
SMALL_SESSION_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Spark config that spreads small inputs across multiple tasks to mimic large inputs.
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def write_landing_data(landing_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Append a Parquet file with the given rows to each named table. Missing columns are null."""
    for name in schemas.LANDING_TABLES:
        (landing_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(schemas.to_struct_type(schemas.LANDING_TABLES[name]))
        table_dir = landing_dir / f"{name}.parquet"
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), part_file)
    return str(landing_dir)


def query(source: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a landing directory."""
    with duckdb.connect() as connection:
        for name, columns in schemas.LANDING_TABLES.items():
            schema = to_arrow_schema(schemas.to_struct_type(columns))
            connection.register(
                name, pq.read_table(f"{source}/{name}.parquet", schema=schema)
            )
        return connection.sql(sql).to_arrow_table()


def query_records(source: str, sql: str) -> list[dict]:
    """Return the result of ``query`` as one dictionary per row."""
    return query(source, sql).to_pylist()


def run_reference_sql(source: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL to get its expected output."""
    return query(source, get_reference_sql(job_name))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first. Timestamps are returned as naive UTC."""
    table = _to_normalized_arrow(result)
    table = table.select(columns) if columns else table
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt to simulate executor loss."""

    def pass_on_retry(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(pass_on_retry, df.schema)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopped_at(
    owner: type, method: str, when: Callable[..., bool], *, after: bool
) -> Iterator:
    """Inject and expect a crash just before or ``after`` a call whose arguments satisfy ``when``."""
    original = getattr(owner, method)

    def crash_on_match(self, *args):
        should_crash = when(self, *args)
        result = original(self, *args) if after or not should_crash else None
        if should_crash:
            raise SimulatedCrash("stopped on purpose")
        return result

    # Match on the message because streaming queries wrap the error in their own exception type.
    with patch.object(owner, method, crash_on_match), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def list_data_files(directory: object) -> set[str]:
    """Return the relative paths of all Parquet files under a directory."""
    root = Path(str(directory))
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run_case`` for each selected test case that uses the calling fixture.

    A small job leaves most cores idle, so several run concurrently. The futures are keyed by
    each case's arguments, in the parameter order of ``run_case``.
    """
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (
        item.callspec.params
        for item in module_items
        if request.fixturename in item.fixturenames
    )
    case_args = [
        tuple(case[name] for name in signature(run_case).parameters) for case in cases
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        values: pool.submit(run_case, *values) for values in dict.fromkeys(case_args)
    }
    pool.shutdown(cancel_futures=True)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final_lines, skipped_depth = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if skipped_depth is None or depth <= skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else None
            final_lines.append(line)
    return "\n".join(final_lines)


@contextmanager
def queries_run() -> Iterator[list[DataFrame]]:
    """Capture DataFrames written or collected in the block. The list is populated on exit."""
    captured_dfs = []
    with _spy(DataFrameWriter, "__init__") as write_spy, _spy(
        ClassicDataFrame, "collect"
    ) as collect_spy:
        yield captured_dfs
    captured_dfs += [call.args[1] for call in write_spy.call_args_list]
    captured_dfs += [call.args[0] for call in collect_spy.call_args_list]


def count_scanned_rows(dfs: Sequence[DataFrame], table: str) -> int:
    """Rerun the queries and count the rows they scan from the directory named ``table``."""

    def has_table_files(files: Sequence[str]) -> bool:
        return any(f"/{table}/" in file for file in files)

    def sum_scan_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet") and has_table_files(
            node.relation().inputFiles()
        ):
            return node.metrics().apply("numOutputRows").value()
        children = node.children().concat(node.subqueries())
        return sum(
            sum_scan_rows(children.apply(index)) for index in range(children.size())
        )

    matching_dfs = [df.select("*") for df in dfs if has_table_files(df.inputFiles())]
    for df in matching_dfs:
        df.collect()
    return sum(
        sum_scan_rows(df._jdf.queryExecution().executedPlan()) for df in matching_dfs
    )


def _spy(owner: type, method: str):
    return patch.object(
        owner, method, autospec=True, side_effect=getattr(owner, method)
    )


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    normalized_fields = (
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    return table.cast(pa.schema(normalized_fields))


def _sort_key(value: object) -> tuple:
    return (value is not None, round(value, 6) if isinstance(value, float) else value)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
