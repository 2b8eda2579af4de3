"""Joins for tables with heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_PER_SLICE = 64


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup``. Columns from ``df`` come first.

    Spark broadcasts a side if it is small enough, and otherwise splits a hot key across tasks.
    It skips this skew join optimization if the join shares its partitioning with an upstream or
    downstream operator, such as an aggregation on the same key. Null-safe equality partitions by
    expressions that no aggregation, window or regular join uses, so the optimization still applies.
    """
    keys = [on] if isinstance(on, str) else on
    if not match_nulls:
        lookup = lookup.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def fan_out_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Run a salted inner join that balances output far larger than its inputs across tasks.

    Spark sizes tasks by their input, so a single task would otherwise produce every pair for a hot
    key. Each key's ``left`` rows are salted, and its ``right`` rows are replicated for every salt.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = left.groupBy(on).agg(
        F.expr(
            f"least(ceil(count(*) / {_ROWS_PER_SLICE}), {4 * num_partitions}) AS _slices"
        )
    )
    row_salt = F.pmod(F.xxhash64(*left.columns), "_slices")
    all_salts = F.expr("explode(sequence(0, _slices - 1))")
    salted, replicated = (
        lookup_join(df, salt_counts, on)
        .withColumn("_slice", salt)
        .repartition(num_partitions, on, "_slice")
        for df, salt in [(left, row_salt), (right, all_salts)]
    )
    return salted.join(replicated.drop("_slices"), [on, "_slice"]).drop(
        "_slice", "_slices"
    )


def anti_join_aggregated(
    aggregated: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return rows of an aggregated or deduplicated table that have no matching key in ``right``.

    The optimizer would push a regular anti join below the aggregation, where keys are still
    skewed. An outer join is not pushed down and reuses the aggregation's partitioning.
    """
    right_keys = right.select(*on).distinct().withColumn("_found", F.lit(True))
    return (
        aggregated.join(right_keys, list(on), "left")
        .filter("_found IS NULL")
        .select(*aggregated.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
