"""Deterministic weighted sampling, independent of input order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chartlake.functions.numbers import hashed_uniform
from chartlake.operators.ranking import top_n_per_group, with_running_total

# Fractional weights are scaled to integers, with the largest weight mapped to this value.
_MAX_SCALED_WEIGHT = 2**32


def sample_without_replacement(
    df: DataFrame,
    key: str,
    weight: str,
    groups: Sequence[str],
    size: int,
    seed: int | str,
) -> DataFrame:
    """Sample up to ``size`` distinct rows per group, numbered in column ``draw_no``.

    Each draw selects from the remaining rows in proportion to their positive ``weight``. Giving
    every row an exponential sort key with its weight as the rate and taking the smallest yields
    exactly that distribution in a single pass (Efraimidis and Spirakis, 2006).
    """
    sort_key = -F.log(hashed_uniform(seed, key)) / F.col(weight)
    eligible = df.filter(F.col(weight) > 0)
    return top_n_per_group(eligible, groups, [sort_key, key], size, "draw_no")


def sample_with_replacement(
    df: DataFrame, key: str, weight: str, num_draws: int, seed: int | str
) -> DataFrame:
    """Draw independent samples of ``key`` in proportion to its positive ``weight``.

    Returns ``draw_no``, the key and its ``probability``. Each row covers an interval of the
    cumulative weight and each draw selects a point in the total range. The range is split into as
    many buckets as there are draws, so draws are matched to rows by an equi-join without skew.
    """
    eligible = df.filter(F.col(weight) > 0)
    int_weight = F.col(weight)
    if not isinstance(df.schema[weight].dataType, IntegralType):
        int_weight = F.ceil(
            int_weight / eligible.agg(F.max(weight)).scalar() * _MAX_SCALED_WEIGHT
        )
    weighted_keys = eligible.select(key, int_weight.cast("bigint").alias("tickets"))
    total_weight = weighted_keys.agg(F.sum("tickets")).first()[0] or 1
    bucket_size = -(-total_weight // max(num_draws, 1))

    intervals = with_running_total(weighted_keys, [key], "tickets", "stop").selectExpr(
        "*",
        f"explode(sequence((stop - tickets) DIV {bucket_size}, (stop - 1) DIV {bucket_size})) block",
    )
    draws = (
        df.sparkSession.range(1, num_draws + 1)
        .toDF("draw_no")
        .withColumn(
            "ticket", F.pmod(F.xxhash64(F.lit(str(seed)), "draw_no"), total_weight)
        )
        .selectExpr("*", f"ticket DIV {bucket_size} AS block")
    )
    return (
        intervals.join(draws, "block")
        .filter("ticket >= stop - tickets AND ticket < stop")
        .select("draw_no", key, (F.col("tickets") / total_weight).alias("probability"))
    )
