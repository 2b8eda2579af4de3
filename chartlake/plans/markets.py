"""Helpers for filtering by market (a covered region) and building market pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartlake.operators.joins import lookup_join
from chartlake.operators.ranking import with_global_row_number


def filter_to_markets(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Keep rows whose ``region`` exactly matches a region in ``markets``."""
    return lookup_join(df, markets.select("region"), "region", "left_semi")


def filter_to_regions(df: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Keep rows in the given regions, or all rows if ``regions`` is empty."""
    return df.filter(df["region"].isin(*regions)) if regions else df


def build_market_pairs(markets: DataFrame) -> DataFrame:
    """Return all pairs of distinct markets, with ``region_a < region_b`` in code point order."""
    indexed_markets = with_global_row_number(markets.select("region"), ["region"])
    preceding_positions = indexed_markets.filter("position > 1").selectExpr(
        "region AS region_b", "explode(sequence(1, position - 1)) AS position"
    )
    return lookup_join(preceding_positions, indexed_markets, "position").selectExpr(
        "region AS region_a", "region_b"
    )
