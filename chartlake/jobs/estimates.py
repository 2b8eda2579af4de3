"""Approximations with known error bounds for metrics that are expensive to compute exactly."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from chartlake.plans import estimates
from chartlake.plans.layers import Layers, Options


def popular_artists_approx(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Estimate the top-quartile threshold for artist streams in each region."""
    layers = Layers(spark, source, **options)
    return estimates.estimate_popularity_thresholds(
        layers["silver_chart_history"],
        layers["silver_tracks"],
        layers["silver_artists"],
    )


def distinct_tracks_approx(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Estimate how many different tracks each region plays per day, month, quarter and year."""
    return estimates.distinct_tracks(Layers(spark, source, **options)["live_snapshot"])


def listen_duration_quantiles_approx(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Estimate listening duration quartiles, which are more robust to outliers than the mean."""
    return estimates.estimate_duration_quartiles(
        Layers(spark, source, **options)["live_snapshot"]
    )


def heavy_tracks_approx(
    spark: SparkSession,
    source: str,
    *,
    min_share: float = 0.005,
    **options: Unpack[Options],
) -> DataFrame:
    """Find heavy-hitter tracks by their share of each market's live streams."""
    layers = Layers(spark, source, **options)
    return estimates.find_heavy_hitter_tracks(
        layers["live_snapshot"], layers["markets"], min_share
    )
