"""Jobs that analyze chart trends over time and across regions."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from chartlake.functions import rules
from chartlake.plans import charts, exits
from chartlake.plans.layers import Layers, Options


def chart_week_over_week(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Compute the week-over-week change in rank and streams for each chart entry."""
    return charts.compare_week_over_week(
        Layers(spark, source, **options)["silver_chart_history"]
    )


def chart_runs(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """List each track's runs of consecutive chart weeks per region, with length and peak rank."""
    return charts.runs(Layers(spark, source, **options)["silver_chart_history"])


def genre_share_shift(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Compare each genre's share of regional chart streams week over week."""
    layers = Layers(spark, source, **options)
    return charts.compute_genre_shares(
        layers["silver_chart_history"], layers["silver_tracks"]
    )


def artist_rolling_momentum(
    spark: SparkSession,
    source: str,
    *,
    weeks: int = rules.TREND_WEEKS,
    **options: Unpack[Options],
) -> DataFrame:
    """Compute each artist's momentum and streams over a rolling window of calendar weeks."""
    layers = Layers(spark, source, **options)
    return charts.compute_rolling_momentum(
        layers["silver_chart_history"],
        layers["silver_tracks"],
        layers["silver_artists"],
        weeks,
    )


def artist_distinct_weeks(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Count distinct chart weeks per artist; the gold aggregates count chart rows instead."""
    layers = Layers(spark, source, **options)
    return charts.count_distinct_weeks(
        layers["silver_chart_history"],
        layers["silver_tracks"],
        layers["silver_artists"],
    )


def region_chart_overlap(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Compute the track overlap between pairs of markets and which market charted them first."""
    layers = Layers(spark, source, **options)
    return charts.compute_region_overlap(
        layers["silver_chart_history"], layers["markets"]
    )


def chart_from_batch_events(
    spark: SparkSession, source: str, *, depth: int = 50, **options: Unpack[Options]
) -> DataFrame:
    """Build each market's weekly chart from batch play counts."""
    layers = Layers(spark, source, **options)
    return charts.compile_charts(
        layers["silver_streaming_events"], layers["markets"], depth
    )


def chart_from_live_events(
    spark: SparkSession, source: str, *, depth: int = 50, **options: Unpack[Options]
) -> DataFrame:
    """Build weekly charts with trend labels from live streams, using the chart history schema."""
    layers = Layers(spark, source, **options)
    return charts.build_charts_from_streams(
        layers["live_snapshot"], layers["markets"], depth
    )


def chart_exit_prediction(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Predict which of the previous week's entries exit the chart, holding out the latest week."""
    layers = Layers(spark, source, **options)
    return exits.predict_exit_probabilities(
        layers["silver_chart_history"], layers["markets"]
    )
