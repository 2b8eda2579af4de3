"""Recurring business reports based on the rules in ``functions.rules``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions import rules
from chartlake.plans import business, listening, silver
from chartlake.plans.layers import Layers, Options
from chartlake.plans.markets import filter_to_regions
from chartlake.sources.lakehouse import Location


def trending_chart_entries(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """List the current chart entries that are rising or whose artist has strong momentum."""
    layers = Layers(spark, source, **options)
    return business.trending_entries(
        layers["gold_weekly_rankings"], layers["gold_artist_performance"]
    )


def inactive_artists_activity(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """List charting artists with no release in the last year, with their past-week streams."""
    layers = Layers(spark, source, **options)
    return business.inactive_artists(
        layers["silver_chart_history"],
        listening.get_past_week_streams(layers["live_snapshot"], layers.run_date),
        layers["silver_tracks"],
        layers["silver_artists"],
    )


def danceable_share_by_region_week(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Compute the danceable share of each regional weekly chart."""
    layers = Layers(spark, source, **options)
    return business.danceable_share(
        layers["silver_chart_history"], layers["silver_tracks"]
    )


def popular_artists(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """List the artists in the top quartile by chart streams, with the exact threshold."""
    return business.popular_artists(
        Layers(spark, source, **options)["gold_artist_performance"]
    )


def dominant_genre_by_region(
    spark: SparkSession,
    source: str,
    *,
    weeks: int = rules.TREND_WEEKS,
    **options: Unpack[Options],
) -> DataFrame:
    """Find each region's top genre over the latest chart weeks, by streams and by mean rank."""
    layers = Layers(spark, source, **options)
    return business.dominant_genres(layers.recent_chart(weeks), layers["silver_tracks"])


def rising_tracks_distinct_regions(
    spark: SparkSession,
    source: str,
    *,
    weeks: int = rules.TREND_WEEKS,
    **options: Unpack[Options],
) -> DataFrame:
    """Find inactive artists' danceable tracks that are rising now in three or more markets."""
    layers = Layers(spark, source, **options)
    return business.find_multi_region_rising_tracks(
        layers.recent_chart(weeks),
        layers["silver_tracks"],
        layers["silver_artists"],
        layers["markets"],
    )


def region_briefing(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Summarize charts and live listening in one row per market, with the reporting periods."""
    layers = Layers(spark, source, **options)
    rankings = layers["gold_weekly_rankings"]
    performance = layers["gold_artist_performance"]
    return business.build_region_briefings(
        layers["markets"],
        business.dominant_genres(
            layers.recent_chart(rules.TREND_WEEKS), layers["silver_tracks"]
        ),
        business.trending_entries(rankings, performance),
        listening.get_past_week_streams(layers["live_snapshot"], layers.run_date),
        layers.run_date,
    )


def artist_scorecard(
    spark: SparkSession,
    source: str,
    *,
    regions: Sequence[str] = ("Germany", "France", "Sweden"),
    period_start: date = date(2025, 4, 1),
    period_end: date = date(2025, 6, 30),
    lakehouse: Location = None,
) -> DataFrame:
    """Flag popular, trending and inactive artists by region for a period, with supporting metrics.

    An empty ``regions`` includes all regions. Release age is calculated as of ``period_end``.
    """
    layers = Layers(spark, source, lakehouse=lakehouse)
    layers.narrow_events(regions, period_start, period_end)
    in_period = F.col("week_date").between(period_start, period_end)
    entries = filter_to_regions(layers["silver_chart_history"], regions).filter(
        in_period
    )
    release_age = silver.release_age(F.lit(period_end))
    artists = layers["silver_artists"].withColumn("months_since_release", release_age)
    scorecards = business.build_scorecards(
        entries, layers["live_snapshot"], layers["silver_tracks"], artists
    )
    period_cols = F.lit(period_start).alias("period_start"), F.lit(period_end).alias(
        "period_end"
    )
    id_cols = ["region", "artist_id", "artist_name"]
    return scorecards.select(*id_cols, *period_cols, *scorecards.drop(*id_cols).columns)
