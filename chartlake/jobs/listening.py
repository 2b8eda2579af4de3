"""Batch jobs that analyze stored player events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from chartlake.plans import listening
from chartlake.plans.layers import Layers, Options
from chartlake.plans.markets import filter_to_regions
from chartlake.sources.messages import to_messages


def live_vs_chart(
    spark: SparkSession,
    source: str,
    *,
    regions: Sequence[str] = (),
    period_start: date | None = None,
    period_end: date | None = None,
    **options: Unpack[Options],
) -> DataFrame:
    """Join current chart entries to live listening metrics on track and region."""
    layers = Layers(spark, source, **options)
    layers.narrow_events(regions, period_start, period_end)
    rankings = filter_to_regions(layers["gold_weekly_rankings"], regions)
    return listening.join_live_metrics(rankings, layers["live_snapshot"])


def live_hits_off_chart(
    spark: SparkSession, source: str, *, count: int = 10, **options: Unpack[Options]
) -> DataFrame:
    """Find each market's most streamed tracks of the past week that are not on its latest chart."""
    layers = Layers(spark, source, **options)
    streams = listening.get_past_week_streams(layers["live_snapshot"], layers.run_date)
    return listening.find_off_chart_hits(
        streams,
        layers.recent_chart(1),
        layers["silver_tracks"],
        layers["markets"],
        count,
    )


def track_engagement_rates(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Compute skip, completion, playlist-add and share rates per track and platform."""
    return listening.compute_engagement_rates(
        Layers(spark, source, **options)["live_snapshot"]
    )


def live_daily_spikes(
    spark: SparkSession,
    source: str,
    *,
    min_streams: int = 5,
    min_ratio: float = 3,
    **options: Unpack[Options],
) -> DataFrame:
    """Detect daily spikes in a track's completed streams against its trailing-week baseline."""
    events = Layers(spark, source, **options)["live_snapshot"]
    return listening.detect_daily_spikes(events, min_streams, min_ratio)


def live_events_replay(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Serialize stored events as player messages for replay into a queue or a new event store."""
    return to_messages(Layers(spark, source, **options)["live_snapshot"])
