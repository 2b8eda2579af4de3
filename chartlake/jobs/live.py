"""Structured Streaming jobs.

Each job processes all available data and returns the result. With ``continuous=True`` it instead
triggers every ten seconds until stopped. When restarted on the same lakehouse, it resumes without
losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake import schemas
from chartlake.live_tables import EVENTS, SUMMARY
from chartlake.plans import silver
from chartlake.plans.layers import Layers
from chartlake.sources.lakehouse import Lakehouse, Location
from chartlake.sources.landing import Landing
from chartlake.sources.stream_table import StreamTable
from chartlake.streaming import aggregates, ingest
from chartlake.streaming.chart_ledger import ArtistTotals
from chartlake.streaming.dedup import deduplicate_events
from chartlake.streaming.runner import run_streams


def live_ingest_stream(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    continuous: bool = False,
) -> DataFrame:
    """Append queued player messages to ``streaming_events``, or ``rejected_messages`` if invalid.

    Returns the events ingested from the queue, each with its ``message_id``.
    """
    lake = Lakehouse.at(spark, lakehouse)
    run_streams(
        lake, ingest.build_message_writers(lake, Landing(spark, source)), continuous
    )
    return (
        StreamTable(lake, EVENTS, ingest.QUEUE).stored().select(*schemas.INGESTED_EVENT)
    )


def live_path_end_to_end(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    continuous: bool = False,
) -> DataFrame:
    """Append events from files and the queue to ``streaming_events`` and update its summary."""
    landing = Landing(spark, source)
    lake = Lakehouse.at(spark, lakehouse)
    writers = ingest.build_file_writers(lake, landing) | ingest.build_message_writers(
        lake, landing
    )
    run_streams(lake, writers, continuous)
    return lake.read(SUMMARY)


def live_dedup_stream(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    continuous: bool = False,
) -> DataFrame:
    """Deduplicate live events and append them to ``unique_events``."""
    deduped_events = deduplicate_events(_read_event_stream(spark, source))
    return ingest.append_stream(
        deduped_events, Lakehouse.at(spark, lakehouse), "unique_events", continuous
    )


def live_on_chart_stream(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    continuous: bool = False,
) -> DataFrame:
    """Append the events of currently charting tracks to ``chart_events``, with genre and ranks."""
    rankings = Layers(spark, source, lakehouse=lakehouse)["gold_weekly_rankings"]
    enriched_events = ingest.join_current_rankings(
        _read_event_stream(spark, source), rankings
    )
    return ingest.append_stream(
        enriched_events, Lakehouse.at(spark, lakehouse), "chart_events", continuous
    )


def live_summary_stream(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    continuous: bool = False,
) -> DataFrame:
    """Maintain running totals per track and region in ``streaming_summary``.

    Returns totals for events from landing files. The table also includes ingested queue messages.
    """
    summary = aggregates.TrackSummary(Lakehouse.at(spark, lakehouse))
    return summary.run(_read_event_stream(spark, source), continuous)


def live_measures_stream(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    continuous: bool = False,
) -> DataFrame:
    """Maintain live dashboard measures by day and region, so today's values exclude other days."""
    measures = aggregates.DailyMeasures(Lakehouse.at(spark, lakehouse))
    return measures.run(_read_event_stream(spark, source), continuous)


def live_hourly_windows_stream(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    continuous: bool = False,
) -> DataFrame:
    """Aggregate events by hour, track and region, counting each once regardless of lateness."""
    windows = aggregates.HourlyWindows(Lakehouse.at(spark, lakehouse))
    return windows.run(_read_event_stream(spark, source), continuous)


def live_leaderboard_stream(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    continuous: bool = False,
    size: int = 10,
) -> DataFrame:
    """Publish ``leaderboard``: each market's most streamed tracks in the last 24 hourly windows."""
    markets = Landing(spark, source).read("markets")
    leaderboard = aggregates.Leaderboard(Lakehouse.at(spark, lakehouse), markets, size)
    return leaderboard.run(_read_event_stream(spark, source), continuous)


def live_dominant_genre_stream(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    continuous: bool = False,
) -> DataFrame:
    """Publish ``dominant_genres``: the genre with the most live streams in each region."""
    tracks = Layers(spark, source, lakehouse=lakehouse)["bronze_tracks"]
    genres = aggregates.DominantGenres(Lakehouse.at(spark, lakehouse), tracks)
    return genres.run(_read_event_stream(spark, source), continuous)


def live_freshness_stream(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    continuous: bool = False,
) -> DataFrame:
    """Monitor queue volume, rejected messages and latency against the ten-second freshness SLA."""
    freshness = aggregates.QueueFreshness(Lakehouse.at(spark, lakehouse))
    return freshness.run(Landing(spark, source).stream("live_messages"), continuous)


def batch_events_hourly_stream(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    continuous: bool = False,
) -> DataFrame:
    """Aggregate play counts by date, hour, region and source as new files arrive."""
    play_counts = aggregates.HourlyPlayCounts(Lakehouse.at(spark, lakehouse))
    return play_counts.run(Landing(spark, source).stream("batch_events"), continuous)


def artist_performance_incremental(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    continuous: bool = False,
) -> DataFrame:
    """Apply chart updates to artist totals incrementally, retracting superseded entries."""
    layers = Layers(spark, source, lakehouse=lakehouse)
    totals = ArtistTotals(
        Lakehouse.at(spark, lakehouse),
        layers["bronze_tracks"],
        layers["bronze_artists"],
    )
    totals.seed(layers["bronze_chart_history"])
    return totals.run(Landing(spark, source).stream("chart_updates"), continuous)


def _read_event_stream(spark: SparkSession, source: str) -> DataFrame:
    return silver.player_events(Landing(spark, source).stream("live_events"))
