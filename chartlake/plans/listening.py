"""Listening metrics from stored player events, and comparisons with the charts.

Redelivered events are exact duplicates. Where each event should count once, the required columns
are deduplicated together with ``event_id``, which drops most duplicates before the shuffle.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions import rules
from chartlake.functions.dates import DAYS_PER_WEEK, in_utc_date_range, utc_date
from chartlake.functions.numbers import sum_or_zero
from chartlake.operators.joins import lookup_join, union_all, anti_join_aggregated
from chartlake.operators.ranking import top_n_per_group
from chartlake.operators.staging import materialize
from chartlake.plans.markets import filter_to_markets

# Maps each count column to the player event type it counts.
EVENT_TYPE_COUNTS = {
    "streams": "stream",
    "skips": "skip",
    "playlist_adds": "add_to_playlist",
    "shares": "share",
}


def get_past_week_streams(events: DataFrame, end_date: date) -> DataFrame:
    """Return each stream's ID, track and region for the seven UTC days ending on ``end_date``."""
    start_date = end_date - timedelta(days=DAYS_PER_WEEK - 1)
    return (
        events.filter(rules.IS_STREAM)
        .filter(in_utc_date_range("event_timestamp", start_date, end_date))
        .select("event_id", "track_id", "region")
        .distinct()
    )


def join_live_metrics(rankings: DataFrame, events: DataFrame) -> DataFrame:
    """Enrich each current chart entry with live listening metrics for its track and region.

    ``live_rank`` is computed from a histogram of stream counts. A region has few distinct counts
    regardless of chart depth, so this avoids sorting a whole chart in a single task.
    """
    live_metrics = events.groupBy("track_id", "region").agg(
        F.count_if(F.expr(rules.IS_STREAM)).alias("stream_count"),
        F.count("*").alias("total_events"),
        F.max("event_timestamp").alias("last_event"),
    )
    entries = rankings.select("region", "rank", "track_id", "streams")
    enriched = materialize(
        lookup_join(entries, live_metrics, ["track_id", "region"], "left")
        .fillna(0, ["stream_count", "total_events"])
        .select(*entries.columns, "stream_count", "total_events", "last_event")
    )
    rank_window = Window.partitionBy("region").orderBy(F.desc("stream_count"))
    live_ranks = (
        enriched.groupBy("region", "stream_count")
        .count()
        .withColumn("live_rank", F.sum("count").over(rank_window) - F.col("count") + 1)
    )
    ranked = lookup_join(enriched, live_ranks, ["region", "stream_count"])
    return ranked.select(*enriched.columns, "live_rank")


def find_off_chart_hits(
    streams: DataFrame,
    current_chart: DataFrame,
    tracks: DataFrame,
    markets: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return each market's ``top_n`` most streamed tracks that are not on its current chart."""
    keys = ["region", "track_id"]
    market_streams = filter_to_markets(streams, markets)
    stream_counts = market_streams.groupBy(*keys).agg(
        F.count("*").alias("live_streams")
    )
    off_chart = anti_join_aggregated(stream_counts, current_chart, keys)
    top_tracks = top_n_per_group(
        off_chart, ["region"], [F.desc("live_streams"), "track_id"], top_n
    )
    return top_tracks.join(tracks, "track_id", "left").select(
        "region", "position", "track_id", "track_name", "live_streams"
    )


def compute_engagement_rates(events: DataFrame) -> DataFrame:
    """Compute event counts by type, skip rate and completion rate per track and platform."""
    completed_flag = F.expr(f"CASE WHEN {rules.IS_STREAM} THEN int(completed) END")
    counts_by_type = {
        name: F.count_if(F.col("event_type") == event_type)
        for name, event_type in EVENT_TYPE_COUNTS.items()
    }
    play_count = counts_by_type["streams"] + counts_by_type["skips"]
    return (
        events.select("event_id", "track_id", "platform", "event_type", "completed")
        .distinct()
        .groupBy("track_id", "platform")
        .agg(
            F.count("*").alias("total_events"),
            *(count.alias(name) for name, count in counts_by_type.items()),
            F.try_divide(counts_by_type["skips"], play_count).alias("skip_rate"),
            F.avg(completed_flag).alias("completion_rate"),
        )
    )


def detect_daily_spikes(
    events: DataFrame, min_streams: int, min_ratio: float
) -> DataFrame:
    """Find days when a track's completed streams reach ``min_ratio`` times its prior 7-day mean."""
    daily_counts = (
        events.filter(rules.IS_COMPLETED_STREAM)
        .groupBy("track_id", utc_date("event_timestamp").alias("event_date"))
        .agg(F.count_distinct("event_id").alias("completed_streams"))
    )
    prior_week_window = (
        Window.partitionBy("track_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    daily_streams = F.col("completed_streams")
    prior_streams = F.col("previous_week_streams")
    return (
        daily_counts.withColumn(
            "previous_week_streams",
            F.coalesce(F.sum(daily_streams).over(prior_week_window), F.lit(0)),
        )
        .filter(
            (daily_streams >= min_streams)
            & (daily_streams * DAYS_PER_WEEK >= prior_streams * min_ratio)
        )
        .withColumn(
            "spike_ratio", F.try_divide(daily_streams * DAYS_PER_WEEK, prior_streams)
        )
    )


def reconcile_by_region(
    snapshot: DataFrame, rankings: DataFrame, summary: DataFrame, event_store: DataFrame
) -> DataFrame:
    """Return the snapshot's live metrics alongside summary and event store counts per region."""
    counts_by_track = snapshot.groupBy("region", "track_id").agg(
        F.count("*").alias("total_events"),
        F.count_if(F.expr(rules.IS_STREAM)).alias("live_streams_today"),
        F.count_if(F.expr(rules.IS_COMPLETED_STREAM)).alias("live_stream_spike"),
    )
    charting_tracks = rankings.selectExpr("track_id", "true AS is_charting").distinct()
    charting_streams = F.expr("if(is_charting, live_streams_today, 0)")
    sources = [
        lookup_join(counts_by_track, charting_tracks, "track_id", "left").withColumn(
            "charting_streams", charting_streams
        ),
        summary.selectExpr("region", "1 AS summary_rows", "last_event"),
        event_store.selectExpr("region", "1 AS compacted_events"),
    ]
    count_cols = (
        "total_events",
        "live_streams_today",
        "live_stream_spike",
        "charting_streams",
    )
    return (
        union_all(sources)
        .groupBy("region")
        .agg(
            *(sum_or_zero(name).alias(name) for name in (*count_cols, "summary_rows")),
            F.max("last_event").alias("last_event"),
            sum_or_zero("compacted_events").alias("compacted_events"),
        )
    )
