"""Aggregates maintained incrementally from event streams."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartlake import live_tables
from chartlake.functions import rules
from chartlake.functions.dates import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_hour,
    utc_date,
)
from chartlake.operators.joins import lookup_join
from chartlake.operators.ranking import top_n_per_group
from chartlake.operators.staging import materialize
from chartlake.plans import silver
from chartlake.plans.markets import filter_to_markets
from chartlake.sources.lakehouse import Lakehouse
from chartlake.sources.messages import parse_messages
from chartlake.sources.stream_table import StreamTable
from chartlake.streaming.dedup import deduplicate_events, deduplicate_recent_events
from chartlake.streaming.runner import run_streams


class LiveAggregate(ABC):
    """Base class for streaming aggregations that write to the live table named by ``TOTALS``."""

    TOTALS: str

    def __init__(self, lake: Lakehouse, feed: str = "stream") -> None:
        self.lake = lake
        self.totals = StreamTable(lake, self.TOTALS, feed)

    @abstractmethod
    def contributions(self, df: DataFrame) -> DataFrame:
        """Map input rows to the deltas they add to the totals."""

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch to the totals idempotently: a retry overwrites the earlier attempt."""
        self.totals.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the aggregate as of the last committed batch."""
        return self.totals.read()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a stream writer that adds each micro-batch to the totals."""
        self.totals.create()
        return self.contributions(stream_df).writeStream.foreachBatch(self.add_batch)

    def run(self, stream_df: DataFrame, continuous: bool = False) -> DataFrame:
        """Run the query until it catches up or is stopped, then return the aggregate."""
        run_streams(self.lake, {self.TOTALS: self.writer(stream_df)}, continuous)
        return self.read()


class TrackSummary(LiveAggregate):
    """Streams, events, mean duration and last event by track (as named in events) and region."""

    TOTALS = live_tables.SUMMARY

    def contributions(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *live_tables.SUMMARY_KEY,
            _indicator_sql(rules.IS_STREAM, "stream_count"),
            "1L AS total_events",
            "bigint(stream_duration_sec) AS duration",
            _indicator_sql("stream_duration_sec IS NOT NULL", "timed_events"),
            "event_timestamp AS last_event",
        )


class DailyMeasures(LiveAggregate):
    """Total and completed stream counts per UTC date and region."""

    TOTALS = "live_measures"

    def contributions(self, df: DataFrame) -> DataFrame:
        return df.filter(rules.IS_STREAM).select(
            utc_date("event_timestamp").alias("event_date"),
            "region",
            F.expr("1L AS live_streams"),
            F.expr(_indicator_sql("completed", "completed_streams")),
        )


class HourlyWindows(LiveAggregate):
    """Listening metrics per hourly tumbling window, track and region.

    Events are deduplicated, and late events update their event-time window.
    """

    TOTALS = "hourly_windows"

    def contributions(self, df: DataFrame) -> DataFrame:
        events = df.selectExpr(
            "event_id",
            "event_timestamp",
            "track_id",
            "region",
            _indicator_sql(rules.IS_STREAM, "stream_count"),
            "bigint(coalesce(stream_duration_sec, 0)) AS duration_sec",
        )
        return deduplicate_events(events).select(
            F.window("event_timestamp", "1 hour")["start"].alias("window_start"),
            "track_id",
            "region",
            F.expr("1L AS total_events"),
            "stream_count",
            "duration_sec",
        )


class QueueFreshness(LiveAggregate):
    """Message counts, reject counts and event latency per five-minute arrival window."""

    TOTALS = "queue_freshness"

    def contributions(self, df: DataFrame) -> DataFrame:
        delay_seconds = F.expr(
            "(unix_micros(received_at) - unix_micros(event_timestamp)) / 1e6"
        )
        derived_columns = {
            "window_start": F.window("received_at", "5 minutes")["start"],
            "delay": F.when(F.isnull("problem"), delay_seconds),
        }
        return (
            parse_messages(df)
            .withColumns(derived_columns)
            .selectExpr(
                "window_start",
                "1L AS messages",
                _indicator_sql("problem IS NOT NULL", "rejected"),
                _indicator_sql("delay < 0", "early"),
                _indicator_sql(
                    f"delay BETWEEN 0 AND {rules.FRESH_WITHIN_SECONDS}", "fresh"
                ),
                _indicator_sql(f"delay > {rules.FRESH_WITHIN_SECONDS}", "late"),
                "delay AS max_delay_sec",
            )
        )


class HourlyPlayCounts(LiveAggregate):
    """Bronze play counts per date, hour, region and source, using the silver timestamp rules."""

    TOTALS = "hourly_play_counts"

    def contributions(self, df: DataFrame) -> DataFrame:
        return silver.streaming_events(df).selectExpr(
            *live_tables.PLAY_COUNT_KEY,
            "1L AS event_rows",
            "stream_count AS total_streams",
        )


class PublishedAggregate(LiveAggregate):
    """An aggregate whose small result is recomputed and published after every batch."""

    PUBLISHED: str

    def __init__(self, lake: Lakehouse) -> None:
        super().__init__(lake)
        self.published = StreamTable(lake, self.PUBLISHED)

    @abstractmethod
    def result(self) -> DataFrame:
        """Compute the rows to publish from the current totals."""

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().add_batch(batch_df, batch_id)
        self.published.add(self.result(), batch_id)

    def read(self) -> DataFrame:
        return self.published.read()


class Leaderboard(PublishedAggregate):
    """Top tracks per covered region by deduplicated stream count over the latest clock hours."""

    TOTALS, PUBLISHED = "leaderboard_hours", "leaderboard"

    def __init__(self, lake: Lakehouse, markets: DataFrame, size: int) -> None:
        super().__init__(lake)
        self._markets, self._size = markets, size

    def contributions(self, df: DataFrame) -> DataFrame:
        hour = epoch_hour("event_timestamp").alias("hour")
        market_events = filter_to_markets(df.filter(rules.IS_STREAM), self._markets)
        streams = market_events.select(
            "event_id", "event_timestamp", "region", "track_id"
        )
        deltas = deduplicate_recent_events(streams, HOURS_PER_DAY).select(
            hour, "region", "track_id", F.expr("1L AS stream_count")
        )
        # Every event advances the leaderboard window, regardless of type.
        return deltas.unionByName(df.select(hour), allowMissingColumns=True)

    def result(self) -> DataFrame:
        totals = (
            live_tables.in_leaderboard_period(self.totals.read())
            .filter("track_id IS NOT NULL")
            .groupBy("region", "track_id", "first_hour")
            .agg(F.sum("stream_count").alias("stream_count"))
        )
        start = F.timestamp_seconds(F.col("first_hour") * SECONDS_PER_HOUR).alias(
            "period_start"
        )
        top_n = top_n_per_group(
            totals, ["region"], [F.desc("stream_count"), "track_id"], self._size
        )
        return top_n.select("region", "position", "track_id", "stream_count", start)


class DominantGenres(PublishedAggregate):
    """Each region's most streamed genre and its share of the region's streams."""

    TOTALS, PUBLISHED = "genre_streams", "dominant_genres"

    def __init__(self, lake: Lakehouse, tracks: DataFrame) -> None:
        super().__init__(lake)
        self._tracks = tracks

    @cached_property
    def _genres(self) -> DataFrame:
        """Per-run snapshot of track genres, so the track table can be overwritten mid-stream."""
        return materialize(self._tracks.select("track_id", "track_genre").dropna())

    def contributions(self, df: DataFrame) -> DataFrame:
        return df.filter(rules.IS_STREAM).select("region", "track_id")

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to one row per region and track so hot tracks don't skew the catalog join.
        by_track = batch_df.groupBy("region", "track_id").agg(
            F.expr("count(*) stream_count")
        )
        super().add_batch(lookup_join(by_track, self._genres, "track_id"), batch_id)

    def result(self) -> DataFrame:
        top_genre = F.expr("min_by(track_genre, struct(-stream_count, track_genre))")
        return (
            self.totals.read()
            .groupBy("region")
            .agg(
                top_genre.alias("track_genre"),
                F.max("stream_count").alias("stream_count"),
                (F.max("stream_count") / F.sum("stream_count")).alias("share"),
            )
        )


def _indicator_sql(condition: str, alias: str) -> str:
    return f"if({condition}, 1L, 0L) AS {alias}"
