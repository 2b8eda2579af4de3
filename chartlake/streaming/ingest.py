"""Streaming ingestion that appends raw, deduplicated or enriched events to tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartlake.live_tables import EVENTS, REJECTS, SUMMARY
from chartlake.operators.joins import lookup_join
from chartlake.operators.staging import materialize
from chartlake.plans import silver
from chartlake.session import run_concurrently
from chartlake.sources.lakehouse import Lakehouse
from chartlake.sources.landing import Landing
from chartlake.sources.messages import (
    accepted_events,
    parse_messages,
    rejected_messages,
)
from chartlake.sources.stream_table import StreamTable
from chartlake.streaming.aggregates import TrackSummary
from chartlake.streaming.runner import run_streams

# Feed name for message queue data in the event and summary tables.
QUEUE = "queue"


def build_message_writers(
    lake: Lakehouse, landing: Landing
) -> dict[str, DataStreamWriter]:
    """Build the writer that routes each message to the event and summary tables, or to rejects."""
    events_table = StreamTable(lake, EVENTS, QUEUE)
    rejects_table = StreamTable(lake, REJECTS)
    summary = TrackSummary(lake, QUEUE)
    for table in (events_table, rejects_table, summary.totals):
        table.create()

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(messages).persist()
        valid_events = accepted_events(parsed).selectExpr(
            "*", "string(NULL) AS source_file"
        )
        writes = [
            partial(events_table.add, valid_events, batch_id),
            partial(summary.add_batch, summary.contributions(valid_events), batch_id),
        ]
        try:
            # Run this first to populate the cache; concurrent writes would each parse the messages.
            rejects_table.add(rejected_messages(parsed), batch_id)
            run_concurrently(messages.sparkSession, writes)
        finally:
            parsed.unpersist()

    return {
        "queued_messages": landing.stream("live_messages").writeStream.foreachBatch(
            process_batch
        )
    }


def build_file_writers(
    lake: Lakehouse, landing: Landing
) -> dict[str, DataStreamWriter]:
    """Build the writers that ingest landed event files into the event and summary tables."""
    events_table = StreamTable(lake, EVENTS)
    events_table.create()
    raw_events = landing.stream("live_events")
    return {
        EVENTS: silver.to_file_event_rows(raw_events).writeStream.foreachBatch(
            events_table.add
        ),
        SUMMARY: TrackSummary(lake).writer(silver.player_events(raw_events)),
    }


def append_stream(
    stream_df: DataFrame, lake: Lakehouse, name: str, continuous: bool
) -> DataFrame:
    """Append a stream to a table using Spark's exactly-once file sink, and return the table."""
    folder = lake.folder / name
    writer = stream_df.writeStream.format(lake.file_format).option("path", folder.uri)
    run_streams(lake, {name: writer}, continuous)
    return lake.load(stream_df.schema, folder)


def join_current_rankings(events: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return events for currently ranked tracks, enriched with genre, best rank and regional rank.

    The rankings are aggregated to one row per join key to prevent fan-out, and materialized once
    so that every micro-batch reads the same snapshot without recomputing it.
    """
    by_region = materialize(
        rankings.groupBy("track_id", "track_genre", "region").agg(
            F.expr("min(rank) region_rank")
        )
    )
    by_track = materialize(
        by_region.groupBy("track_id", "track_genre").agg(
            F.min("region_rank").alias("best_rank")
        )
    )
    track_events = events.select(
        "event_id", "track_id", "region", "event_type", "event_timestamp"
    )
    matched_events = lookup_join(track_events, by_track, "track_id")
    return lookup_join(
        matched_events, by_region.drop("track_genre"), ["track_id", "region"], "left"
    )
