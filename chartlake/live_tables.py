"""Streaming table definitions: the data micro-batches store and the views exposed to readers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.dates import HOURS_PER_DAY
from chartlake.plans import gold
from chartlake.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, Columns
from chartlake.sources.layout import BY_CHART_MONTH, BY_EVENT_DATE, PartitionLayout

EVENTS = "streaming_events"
SUMMARY = "streaming_summary"
REJECTS = "rejected_messages"

SUMMARY_KEY = ("track_id", "track_name", "artist_name", "region")
PLAY_COUNT_KEY = {
    "event_date": DATE,
    "hour_of_day": INT,
    "region": STRING,
    "source": STRING,
}
CHART_MEASURES = {**dict.fromkeys(gold.ADDITIVE_METRICS, BIGINT), "rank_sum": DOUBLE}
CHART_ATTRIBUTION_COLUMNS = {
    "chart_month": DATE,
    "region": STRING,
    "week_date": STRING,
    "rank": BIGINT,
    "artist_id": STRING,
    "update_id": BIGINT,
}


class LiveTable(NamedTuple):
    """Configuration for combining a stream's micro-batches into a table."""

    columns: Columns
    # Aggregate function per aggregated column; if set, the other columns form the grouping key.
    totals: Mapping[str, str] = {}
    shown: Callable[[DataFrame], DataFrame] = lambda df: df
    # Retention filter that drops obsolete rows during compaction.
    retained: Callable[[DataFrame], DataFrame] = lambda df: df
    layout: PartitionLayout | None = None
    # Compaction skips directories with this many batches (about 12 hours of continuous streaming).
    longest_span: int = 4096
    # Whether each batch is a full snapshot of the table.
    is_replaced: bool = False


def in_leaderboard_period(totals: DataFrame) -> DataFrame:
    """Filter totals to the latest 24 clock hours and add the window start as ``first_hour``."""
    first_hour = totals.agg(F.max("hour") - (HOURS_PER_DAY - 1)).scalar()
    return totals.withColumn("first_hour", first_hour).filter("hour >= first_hour")


def _totals(
    keys: Columns, sums: Columns, maxima: Columns | None = None, **options
) -> LiveTable:
    """Define a table of sums and maxima per key. Keys recur, so compaction defaults to no limit."""
    maxima = maxima or {}
    aggregations = dict.fromkeys(sums, "sum") | dict.fromkeys(maxima, "max")
    return LiveTable(
        {**keys, **sums, **maxima}, aggregations, **{"longest_span": 2**60, **options}
    )


def _snapshot_table(columns: Columns) -> LiveTable:
    return LiveTable(columns, longest_span=1, is_replaced=True)


def _count_columns(*names: str) -> Columns:
    return dict.fromkeys(names, BIGINT)


def _compute_summary_metrics(totals: DataFrame) -> DataFrame:
    avg_expr = "try_divide(duration, timed_events) AS avg_duration_sec"
    return totals.selectExpr(
        *SUMMARY_KEY, "stream_count", "total_events", avg_expr, "last_event"
    )


def _compute_artist_metrics(totals: DataFrame) -> DataFrame:
    charting_df = totals.filter("chart_appearances > 0 AND artist_name IS NOT NULL")
    return gold.compute_performance_metrics(charting_df, "artist_id", "artist_name")


LIVE_TABLES: Mapping[str, LiveTable] = {
    # Events from files have no ``message_id``; events from the queue have no ``source_file``.
    EVENTS: LiveTable(
        {**schemas.INGESTED_EVENT, "source_file": STRING, "event_date": DATE},
        shown=lambda events_df: events_df.select(*schemas.PLAYER_EVENT),
        layout=BY_EVENT_DATE,
    ),
    REJECTS: LiveTable(schemas.REJECTED_MESSAGE),
    SUMMARY: _totals(
        dict.fromkeys(SUMMARY_KEY, STRING),
        _count_columns("stream_count", "total_events", "duration", "timed_events"),
        {"last_event": TIMESTAMP},
        shown=_compute_summary_metrics,
    ),
    "live_measures": _totals(
        {"event_date": DATE, "region": STRING},
        _count_columns("live_streams", "completed_streams"),
    ),
    "hourly_windows": _totals(
        {"window_start": TIMESTAMP, "track_id": STRING, "region": STRING},
        _count_columns("total_events", "stream_count", "duration_sec"),
        longest_span=4096,
    ),
    "queue_freshness": _totals(
        {"window_start": TIMESTAMP},
        _count_columns("messages", "rejected", "early", "fresh", "late"),
        {"max_delay_sec": DOUBLE},
    ),
    "hourly_play_counts": _totals(
        PLAY_COUNT_KEY, _count_columns("event_rows", "total_streams")
    ),
    "leaderboard_hours": _totals(
        {"hour": BIGINT, "region": STRING, "track_id": STRING},
        _count_columns("stream_count"),
        retained=in_leaderboard_period,
    ),
    "leaderboard": _snapshot_table(
        {
            "region": STRING,
            "position": BIGINT,
            "track_id": STRING,
            "stream_count": BIGINT,
            "period_start": TIMESTAMP,
        }
    ),
    "genre_streams": _totals(
        {"region": STRING, "track_genre": STRING}, _count_columns("stream_count")
    ),
    "dominant_genres": _snapshot_table(
        {
            "region": STRING,
            "track_genre": STRING,
            "stream_count": BIGINT,
            "share": DOUBLE,
        }
    ),
    "chart_ledger": LiveTable(
        CHART_ATTRIBUTION_COLUMNS | CHART_MEASURES, layout=BY_CHART_MONTH
    ),
    "artist_totals": _totals(
        {"artist_id": STRING},
        CHART_MEASURES,
        {"artist_name": STRING},
        shown=_compute_artist_metrics,
    ),
}
