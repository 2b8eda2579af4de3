"""Schema definitions for the landing datasets and lakehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Columns = Mapping[str, DataType]

STRING = StringType()
BIGINT = LongType()
INT = IntegerType()
TINYINT = ByteType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def to_struct_type(columns: Columns) -> StructType:
    """Convert a column mapping to a ``StructType`` with all fields nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def from_struct_type(schema: StructType) -> Columns:
    """Convert a ``StructType`` to a mapping of column names to data types."""
    return {field.name: field.dataType for field in schema}


def _drop_columns(columns: Columns, *names: str) -> Columns:
    return {name: data_type for name, data_type in columns.items() if name not in names}


AUDIO_FEATURES = (
    "danceability",
    "energy",
    "valence",
    "tempo",
    "acousticness",
    "instrumentalness",
    "liveness",
    "speechiness",
)

# Features in the range [0, 1], which can be compared without scaling.
UNIT_FEATURES = tuple(name for name in AUDIO_FEATURES if name != "tempo")

CATALOG_RECORD = {
    "track_id": STRING,
    "track_name": STRING,
    "artists": STRING,
    "album_name": STRING,
    "popularity": BIGINT,
    "track_genre": STRING,
    **dict.fromkeys(AUDIO_FEATURES, DOUBLE),
    "duration_ms": BIGINT,
    "explicit": BOOLEAN,
}

CATALOG_LINE = {"line_id": BIGINT, "file_name": STRING, "line": STRING}

ARTIST = {
    "artist_id": STRING,
    "artist_name": STRING,
    "primary_genre": STRING,
    "monthly_listeners": BIGINT,
    "followers": BIGINT,
    "is_verified": BOOLEAN,
    "avg_popularity": DOUBLE,
    "latest_release_year": BIGINT,
    "latest_release_month": BIGINT,
}

ARTIST_REPORT = {
    "report_id": BIGINT,
    "artist_name": STRING,
    "reported_at": TIMESTAMP,
    "listener_estimate": DOUBLE,
    "followers": BIGINT,
    "latest_release_year": BIGINT,
    "latest_release_month": BIGINT,
}

TRACK = {
    "track_id": STRING,
    "track_name": STRING,
    "primary_artist": STRING,
    "artist_id": STRING,
    "album_name": STRING,
    "track_genre": STRING,
    "popularity": BIGINT,
    "duration_ms": BIGINT,
    "explicit": BOOLEAN,
    **dict.fromkeys(AUDIO_FEATURES, DOUBLE),
}

CHART_ENTRY = {
    "track_id": STRING,
    "region": STRING,
    "week_date": STRING,
    "rank": BIGINT,
    "streams": BIGINT,
    "trend": STRING,
}

CHART_UPDATE = {"update_id": BIGINT, **CHART_ENTRY}

PLAY_COUNT = {
    "event_id": STRING,
    "track_id": STRING,
    "region": STRING,
    "timestamp": STRING,
    "stream_count": BIGINT,
    "source": STRING,
}

PLAYER_EVENT = {
    "event_id": STRING,
    "track_id": STRING,
    "track_name": STRING,
    "artist_name": STRING,
    "region": STRING,
    "event_type": STRING,
    "platform": STRING,
    "event_timestamp": TIMESTAMP,
    "stream_duration_sec": INT,
    "completed": BOOLEAN,
}

MESSAGE = {"message_id": BIGINT, "received_at": TIMESTAMP, "payload": STRING}
INGESTED_EVENT = {"message_id": BIGINT, **PLAYER_EVENT}
REJECTED_MESSAGE = {**MESSAGE, "problem": STRING}

LANDING_TABLES: Mapping[str, Columns] = {
    "markets": {"region": STRING, "audience_weight": DOUBLE},
    "catalog_lines": CATALOG_LINE,
    "raw_tracks": {"row_no": BIGINT, **CATALOG_RECORD},
    "artist_reports": ARTIST_REPORT,
    "artists": ARTIST,
    "tracks": TRACK,
    "chart_history": CHART_ENTRY,
    "chart_updates": CHART_UPDATE,
    "batch_events": PLAY_COUNT,
    "live_events": {**PLAYER_EVENT, "completed": TINYINT},
    "live_messages": MESSAGE,
}

BRONZE: Mapping[str, Columns] = {
    "bronze_artists": ARTIST,
    "bronze_tracks": TRACK,
    "bronze_chart_history": CHART_ENTRY,
    "bronze_streaming_events": PLAY_COUNT,
}

SILVER: Mapping[str, Columns] = {
    "silver_artists": {
        **_drop_columns(ARTIST, "latest_release_year", "latest_release_month"),
        "latest_release_date": DATE,
        "months_since_release": DOUBLE,
        "listener_tier": STRING,
    },
    "silver_tracks": {
        **_drop_columns(TRACK, "duration_ms"),
        "duration_min": DOUBLE,
        "energy_level": STRING,
        "mood": STRING,
    },
    "silver_chart_history": {
        **CHART_ENTRY,
        "week_date": DATE,
        "is_top10": BOOLEAN,
        "is_rising": BOOLEAN,
    },
    "silver_streaming_events": {
        **PLAY_COUNT,
        "timestamp": TIMESTAMP,
        "event_date": DATE,
        "hour_of_day": INT,
    },
}

GOLD: Mapping[str, Columns] = {
    "gold_artist_performance": {
        "artist_id": STRING,
        "artist_name": STRING,
        "primary_genre": STRING,
        "listener_tier": STRING,
        "months_since_release": DOUBLE,
        "total_streams": BIGINT,
        "avg_chart_rank": DOUBLE,
        "chart_appearances": BIGINT,
        "weeks_rising": BIGINT,
        "weeks_top10": BIGINT,
        "momentum_score": DOUBLE,
    },
    "gold_genre_trends": {
        "track_genre": STRING,
        "region": STRING,
        "week_date": DATE,
        "avg_rank": DOUBLE,
        "total_streams": BIGINT,
        "charting_tracks": BIGINT,
        "rising_tracks": BIGINT,
    },
    "gold_weekly_rankings": {
        "region": STRING,
        "rank": BIGINT,
        "track_id": STRING,
        "track_name": STRING,
        "primary_artist": STRING,
        "track_genre": STRING,
        "streams": BIGINT,
        "trend": STRING,
        "is_top10": BOOLEAN,
        "is_rising": BOOLEAN,
        "danceability": DOUBLE,
        "energy": DOUBLE,
        "valence": DOUBLE,
        "mood": STRING,
        "energy_level": STRING,
    },
    "gold_rising_tracks": {
        "track_id": STRING,
        "track_name": STRING,
        "primary_artist": STRING,
        "artist_name": STRING,
        "track_genre": STRING,
        "danceability": DOUBLE,
        "energy": DOUBLE,
        "valence": DOUBLE,
        "mood": STRING,
        "listener_tier": STRING,
        "months_since_release": DOUBLE,
        "regions_charting": BIGINT,
        "avg_rank": DOUBLE,
        "total_streams": BIGINT,
        "top10_regions": BIGINT,
    },
}

GOLD_HISTORY: Mapping[str, Columns] = {
    f"{name}_history": {"run_date": DATE, **columns} for name, columns in GOLD.items()
}

CALENDAR_DAY = {
    "calendar_date": DATE,
    "year": BIGINT,
    "quarter_no": BIGINT,
    "quarter": STRING,
    "month_no": BIGINT,
    "month": STRING,
    "day": BIGINT,
}

# Datasets validated against the covered regions. ``verdict`` marks rows as allowed or quarantined.
SCREENED: Mapping[str, Columns] = {
    f"{name}_screened": {**LANDING_TABLES[name], "verdict": STRING}
    for name in ("chart_history", "batch_events", "live_events")
}

# Downstream jobs depend on these tables, so their schemas are enforced on write.
LAKEHOUSE_TABLES: Mapping[str, Columns] = {
    **BRONZE,
    **SILVER,
    **GOLD,
    **GOLD_HISTORY,
    **SCREENED,
    "live_snapshot": PLAYER_EVENT,
    "calendar": CALENDAR_DAY,
    "event_store": PLAYER_EVENT,
}
