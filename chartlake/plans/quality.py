"""Data quality checks: keys, values, regions, completeness, labels and join reconciliation."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import rules
from chartlake.functions.dates import DAYS_PER_WEEK, parse_date, parse_utc_time
from chartlake.functions.numbers import sum_or_zero
from chartlake.operators.joins import lookup_join, union_all
from chartlake.operators.keys import find_orphan_keys, find_duplicate_keys
from chartlake.operators.staging import materialize
from chartlake.plans.markets import filter_to_markets

# Check name -> (table, columns expected to form a unique key).
UNIQUE_KEYS = {
    "chart_slot": ("chart_history", ("region", "week_date", "rank")),
    "chart_track": ("chart_history", ("region", "week_date", "track_id")),
    "batch_event": ("batch_events", ("event_id",)),
    "live_event": ("live_events", ("event_id",)),
    "track": ("tracks", ("track_id",)),
    "artist": ("artists", ("artist_id",)),
    "artist_name": ("artists", ("artist_name",)),
}

# (child table, foreign key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    ("chart_history", "track_id", "tracks"),
    ("batch_events", "track_id", "tracks"),
    ("live_events", "track_id", "tracks"),
    ("tracks", "artist_id", "artists"),
    ("live_events", "artist_name", "artists"),
)


def repeated_key_report(check: str, table: Callable[[str], DataFrame]) -> DataFrame:
    """Report the duplicate keys for one ``UNIQUE_KEYS`` check."""
    table_name, key_cols = UNIQUE_KEYS[check]
    return find_duplicate_keys(table(table_name), key_cols).select(
        F.lit(check).alias("check_name"), "*"
    )


def build_orphan_report(table: Callable[[str], DataFrame]) -> DataFrame:
    """Report the ``FOREIGN_KEYS`` values that have no match in the parent table."""
    return union_all(
        find_orphan_keys(table(child), column, table(parent)).select(
            F.lit(f"{child}.{column}").alias("source"), "*"
        )
        for child, column, parent in FOREIGN_KEYS
    )


def get_validation_rules() -> dict[str, dict[str, Column]]:
    """Return the conditions that valid values must meet, keyed by source dataset and column."""
    return {
        "artists": {
            "monthly_listeners": F.col("monthly_listeners")
            >= rules.MIN_MONTHLY_LISTENERS,
            "latest_release_year": F.expr(rules.IS_RELEASE_YEAR),
            "latest_release_month": F.expr(rules.IS_RELEASE_MONTH),
        },
        "tracks": {
            "popularity": F.col("popularity").between(0, 100),
            "duration_ms": F.col("duration_ms") > 0,
            **{name: F.col(name).between(0, 1) for name in schemas.UNIT_FEATURES},
            "tempo": F.col("tempo") > 0,
        },
        "chart_history": {
            "week_date": F.weekday(parse_date(F.col("week_date"))) == 0,
            "rank": F.col("rank") >= 1,
            "streams": F.col("streams") > 0,
            "trend": F.col("trend").isin(*rules.TRENDS),
        },
        "batch_events": {
            "timestamp": F.isnotnull(parse_utc_time(F.col("timestamp"))),
            "stream_count": F.col("stream_count") > 0,
            "source": F.col("source").isin(*rules.PLAY_SOURCES),
        },
        "live_events": {
            "event_type": F.col("event_type").isin(*rules.EVENT_TYPES),
            "platform": F.col("platform").isin(*rules.PLATFORMS),
            "stream_duration_sec": F.col("stream_duration_sec") >= 0,
        },
    }


def build_validation_report(
    df: DataFrame, source_table: str, column_rules: Mapping[str, Column]
) -> DataFrame:
    """Count null and invalid values for each validated column in a single pass."""
    column_stats = (
        F.struct(
            F.lit(source_table).alias("source_table"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("missing_values"),
            F.count_if(F.isnotnull(column) & ~condition.eqNullSafe(True)).alias(
                "bad_values"
            ),
        )
        for column, condition in column_rules.items()
    )
    return df.agg(F.array(*column_stats).alias("findings")).select(F.inline("findings"))


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Report each column's data type, row count and null count in a single pass."""
    column_stats = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
        )
        for column, dtype in df.dtypes
    )
    return df.agg(F.array(*column_stats).alias("findings")).select(F.inline("findings"))


def find_event_name_mismatches(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Find track and artist name pairs in events that differ from a known track's catalog entry."""
    event_names = events.groupBy("track_id", "track_name", "artist_name").agg(
        F.count("*").alias("events")
    )
    catalog_names = tracks.selectExpr(
        "track_id",
        "track_name AS catalog_track_name",
        "primary_artist AS catalog_artist_name",
    )
    return lookup_join(event_names, catalog_names, "track_id").filter(
        "NOT (track_name <=> catalog_track_name AND artist_name <=> catalog_artist_name)"
    )


def with_region_verdict(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Add ``verdict``: "allowed" if the region exactly matches a market's, else "quarantined"."""
    allowed_regions = markets.selectExpr("region", "'allowed' AS verdict")
    return lookup_join(df, allowed_regions, "region", "left").fillna(
        "quarantined", "verdict"
    )


def count_rows_by_region(verdict_df: DataFrame, source_table: str) -> DataFrame:
    """Count a table's rows per region and flag whether each region is allowed."""
    is_allowed = (F.col("verdict") == "allowed").alias("allowed")
    grouped = verdict_df.groupBy(
        F.lit(source_table).alias("source_table"), "region", is_allowed
    )
    return grouped.agg(F.count("*").alias("row_count"))


def build_completeness_grid(
    bronze_chart: DataFrame, markets: DataFrame, end_date: date, num_weeks: int
) -> DataFrame:
    """Report missing charts and ranks per market for the ``num_weeks`` Mondays up to ``end_date``."""
    last_monday = end_date - timedelta(days=end_date.weekday())
    first_monday = last_monday - timedelta(weeks=num_weeks - 1)
    mondays = F.sequence(
        F.lit(first_monday), F.lit(last_monday), F.expr("INTERVAL 1 WEEK")
    )
    grid = markets.select("region", F.explode(mondays).alias("week_date"))
    # Valid ISO dates sort correctly as strings, so predicate pushdown can skip other weeks' row groups.
    in_period = F.col("week_date").between(
        first_monday.isoformat(), last_monday.isoformat()
    )
    chart_stats = (
        filter_to_markets(bronze_chart.filter(in_period), markets)
        .groupBy("region", F.col("week_date").alias("written"), "rank")
        .count()
        .groupBy("region", "written")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_ranks"),
            F.max("rank").alias("max_rank"),
            F.expr("greatest(max(rank), 0) - count_if(rank >= 1)").alias(
                "missing_ranks"
            ),
        )
    )
    return (
        grid.withColumn("written", F.col("week_date").cast("string"))
        .join(chart_stats, ["region", "written"], "left")
        .fillna(0, ["row_count", "distinct_ranks"])
        .withColumn("is_missing", F.col("row_count") == 0)
        .drop("written")
    )


def find_trend_mismatches(chart: DataFrame) -> DataFrame:
    """Find chart rows whose trend label is inconsistent with the previous week's rank.

    Rows whose region has no chart for the previous week cannot be checked and are excluded.
    """
    dated_entries = chart.filter("week_date IS NOT NULL")
    next_week = F.date_add("week_date", DAYS_PER_WEEK).alias("week_date")
    previous_ranks = dated_entries.groupBy("region", next_week, "track_id").agg(
        F.min("rank").alias("previous_rank")
    )
    mismatches = (
        lookup_join(
            dated_entries, previous_ranks, ["region", "week_date", "track_id"], "left"
        )
        .withColumn("expected_trend", F.expr(rules.EXPECTED_TREND))
        .filter("NOT trend <=> expected_trend")
    )
    comparable_weeks = dated_entries.select("region", next_week).distinct()
    return lookup_join(mismatches, comparable_weeks, ["region", "week_date"]).select(
        "region",
        "week_date",
        "track_id",
        "rank",
        "previous_rank",
        "trend",
        "expected_trend",
    )


def find_feature_conflicts(export: DataFrame) -> DataFrame:
    """Find each track and audio feature with conflicting values in the export.

    A cheap min/max aggregation finds the few conflicts, so distinct counts run only on those tracks.
    """
    features = list(schemas.AUDIO_FEATURES)
    min_max_sql = ", ".join(f"'{name}', min({name}), max({name})" for name in features)
    conflicts = materialize(
        export.groupBy("track_id")
        .agg(
            F.count("*").alias("track_rows"),
            F.expr(
                f"stack({len(features)}, {min_max_sql}) AS (feature, min_value, max_value)"
            ),
        )
        .filter("min_value < max_value")
    )
    distinct_counts = (
        lookup_join(export, conflicts, "track_id", "left_semi")
        .unpivot("track_id", features, "feature", "value")
        .groupBy("track_id", "feature")
        .agg(F.count_distinct("value").alias("distinct_values"))
    )
    return conflicts.join(distinct_counts, ["track_id", "feature"]).select(
        "track_id", "feature", "track_rows", "distinct_values", "min_value", "max_value"
    )


def reconcile_streams(
    chart: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Total chart rows and streams by region and outcome: counted for an artist, or why excluded."""
    outcome_sql = """CASE
        WHEN artist_id IS NULL THEN 'no_artist'
        WHEN known IS NULL THEN 'unknown_artist'
        ELSE 'counted'
    END"""
    known_artists = artists.selectExpr("artist_id", "true AS known")
    track_artists = lookup_join(tracks, known_artists, "artist_id", "left")
    track_totals = chart.groupBy("region", "track_id").agg(
        F.count("*").alias("chart_rows"), F.sum("streams").alias("streams")
    )
    region_streams = F.sum("total_streams").over(Window.partitionBy("region"))
    return (
        lookup_join(
            track_totals,
            track_artists.selectExpr("track_id", f"{outcome_sql} AS outcome"),
            "track_id",
            "left",
        )
        .fillna("unknown_track", "outcome")
        .groupBy("region", "outcome")
        .agg(
            F.sum("chart_rows").alias("chart_rows"),
            sum_or_zero("streams").alias("total_streams"),
        )
        .withColumn("stream_share", F.try_divide("total_streams", region_streams))
    )
