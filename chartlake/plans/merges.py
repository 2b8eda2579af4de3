"""Idempotent merges of incremental batches into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import rules
from chartlake.functions.text import parse_artist_id, format_artist_id
from chartlake.operators.changes import replace_by_key, upsert
from chartlake.operators.joins import lookup_join, anti_join_aggregated
from chartlake.operators.ranking import first_per_key, with_global_row_number
from chartlake.plans import catalog, gold, silver
from chartlake.sources.layout import BY_CHART_MONTH

# Merge key identifying a chart slot. An update replaces all existing rows with the same key.
SLOT_KEY = ("region", "week_date", "rank")


def upsert_tracks(
    target: DataFrame, export: DataFrame, artists: DataFrame
) -> DataFrame:
    """Upsert exported tracks into the track table, recording each row's outcome in ``change``."""
    # Use one ID per name so that artists sharing a name do not duplicate tracks in the join.
    artist_ids = artists.groupBy("artist_name").agg(
        F.min("artist_id").alias("artist_id")
    )
    return upsert(
        target,
        catalog.build_track_dimension(catalog.deduplicate_tracks(export), artist_ids),
        ["track_id"],
    )


def upsert_artists(target: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert the latest reports into the artist table, recording each row's outcome in ``change``.

    Existing artists keep their ID and any metric that is null in the report. New artists are
    assigned sequential IDs after the current maximum.
    """
    latest_reports = catalog.get_latest_reports(reports).filter("artist_name != ''")
    updates = latest_reports.select(
        "artist_name", F.struct(*catalog.AUDIENCE_COLUMNS).alias("report")
    )
    merged_metrics = {
        name: F.coalesce(f"report.{name}", name) for name in catalog.AUDIENCE_COLUMNS
    }
    existing_artists = (
        lookup_join(target, updates, "artist_name", "left")
        .withColumns(merged_metrics)
        .selectExpr(*schemas.ARTIST, "if(report IS NULL, 'kept', 'matched') AS change")
    )
    max_id = target.agg(
        F.coalesce(F.max(parse_artist_id("artist_id")), F.lit(0))
    ).scalar()
    new_artists = (
        with_global_row_number(
            anti_join_aggregated(latest_reports, target, ["artist_name"]),
            ["artist_name"],
        )
        .withColumn("artist_id", format_artist_id(max_id + F.col("position")))
        .withColumn("change", F.lit("inserted"))
        .drop("position")
    )
    return existing_artists.unionByName(new_artists, allowMissingColumns=True)


def get_invalid_date_updates(updates: DataFrame) -> DataFrame:
    """Return the chart updates that cannot be mapped to a slot because their date is invalid."""
    return (
        BY_CHART_MONTH.filed(updates).filter("chart_month IS NULL").drop("chart_month")
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each chart slot, with its ``chart_month``."""
    valid_updates = BY_CHART_MONTH.filed(updates).filter("chart_month IS NOT NULL")
    return first_per_key(valid_updates, SLOT_KEY, [F.desc("update_id")])


def get_effective_updates(target: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the updates that are newer than their slot's stored rows, labeled with ``change``.

    ``change`` is relative to the originally published history, so the result does not depend on
    how the updates are ordered or batched.
    """
    existing_slots = (
        lookup_join(target, latest_updates.select(*SLOT_KEY), SLOT_KEY, "left_semi")
        .groupBy(*SLOT_KEY)
        .agg(
            F.max("update_id").alias("held_update_id"),
            F.expr("bool_or(change IS DISTINCT FROM 'inserted')").alias(
                "was_published"
            ),
        )
    )
    return (
        latest_updates.join(existing_slots, list(SLOT_KEY), "left")
        .filter("held_update_id IS NULL OR update_id > held_update_id")
        .withColumn("change", F.expr("if(was_published, 'replaced', 'inserted')"))
        .select(*target.columns)
    )


def build_published_genre_trends(history: DataFrame, tracks: DataFrame) -> DataFrame:
    """Build genre trends from the bronze history without applying updates."""
    recent = gold.filter_latest_weeks(history, rules.TREND_WEEKS)
    return gold.build_genre_trends(silver.chart_history(recent), tracks)


def build_updated_genre_trends(
    history: DataFrame, updates: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Build genre trends from the bronze history with the updates applied.

    Updates can add dates but never remove them, so only the latest weeks of history are needed.
    """
    recent = gold.filter_latest_weeks(history, rules.TREND_WEEKS)
    latest_updates = get_latest_updates(updates)
    dates = history.select("week_date").unionByName(updates.select("week_date"))
    merged = gold.filter_latest_weeks(
        replace_by_key(recent, latest_updates, SLOT_KEY), rules.TREND_WEEKS, dates
    )
    return gold.build_genre_trends(silver.chart_history(merged), tracks)
