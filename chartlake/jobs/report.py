"""Queries for report visuals. ``picks`` maps slicers to selected values; see the presets below."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from chartlake.plans import report
from chartlake.plans.layers import Layers, Options
from chartlake.plans.model import SemanticModel
from chartlake.plans.report import SlicerSelections

# Default slicer selections for the filtered visuals.
MAIN_GENRES = ("pop", "dance", "hip-hop", "rock")
OVERVIEW_SELECTIONS = {"region": ("Germany", "Sweden"), "track_genre": MAIN_GENRES}
ARTIST_SELECTIONS = {
    "listener_tier": ("Mega", "Major"),
    "primary_genre": MAIN_GENRES,
    "region": ("Germany",),
}
TRACK_SELECTIONS = {
    "region": ("Germany", "France", "Spain"),
    "mood": ("Happy", "Melancholic"),
}


def overview_cards(
    spark: SparkSession,
    source: str,
    *,
    picks: SlicerSelections | None = None,
    **options: Unpack[Options],
) -> DataFrame:
    """Return the six chart and live listening KPIs in a single row."""
    return report.kpi_cards(SemanticModel(Layers(spark, source, **options)), picks)


def streams_by_listener_tier(
    spark: SparkSession,
    source: str,
    *,
    picks: SlicerSelections | None = None,
    **options: Unpack[Options],
) -> DataFrame:
    """Rank the listener tiers by their artists' chart streams."""
    return report.streams_by_tier(
        SemanticModel(Layers(spark, source, **options)), picks
    )


def genre_streams_by_week(
    spark: SparkSession,
    source: str,
    *,
    picks: SlicerSelections | None = None,
    **options: Unpack[Options],
) -> DataFrame:
    """Return streams by genre and week for the last four chart weeks."""
    return report.genre_streams_by_week(
        SemanticModel(Layers(spark, source, **options)), picks
    )


def artists_by_total_streams(
    spark: SparkSession,
    source: str,
    *,
    picks: SlicerSelections | None = None,
    **options: Unpack[Options],
) -> DataFrame:
    """Rank all charting artists by their chart streams."""
    return report.streams_by_artist(
        SemanticModel(Layers(spark, source, **options)), picks
    )


def danceable_rising_by_genre(
    spark: SparkSession,
    source: str,
    *,
    picks: SlicerSelections | None = None,
    **options: Unpack[Options],
) -> DataFrame:
    """Rank the genres by their number of highly danceable rising tracks."""
    return report.danceable_rising_by_genre(
        SemanticModel(Layers(spark, source, **options)), picks
    )


def filter_from_rankings(
    spark: SparkSession,
    source: str,
    *,
    picks: SlicerSelections = OVERVIEW_SELECTIONS,
    **options: Unpack[Options],
) -> DataFrame:
    """Return live measures by listening region for the tracks matching the slicer selections."""
    return report.live_measures_by_region(
        SemanticModel(Layers(spark, source, **options)), picks
    )


def artist_page_sliced(
    spark: SparkSession,
    source: str,
    *,
    picks: SlicerSelections = ARTIST_SELECTIONS,
    **options: Unpack[Options],
) -> DataFrame:
    """Return the artist page's table. Its region slicer filters the rankings, not the artists."""
    return report.artist_table(SemanticModel(Layers(spark, source, **options)), picks)


def top10_by_region(
    spark: SparkSession,
    source: str,
    *,
    picks: SlicerSelections | None = None,
    **options: Unpack[Options],
) -> DataFrame:
    """Count the current top-ten entries per region for the map visual."""
    return report.top10_by_region(
        SemanticModel(Layers(spark, source, **options)), picks
    )


def weekly_ranking_table(
    spark: SparkSession,
    source: str,
    *,
    picks: SlicerSelections = TRACK_SELECTIONS,
    **options: Unpack[Options],
) -> DataFrame:
    """Return the track page's table of current chart entries matching the slicer selections."""
    return report.ranking_table(SemanticModel(Layers(spark, source, **options)), picks)


def top10_by_energy_level(
    spark: SparkSession,
    source: str,
    *,
    picks: SlicerSelections | None = None,
    **options: Unpack[Options],
) -> DataFrame:
    """Rank the energy levels by their number of current top-ten entries."""
    return report.top10_by_energy_level(
        SemanticModel(Layers(spark, source, **options)), picks
    )


def rising_entries_by_genre(
    spark: SparkSession,
    source: str,
    *,
    picks: SlicerSelections | None = None,
    **options: Unpack[Options],
) -> DataFrame:
    """Rank the genres by their number of rising chart entries in the last four chart weeks."""
    return report.rising_entries_by_genre(
        SemanticModel(Layers(spark, source, **options)), picks
    )


def slicer_values(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """List the available values for each slicer, in order."""
    return report.get_slicer_values(SemanticModel(Layers(spark, source, **options)))
