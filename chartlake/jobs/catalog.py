"""Jobs that ingest the track catalog and build the artist and track dimensions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.staging import materialize
from chartlake.plans import catalog
from chartlake.sources import catalog_csv
from chartlake.sources.lakehouse import Lakehouse, Location
from chartlake.sources.landing import Landing

log = logging.getLogger(__name__)


def catalog_csv_ingest(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Ingest a CSV catalog export, quarantining bad lines so they cannot corrupt or fail the load.

    Valid records are written to ``catalog_records`` and returned. Rejected lines are written to
    ``catalog_quarantine`` with their source file, raw text and rejection reason. Reads the CSV
    files at ``csv_path`` if given, otherwise ``catalog_lines``.
    """
    lake = Lakehouse.at(spark, lakehouse)
    if csv_path:
        lines = catalog_csv.read_lines(spark, csv_path)
    else:
        lines = Landing(spark, source).read("catalog_lines")
    parsed_lines = catalog_csv.parse_lines(lines).persist()
    try:
        lake.overwrite(
            "catalog_quarantine", catalog_csv.get_rejected_lines(parsed_lines)
        )
        return lake.store(
            "catalog_records", catalog_csv.get_valid_records(parsed_lines)
        )
    finally:
        parsed_lines.unpersist()


def catalog_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the export (one row per track and genre) to the most popular row per track."""
    return catalog.deduplicate_tracks(Landing(spark, source).read("raw_tracks"))


def catalog_top_tracks(
    spark: SparkSession, source: str, *, count: int = 500
) -> DataFrame:
    """List the most popular different tracks of the export, and log how many there are in all."""
    observation = Observation()
    top_tracks = catalog.get_most_popular_tracks(
        Landing(spark, source).read("raw_tracks"), count, observation
    )
    log.info(
        "chose the top %d of %d different tracks", count, observation.get["tracks"]
    )
    return top_tracks


def artist_credits(spark: SparkSession, source: str) -> DataFrame:
    """List the artists credited on each catalog track, in credit order."""
    credits = catalog.credits(catalog_dedup(spark, source))
    return credits.select("track_id", "credit_no", "artist_name")


def artist_dimension_build(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Overwrite ``bronze_artists`` from the catalog's credits and the latest audience reports."""
    reports = Landing(spark, source).read("artist_reports")
    artists = catalog.build_artist_dimension(catalog_dedup(spark, source), reports)
    return Lakehouse.at(spark, lakehouse).store(
        "bronze_artists", artists, catalog.numbering()
    )


def track_dimension_build(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Overwrite ``bronze_tracks`` with each catalog track, its lead artist and that artist's ID."""
    deduped_tracks = materialize(catalog_dedup(spark, source))
    artist_ids = catalog.build_artist_id_lookup(deduped_tracks)
    [numbering] = artist_ids.agg(catalog.numbering()).first()
    tracks = catalog.build_track_dimension(deduped_tracks, artist_ids)
    return Lakehouse.at(spark, lakehouse).store(
        "bronze_tracks", tracks, F.lit(numbering)
    )


def artist_tier_changes(spark: SparkSession, source: str) -> DataFrame:
    """Detect changes in artists' listener tiers, which reclassify their streams in all reports."""
    return catalog.detect_tier_changes(Landing(spark, source).read("artist_reports"))
