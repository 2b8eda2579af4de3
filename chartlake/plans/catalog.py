"""Build the artist and track dimensions from the catalog export and audience reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import rules
from chartlake.functions.dates import utc_date
from chartlake.functions.text import (
    split_artist_credits,
    format_artist_id,
    extract_lead_artist,
    strip,
)
from chartlake.operators.joins import lookup_join, anti_join_aggregated
from chartlake.operators.ranking import (
    first_per_key,
    with_global_row_number,
    with_row_number_single_partition,
)
from chartlake.operators.staging import materialize

# Artist dimension columns sourced from audience reports.
AUDIENCE_COLUMNS = (
    "monthly_listeners",
    "followers",
    "latest_release_year",
    "latest_release_month",
)


def deduplicate_tracks(export: DataFrame) -> DataFrame:
    """Return one row per track from an export that lists each track once per genre.

    Keeps the entire row with the highest popularity, breaking ties by earliest export row.
    """
    return first_per_key(
        export, ["track_id"], [F.desc_nulls_last("popularity"), "row_no"]
    )


def find_new_tracks(export: DataFrame, existing_tracks: DataFrame) -> DataFrame:
    """Return the deduplicated export tracks that are not in ``existing_tracks``."""
    return anti_join_aggregated(
        deduplicate_tracks(export), existing_tracks, ["track_id"]
    )


def get_most_popular_tracks(
    export: DataFrame, n: int, observation: Observation | None = None
) -> DataFrame:
    """Return the ``n`` most popular deduplicated tracks, with their ``position``.

    Only the three columns needed for ranking are shuffled; the rest are joined back afterwards.
    ``observation`` records the distinct track count before the limit, as ``tracks``.
    """
    tracks = deduplicate_tracks(export.select("row_no", "track_id", "popularity"))
    if observation is not None:
        tracks = tracks.observe(observation, F.count("*").alias("tracks"))
    order_by = [F.desc("popularity"), F.col("row_no")]
    top_tracks = tracks.filter("popularity IS NOT NULL").orderBy(*order_by).limit(n)
    ranked = with_row_number_single_partition(top_tracks, order_by).select(
        "row_no", "position"
    )
    return export.join(materialize(ranked), "row_no").select(
        "position", *schemas.CATALOG_RECORD
    )


def credits(catalog: DataFrame) -> DataFrame:
    """Explode artist credits into one row each, with ``artist_name`` and 1-based ``credit_no``."""
    exploded = F.posexplode(split_artist_credits("artists")).alias(
        "credit_no", "artist_name"
    )
    return catalog.select("*", exploded).withColumn(
        "credit_no", F.expr("credit_no + 1L")
    )


def get_latest_reports(reports: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest audience metrics per trimmed ``artist_name`` and ``extra_keys``."""
    keys = ["artist_name", *extra_keys]
    cleaned = reports.withColumn("artist_name", strip("artist_name")).dropna(
        subset=["artist_name"]
    )
    latest = first_per_key(cleaned, keys, [F.desc("reported_at"), F.desc("report_id")])
    estimate = F.col("listener_estimate")
    listeners = F.when(
        estimate < rules.MIN_MONTHLY_LISTENERS, rules.MIN_MONTHLY_LISTENERS
    )
    listeners = listeners.otherwise(estimate.try_cast("bigint"))
    return latest.withColumn("monthly_listeners", listeners).select(
        *keys, *AUDIENCE_COLUMNS
    )


def detect_tier_changes(reports: DataFrame) -> DataFrame:
    """Find the UTC dates on which the day's latest listener estimate changes an artist's tier.

    Reports are first deduplicated to one per artist and day, which bounds each window partition.
    """
    estimates = reports.filter("listener_estimate IS NOT NULL")
    dated_estimates = estimates.withColumn("report_date", utc_date("reported_at"))
    artist_window = Window.partitionBy("artist_name").orderBy("report_date")
    return (
        get_latest_reports(dated_estimates, "report_date")
        .select("artist_name", "report_date", "monthly_listeners")
        .withColumn("listener_tier", F.expr(rules.LISTENER_TIER))
        .withColumn("previous_tier", F.lag("listener_tier").over(artist_window))
        .filter("artist_name != '' AND listener_tier != previous_tier")
    )


def with_artist_ids(artists: DataFrame) -> DataFrame:
    """Assign sequential artist ids in name order. Expects ``artist_name`` to be unique."""
    numbered = with_global_row_number(artists, ["artist_name"])
    return numbered.withColumn("artist_id", format_artist_id(F.col("position"))).drop(
        "position"
    )


def build_artist_id_lookup(catalog: DataFrame) -> DataFrame:
    """Build only the ``artist_name`` and ``artist_id`` columns of ``build_artist_dimension``."""
    return with_artist_ids(credits(catalog).select("artist_name").distinct())


def numbering() -> Column:
    """Return an aggregate that fingerprints the id-to-name mapping from ``with_artist_ids``."""
    digest = F.bit_xor(F.xxhash64("artist_id", "artist_name"))
    return F.concat_ws(" ", F.lit("catalog"), F.hex(digest))


def build_artist_dimension(catalog: DataFrame, reports: DataFrame) -> DataFrame:
    """Build one row per credited artist: most common genre, mean popularity and latest audience."""
    by_genre = (
        credits(catalog)
        .groupBy("artist_name", "track_genre")
        .agg(
            F.count("track_genre").alias("credits"),
            F.sum("popularity").alias("popularity"),
            F.count("popularity").alias("rated"),
        )
    )
    # A null genre has a credit count of zero, so it is selected only if there is no other genre.
    profiles = by_genre.groupBy("artist_name").agg(
        F.expr("min_by(track_genre, struct(-credits, track_genre)) AS primary_genre"),
        F.expr("try_divide(sum(popularity), sum(rated)) AS avg_popularity"),
    )
    artists = with_artist_ids(
        profiles.join(get_latest_reports(reports), "artist_name", "left")
    )
    return artists.withColumn("is_verified", F.expr(rules.IS_VERIFIED)).select(
        *schemas.ARTIST
    )


def build_track_dimension(catalog: DataFrame, artists: DataFrame) -> DataFrame:
    """Build one row per track, with its lead artist and their id if found in ``artists``."""
    artist_ids = artists.selectExpr("artist_name AS primary_artist", "artist_id")
    tracks = catalog.withColumn("primary_artist", extract_lead_artist("artists"))
    return lookup_join(tracks, artist_ids, "primary_artist", "left").select(
        *schemas.TRACK
    )
