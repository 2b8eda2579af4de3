"""Catalog exploration jobs: weighted sampling, audio similarity and collaboration graphs."""

from __future__ import annotations

from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators.sampling import (
    sample_with_replacement,
    sample_without_replacement,
)
from chartlake.plans import catalog, collaboration, sound
from chartlake.plans.layers import Layers, Options
from chartlake.session import run_concurrently
from chartlake.sources.landing import Landing


def weighted_sample_per_group(
    spark: SparkSession,
    source: str,
    *,
    size: int = 50,
    seed: int = 42,
    **options: Unpack[Options],
) -> DataFrame:
    """Draw different tracks per genre, popular ones more likely, as for a varied playlist."""
    tracks = Layers(spark, source, **options)["bronze_tracks"]
    sampled_tracks = sample_without_replacement(
        tracks,
        key="track_id",
        weight="popularity",
        groups=["track_genre"],
        size=size,
        seed=seed,
    )
    return sampled_tracks.select("track_genre", "draw_no", "track_id", "popularity")


def weighted_draws_with_replacement(
    spark: SparkSession,
    source: str,
    *,
    draws: int = 2000,
    seed: int = 42,
    **options: Unpack[Options],
) -> DataFrame:
    """Sample tracks and regions independently with replacement, e.g. for a listener panel.

    Tracks are weighted by popularity and regions by audience.
    """
    layers = Layers(spark, source, **options)

    def sample_table(table: str, key_col: str, weight_col: str) -> DataFrame:
        return sample_with_replacement(
            layers[table], key_col, weight_col, draws, seed=f"{seed} {key_col}"
        )

    tracks, regions = run_concurrently(
        spark,
        [
            partial(sample_table, "bronze_tracks", "track_id", "popularity"),
            partial(sample_table, "markets", "region", "audience_weight"),
        ],
    )
    tracks = tracks.withColumnRenamed("probability", "track_probability")
    return tracks.join(regions.drop("probability"), "draw_no")


def similar_tracks_approx(
    spark: SparkSession, source: str, *, count: int = 5, **options: Unpack[Options]
) -> DataFrame:
    """Find each track's approximate nearest neighbors by audio features."""
    return sound.find_similar_tracks(
        Layers(spark, source, **options)["bronze_tracks"], count
    )


def audio_mood_clusters(
    spark: SparkSession,
    source: str,
    *,
    count: int = 4,
    seed: int = 42,
    **options: Unpack[Options],
) -> DataFrame:
    """Cluster tracks by audio features for comparison with the rule-based mood labels."""
    return sound.cluster_tracks(
        Layers(spark, source, **options)["silver_tracks"], count, seed
    )


def genre_classifier(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Predict a genre from audio features alone for each exported track that is not yet stored."""
    layers = Layers(spark, source, **options)
    existing_tracks = layers["bronze_tracks"]
    return sound.predict_genres(
        existing_tracks, catalog.find_new_tracks(layers["raw_tracks"], existing_tracks)
    )


def credited_artist_streams(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Attribute chart streams to lead and featured artists; gold totals cover only lead artists."""
    layers = Layers(spark, source, **options)
    deduped_tracks = catalog.deduplicate_tracks(layers["raw_tracks"])
    return collaboration.aggregate_streams_by_role(
        deduped_tracks, layers["bronze_chart_history"]
    )


def collaboration_components(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components of the graph of artists linked by shared credits."""
    return collaboration.find_artist_components(
        Landing(spark, source).read("raw_tracks")
    )


def collaboration_influence(
    spark: SparkSession, source: str, *, damping: float = 0.85
) -> DataFrame:
    """Compute each artist's centrality in the graph of shared credits."""
    return collaboration.influence(Landing(spark, source).read("raw_tracks"), damping)
