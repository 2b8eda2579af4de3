"""Artist collaboration analysis: streams by role, connected components and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.numbers import sum_or_zero
from chartlake.functions.text import split_artist_credits
from chartlake.operators import graph
from chartlake.operators.joins import lookup_join
from chartlake.operators.staging import materialize
from chartlake.session import run_concurrently


def aggregate_streams_by_role(catalog: DataFrame, chart: DataFrame) -> DataFrame:
    """Aggregate each artist's charting tracks and their full streams, by lead and guest role."""
    track_streams = chart.groupBy("track_id").agg(F.sum("streams").alias("streams"))
    artist_credits = (
        catalog.select("track_id", split_artist_credits("artists").alias("names"))
        .join(track_streams, "track_id")
        .selectExpr("streams", "names[0] AS lead", "array_distinct(names) AS names")
        .select("streams", "lead", F.explode("names").alias("artist_name"))
        .filter("artist_name != ''")
    )
    is_lead = F.col("artist_name") == F.col("lead")
    return artist_credits.groupBy("artist_name").agg(
        F.count_if(is_lead).alias("lead_tracks"),
        F.count_if(~is_lead).alias("guest_tracks"),
        sum_or_zero(F.when(is_lead, F.col("streams"))).alias("lead_streams"),
        sum_or_zero(F.when(~is_lead, F.col("streams"))).alias("guest_streams"),
    )


def find_artist_components(export: DataFrame) -> DataFrame:
    """Return each artist's degree, connected component (labelled by minimum name) and its size."""
    track_artists = _extract_track_artists(export)
    components, degrees = run_concurrently(
        export.sparkSession,
        [
            lambda: materialize(graph.connected_components(track_artists)),
            lambda: materialize(graph.count_neighbours(track_artists)),
        ],
    )
    component_stats = components.groupBy("component").agg(
        F.min("member").alias("circle"), F.count("*").alias("circle_size")
    )
    members = components.join(degrees, "member", "left").fillna(0, "partners")
    return lookup_join(members, component_stats, "component").selectExpr(
        "member AS artist_name", "circle", "circle_size", "partners AS collaborators"
    )


def influence(export: DataFrame, damping: float) -> DataFrame:
    """Compute each artist's PageRank, with edges weighted by the number of shared tracks."""
    return graph.page_rank(_extract_track_artists(export), damping).toDF(
        "artist_name", "influence"
    )


def _extract_track_artists(export: DataFrame) -> DataFrame:
    """Return each export row's non-empty artist names as ``members`` and track id as ``scope``."""
    artist_names = F.array_remove(split_artist_credits("artists"), "")
    return export.select(
        F.col("track_id").alias("scope"), artist_names.alias("members")
    )
