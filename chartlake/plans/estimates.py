"""Approximate metrics that shuffle a fixed-size, mergeable sketch per group instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions import rules
from chartlake.functions.dates import enclosing_periods, utc_date
from chartlake.operators.joins import lookup_join
from chartlake.operators.staging import materialize
from chartlake.plans import gold
from chartlake.plans.markets import filter_to_markets

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# HyperLogLog sketches with 2 ** 13 registers have a standard error of about 1.2%.
DISTINCT_SKETCH_BITS = 13


def estimate_popularity_thresholds(
    chart: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Estimate each region's top-quartile threshold, with an exact count of artists meeting it."""
    by_track = (
        chart.filter("streams IS NOT NULL")
        .groupBy("region", "track_id")
        .agg(F.sum("streams").alias("streams"))
    )
    totals = materialize(
        lookup_join(
            by_track, gold.build_track_artist_lookup(tracks, artists), "track_id"
        )
        .groupBy("region", "artist_id")
        .agg(F.sum("streams").alias("streams"))
        .drop("artist_id")
    )
    estimate = F.percentile_approx("streams", rules.POPULAR_QUANTILE, QUANTILE_ACCURACY)
    # The sketch depends on input order. Materialize so retried tasks see the same thresholds.
    thresholds = materialize(totals.groupBy("region").agg(estimate.alias("threshold")))
    return (
        lookup_join(totals, thresholds, "region")
        .groupBy("region")
        .agg(
            F.count("*").alias("artists"),
            F.max("threshold").alias("threshold"),
            F.expr("count_if(streams >= threshold)").alias("popular_artists"),
        )
    )


def distinct_tracks(events: DataFrame) -> DataFrame:
    """Per region and day, month, quarter and year: events, and about how many different tracks.

    The events are sketched per day once; longer periods merge the daily sketches.
    """
    daily_sketches = events.groupBy(
        "region", utc_date("event_timestamp").alias("day")
    ).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("track_id", DISTINCT_SKETCH_BITS).alias("tracks"),
    )
    return (
        daily_sketches.select("*", F.inline(enclosing_periods(F.col("day"))))
        .groupBy("region", "level", "period_start")
        .agg(
            F.sum("events").alias("total_events"),
            F.hll_sketch_estimate(F.hll_union_agg("tracks")).alias("distinct_tracks"),
        )
    )


def estimate_duration_quartiles(events: DataFrame) -> DataFrame:
    """Count streams with a duration and estimate duration quartiles per region and platform."""
    quartiles = F.percentile_approx(
        "stream_duration_sec", [0.25, 0.5, 0.75], QUANTILE_ACCURACY
    )
    return (
        events.filter(f"{rules.IS_STREAM} AND stream_duration_sec IS NOT NULL")
        .groupBy("region", "platform")
        .agg(F.count("*").alias("streams"), quartiles.alias("q"))
        .selectExpr(
            "region", "platform", "streams", "q[0] AS p25", "q[1] AS p50", "q[2] AS p75"
        )
    )


def find_heavy_hitter_tracks(
    events: DataFrame, markets: DataFrame, min_share: float
) -> DataFrame:
    """Find tracks with at least ``min_share`` of a covered region's streams, with estimated counts.

    The frequent-items sketch is sized to keep the error below 10% of ``min_share``. A cutoff at
    90% of that share therefore gives no false negatives, and no false positives below 80% of it.
    """
    max_error = min_share / 10
    cutoff = min_share * 9 / 10
    max_candidates = math.ceil(1 / (cutoff - max_error))
    max_items_tracked = math.ceil(4 / max_error)
    frequent_items = F.expr(
        f"approx_top_k(track_id, {max_candidates}, {max_items_tracked})"
    )
    return (
        filter_to_markets(events.filter(rules.IS_STREAM), markets)
        .groupBy("region")
        .agg(F.count("*").alias("region_streams"), frequent_items.alias("frequent"))
        .selectExpr(
            "region",
            "inline(frequent) AS (track_id, estimated_streams)",
            "region_streams",
        )
        .filter(F.col("estimated_streams") >= F.col("region_streams") * cutoff)
    )
