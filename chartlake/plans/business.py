"""Recurring business reports on trends, inactivity, danceability, popularity and top genres."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions import rules
from chartlake.functions.dates import DAYS_PER_WEEK
from chartlake.functions.numbers import percentage, sum_or_zero
from chartlake.operators.joins import lookup_join, union_all
from chartlake.operators.ranking import exact_quantile, quantile_threshold_per_group
from chartlake.operators.staging import materialize
from chartlake.plans import gold
from chartlake.plans.markets import filter_to_markets


def trending_entries(rankings: DataFrame, performance: DataFrame) -> DataFrame:
    """Return current chart entries that are rising or whose lead artist has strong momentum.

    Joins on artist name. Artists sharing a name use the highest score, to avoid duplicate entries.
    """
    momentum = performance.groupBy(F.col("artist_name").alias("primary_artist")).agg(
        F.max("momentum_score").alias("momentum_score")
    )
    entries = rankings.select(
        "region", "rank", "track_id", "track_name", "primary_artist", "is_rising"
    )
    return lookup_join(entries, momentum, "primary_artist", "left").filter(
        rules.IS_TRENDING
    )


def inactive_artists(
    chart: DataFrame, recent_streams: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return charting artists without a recent release, with their chart streams and live plays."""
    chart_totals = chart.groupBy("track_id").agg(
        F.lit(True).alias("charted"),
        F.sum("streams").alias("streams"),
        F.max("week_date").alias("week_date"),
    )
    play_counts = recent_streams.groupBy("track_id").agg(F.count("*").alias("plays"))
    activity = (
        chart_totals.unionByName(play_counts, allowMissingColumns=True)
        .join(tracks, "track_id")
        .groupBy("artist_id")
        .agg(
            F.bool_or("charted").alias("charted"),
            F.sum("streams").alias("total_streams"),
            F.max("week_date").alias("last_chart_week"),
            sum_or_zero("plays").alias("recent_live_streams"),
        )
        .filter("charted")
        .drop("charted")
    )
    inactive = artists.filter(rules.IS_INACTIVE)
    return inactive.select("artist_id", "artist_name", "months_since_release").join(
        activity, "artist_id"
    )


def danceable_share(chart: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute danceable entry counts and stream share for each regional weekly chart."""
    track_flags = tracks.selectExpr("track_id", f"{rules.IS_DANCEABLE} AS is_danceable")
    return (
        lookup_join(chart.filter("week_date IS NOT NULL"), track_flags, "track_id")
        .groupBy("region", "week_date")
        .agg(
            F.count("*").alias("entries"),
            F.count_if("is_danceable").alias("danceable_entries"),
            sum_or_zero("streams").alias("total_streams"),
            sum_or_zero(F.expr("if(is_danceable, streams, 0)")).alias(
                "danceable_streams"
            ),
        )
        .withColumn(
            "danceable_share", F.try_divide("danceable_streams", "total_streams")
        )
    )


def popular_artists(
    performance: DataFrame, quantile: float = rules.POPULAR_QUANTILE
) -> DataFrame:
    """Return artists whose total streams are at or above the exact ``quantile`` across artists."""
    totals = materialize(
        performance.select("artist_id", "artist_name", "total_streams")
    )
    threshold = exact_quantile(totals, "total_streams", quantile).scalar()
    return totals.withColumn("threshold", threshold).filter(
        "total_streams >= threshold"
    )


def dominant_genres(recent_chart: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each region's top genre by streams and by mean rank, with the weeks covered.

    Rank is averaged over chart rows, as a mean of weekly means would overweight sparse weeks.
    """
    by_genre = (
        lookup_join(recent_chart, tracks.filter("track_genre IS NOT NULL"), "track_id")
        .groupBy("region", "track_genre")
        .agg(
            sum_or_zero("streams").alias("streams"),
            F.avg("rank").alias("avg_rank"),
            F.min("week_date").alias("first_week"),
            F.max("week_date").alias("last_week"),
        )
    )
    return by_genre.groupBy("region").agg(
        F.expr("min_by(track_genre, struct(-streams, track_genre))").alias(
            "genre_by_streams"
        ),
        F.max("streams").alias("top_streams"),
        F.expr("min_by(track_genre, struct(avg_rank, track_genre))").alias(
            "genre_by_rank"
        ),
        F.min("avg_rank").alias("best_avg_rank"),
        F.min("first_week").alias("first_week"),
        F.max("last_week").alias("last_week"),
    )


def find_multi_region_rising_tracks(
    recent_chart: DataFrame, tracks: DataFrame, artists: DataFrame, markets: DataFrame
) -> DataFrame:
    """Find danceable tracks by inactive artists that are rising in multiple covered regions."""
    by_region = (
        filter_to_markets(recent_chart.filter("is_rising"), markets)
        .groupBy("track_id", "region")
        .agg(
            F.bool_or("is_top10").alias("is_top10"),
            F.expr("sum(double(rank))").alias("rank_sum"),
            F.count("*").alias("entries"),
            F.sum("streams").alias("streams"),
        )
    )
    metrics = {
        "distinct_regions": F.count("*"),
        "distinct_top10_regions": F.count_if("is_top10"),
        "avg_rank": F.sum("rank_sum") / F.sum("entries"),
        "total_streams": F.sum("streams"),
    }
    return (
        by_region.groupBy("track_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .filter(F.col("distinct_regions") >= rules.MIN_RISING_ENTRIES)
        .join(gold.find_comeback_candidates(tracks, artists), "track_id")
        .select("track_id", "track_name", "artist_name", *metrics)
    )


def build_region_briefings(
    markets: DataFrame,
    top_genres: DataFrame,
    trending: DataFrame,
    recent_streams: DataFrame,
    end_date: date,
) -> DataFrame:
    """Build one row per market with its key chart and live metrics and the periods they cover."""
    genre_summary = top_genres.selectExpr(
        "region", "first_week", "last_week", "genre_by_streams AS dominant_genre"
    )
    chart_summary = trending.groupBy("region").agg(
        F.count("*").alias("trending_entries"),
        F.expr("min_by(track_id, struct(rank, track_id))").alias(
            "top_trending_track_id"
        ),
    )
    by_track = recent_streams.groupBy("region", "track_id").count()
    live_summary = by_track.groupBy("region").agg(
        F.sum("count").alias("live_streams"),
        F.expr("min_by(track_id, struct(-count, track_id))").alias("top_live_track_id"),
    )
    start_date = end_date - timedelta(days=DAYS_PER_WEEK - 1)
    return (
        markets.select("region")
        .join(genre_summary, "region", "left")
        .join(chart_summary, "region", "left")
        .withColumns(
            {"first_live_day": F.lit(start_date), "last_live_day": F.lit(end_date)}
        )
        .join(live_summary, "region", "left")
        .fillna(0, ["trending_entries", "live_streams"])
    )


def with_current_chart_counts(
    performance: DataFrame, rising: DataFrame, rankings: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Add the ``rising_tracks`` and ``current_entries`` counts for each artist."""
    sources = {"rising_tracks": rising, "current_entries": rankings}
    indicators = union_all(
        df.selectExpr("track_id", f"1L AS {name}") for name, df in sources.items()
    )
    sum_exprs = [F.sum(name).alias(name) for name in sources]
    track_counts = (
        indicators.groupBy("track_id").agg(*sum_exprs).join(tracks, "track_id")
    )
    artist_counts = track_counts.groupBy("artist_id").agg(*sum_exprs)
    return performance.join(artist_counts, "artist_id", "left").fillna(0, list(sources))


def build_scorecards(
    entries: DataFrame, events: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Build chart metrics, live metrics and business rule flags per region and artist."""
    keys = ["region", "track_id"]
    metric_cols = [*gold.ADDITIVE_METRICS, "live_streams"]
    plays = events.filter(rules.IS_STREAM).select("event_id", *keys).distinct()
    by_track = union_all(
        [
            gold.sum_additive_metrics(gold.contributions(entries, *keys), keys),
            plays.groupBy(*keys).agg(F.count("*").alias("live_streams")),
        ]
    )
    by_artist = (
        lookup_join(by_track, tracks.select("track_id", "artist_id"), "track_id")
        .groupBy("region", "artist_id")
        .agg(*(sum_or_zero(name).alias(name) for name in metric_cols))
    )
    momentum = percentage(F.col("weeks_rising"), F.nullifzero("chart_appearances"))
    scorecards = materialize(
        lookup_join(by_artist, artists, "artist_id").select(
            *("region", "artist_id", "artist_name"),
            F.col("chart_appearances").alias("chart_entries"),
            F.expr("if(stream_values > 0, stream_sum, NULL) AS total_streams"),
            momentum.alias("momentum_score"),
            *("live_streams", "months_since_release"),
        )
    )
    thresholds = quantile_threshold_per_group(
        scorecards, ["region"], "total_streams", rules.POPULAR_QUANTILE
    )
    return lookup_join(scorecards, thresholds, "region", "left").selectExpr(
        *scorecards.drop("months_since_release").columns,
        f"({rules.HAS_MOMENTUM}) IS TRUE AS is_trending",
        "(total_streams >= threshold) IS TRUE AS is_popular",
        f"({rules.IS_INACTIVE}) IS TRUE AS is_inactive",
    )
