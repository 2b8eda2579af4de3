"""The gold layer: the four tables that reports and the analysis model read.

Count columns named after weeks or regions count chart rows: a track that charts in three regions
for two weeks adds six. ``business.find_multi_region_rising_tracks`` counts distinct regions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import rules
from chartlake.functions.dates import parse_date
from chartlake.functions.numbers import percentage
from chartlake.operators.joins import lookup_join

GENRE_TREND_KEY = ("track_genre", "region", "week_date")
ARTIST_DETAIL_COLUMNS = (
    "artist_id",
    "artist_name",
    "primary_genre",
    "listener_tier",
    "months_since_release",
)

# Per-row inputs to the artist totals. All are additive, so they can be pre-aggregated or retracted.
ADDITIVE_METRICS = {
    "stream_sum": "coalesce(streams, 0)",
    "stream_values": "if(streams IS NULL, 0L, 1L)",
    "rank_sum": "double(rank)",
    "chart_appearances": "1L",
    "weeks_rising": "if(is_rising, 1L, 0L)",
    "weeks_top10": "if(is_top10, 1L, 0L)",
}


def filter_latest_weeks(
    chart: DataFrame, num_weeks: int, date_source: DataFrame | None = None
) -> DataFrame:
    """Filter a bronze chart to its latest ``num_weeks`` valid dates.

    ``date_source`` is an optional, cheaper source of the same dates. Valid date strings sort
    chronologically, so the cutoff applies to the raw column and the scan can skip older row groups.
    """
    week = F.col("week_date")
    is_valid = parse_date(week).isNotNull()
    dates = (chart if date_source is None else date_source).select(week).distinct()
    # Unlike a filter, this is not pushed below the distinct, so each date is parsed only once.
    valid_dates = dates.select(F.when(is_valid, week).alias("week_date"))
    cutoff = (
        valid_dates.orderBy(week.desc_nulls_last())
        .limit(num_weeks)
        .agg(F.min(week))
        .scalar()
    )
    return chart.filter((week >= cutoff) & is_valid)


def contributions(chart: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the ``ADDITIVE_METRICS`` for each silver chart row."""
    return chart.selectExpr(
        *passthrough_cols,
        *(f"{sql} AS {name}" for name, sql in ADDITIVE_METRICS.items()),
    )


def sum_additive_metrics(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys``, summing the ``ADDITIVE_METRICS`` and computing any ``extra_aggs``."""
    sums = (F.expr(f"sum({name}) AS {name}") for name in ADDITIVE_METRICS)
    return df.groupBy(*keys).agg(*sums, *extra_aggs)


def track_totals(chart: DataFrame) -> DataFrame:
    """Aggregate the ``ADDITIVE_METRICS`` and rising-entry metrics per track in a single pass."""
    return sum_additive_metrics(
        contributions(chart, "track_id", "rank", "streams", "is_rising", "is_top10"),
        ["track_id"],
        F.expr("avg(rank) FILTER (WHERE is_rising) AS rising_avg_rank"),
        F.expr("sum(streams) FILTER (WHERE is_rising) AS rising_streams"),
        F.expr("count_if(is_rising AND is_top10) AS rising_top10"),
    )


def compute_performance_metrics(totals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Derive reporting metrics from summed ``ADDITIVE_METRICS``, keeping ``passthrough_cols``."""
    return totals.selectExpr(
        *passthrough_cols,
        "if(stream_values > 0, stream_sum, NULL) AS total_streams",
        "rank_sum / chart_appearances AS avg_chart_rank",
        "chart_appearances",
        "weeks_rising",
        "weeks_top10",
    ).withColumn(
        "momentum_score", percentage(F.col("weeks_rising"), F.col("chart_appearances"))
    )


def build_artist_performance(
    totals_by_track: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Roll up ``track_totals`` into one row of all-time performance per charting artist.

    The chart is aggregated by track before the first join and by artist before the second, so the
    join inputs are catalog-sized and popular tracks cause no skew.
    """
    totals_by_artist = sum_additive_metrics(
        totals_by_track.join(tracks, "track_id"), ["artist_id"]
    )
    return compute_performance_metrics(
        totals_by_artist.join(artists, "artist_id"), *ARTIST_DETAIL_COLUMNS
    )


def build_genre_trends(recent_chart: DataFrame, tracks: DataFrame) -> DataFrame:
    """Aggregate ``recent_chart`` performance by genre, region and week."""
    return (
        lookup_join(recent_chart, tracks, "track_id")
        .groupBy(*GENRE_TREND_KEY)
        .agg(
            F.avg("rank").alias("avg_rank"),
            F.sum("streams").alias("total_streams"),
            F.count("*").alias("charting_tracks"),
            F.count_if("is_rising").alias("rising_tracks"),
        )
    )


def build_weekly_rankings(current_chart: DataFrame, tracks: DataFrame) -> DataFrame:
    """Enrich ``current_chart`` with track details, dropping tracks missing from the catalog."""
    enriched = lookup_join(current_chart, tracks, "track_id")
    return enriched.selectExpr(*schemas.GOLD["gold_weekly_rankings"])


def build_track_artist_lookup(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Map ``track_id`` to ``artist_id`` for tracks whose artist exists in ``artists``."""
    return lookup_join(
        tracks.select("track_id", "artist_id"), artists, "artist_id", "left_semi"
    )


def find_comeback_candidates(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Join danceable tracks to their artists, keeping artists with no release in the past year."""
    return lookup_join(
        tracks.filter(rules.IS_DANCEABLE),
        artists.filter(rules.IS_INACTIVE),
        "artist_id",
    )


def rising_tracks(
    totals_by_track: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return rising-entry metrics for comeback candidates that meet ``MIN_RISING_ENTRIES``."""
    rising_metrics = totals_by_track.filter(
        F.col("weeks_rising") >= rules.MIN_RISING_ENTRIES
    ).selectExpr(
        "track_id",
        "weeks_rising AS regions_charting",
        "rising_avg_rank AS avg_rank",
        "rising_streams AS total_streams",
        "rising_top10 AS top10_regions",
    )
    enriched = rising_metrics.join(
        find_comeback_candidates(tracks, artists), "track_id"
    )
    return enriched.selectExpr(*schemas.GOLD["gold_rising_tracks"])
