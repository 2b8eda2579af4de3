"""Chart trends over time for tracks, genres, artists and regions.

Window partitions hold one row per week or per genre, so they do not grow with the chart row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import rules
from chartlake.functions.dates import DAYS_PER_WEEK, utc_date
from chartlake.functions.numbers import percentage, sum_or_zero
from chartlake.operators.joins import lookup_join
from chartlake.operators.ranking import top_n_per_group
from chartlake.operators.staging import materialize
from chartlake.plans import gold
from chartlake.plans.markets import filter_to_markets, build_market_pairs


def value_at_week_offset(weeks: int, column: str, *partition_cols: str) -> Column:
    """Return ``column`` exactly ``weeks`` later (earlier if negative), or null if no row exists.

    ``week_date`` must be unique within each window partition.
    """
    days = weeks * DAYS_PER_WEEK
    window = Window.partitionBy(*partition_cols).orderBy(F.unix_date("week_date"))
    return F.max(column).over(window.rangeBetween(days, days))


def deduplicate_weekly_entries(chart: DataFrame) -> DataFrame:
    """Keep one row per region, track and non-null week, by best rank and then most streams."""
    best_entry = F.expr("max(struct(-rank AS merit, streams))")
    return (
        chart.filter("week_date IS NOT NULL")
        .groupBy("region", "week_date", "track_id")
        .agg(
            (-best_entry["merit"]).alias("rank"), best_entry["streams"].alias("streams")
        )
    )


def compare_week_over_week(chart: DataFrame) -> DataFrame:
    """Compare each entry's rank and streams with the same track's exactly one week earlier."""
    previous_week_cols = {
        "previous_rank": value_at_week_offset(-1, "rank", "region", "track_id"),
        "previous_streams": value_at_week_offset(-1, "streams", "region", "track_id"),
    }
    return (
        deduplicate_weekly_entries(chart)
        .withColumns(previous_week_cols)
        .selectExpr(
            "*",
            "previous_rank - rank AS rank_gain",
            "streams - previous_streams AS streams_change",
        )
    )


def runs(chart: DataFrame) -> DataFrame:
    """Summarize each track's streaks of consecutive chart weeks per region (Monday dates only)."""
    track_window = Window.partitionBy("region", "track_id").orderBy("week_date")
    gap_days = F.datediff("week_date", F.lag("week_date").over(track_window))
    return (
        deduplicate_weekly_entries(chart.filter("weekday(week_date) = 0"))
        .withColumn("starts_run", ~gap_days.eqNullSafe(DAYS_PER_WEEK))
        .withColumn("run_no", F.count_if("starts_run").over(track_window))
        .groupBy("region", "track_id", "run_no")
        .agg(
            F.min("week_date").alias("first_week"),
            F.max("week_date").alias("last_week"),
            F.count("*").alias("weeks"),
            F.min("rank").alias("peak_rank"),
            F.expr("min_by(week_date, struct(rank, week_date))").alias("peak_week"),
            sum_or_zero("streams").alias("total_streams"),
        )
    )


def compute_genre_shares(chart: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute each genre's stream share and rank per region and week, with prior-week values."""
    totals = (
        lookup_join(chart.filter("week_date IS NOT NULL"), tracks, "track_id")
        .groupBy("region", "week_date", "track_genre")
        .agg(sum_or_zero("streams").alias("total_streams"))
    )
    chart_window = Window.partitionBy("region", "week_date")
    metrics = {
        "share": F.try_divide(
            "total_streams", F.sum("total_streams").over(chart_window)
        ),
        "genre_rank": F.rank()
        .over(chart_window.orderBy(F.desc("total_streams")))
        .cast("bigint"),
    }
    previous_week_cols = {
        f"previous_{name}": value_at_week_offset(-1, name, "region", "track_genre")
        for name in metrics
    }
    return totals.withColumns(metrics).withColumns(previous_week_cols)


def compute_rolling_momentum(
    chart: DataFrame,
    tracks: DataFrame,
    artists: DataFrame,
    weeks: int = rules.TREND_WEEKS,
) -> DataFrame:
    """Compute totals and momentum per artist over the ``weeks`` ending on each chart date."""
    metrics = {
        "chart_appearances": F.count("*"),
        "rising_rows": F.count_if("is_rising"),
        "total_streams": sum_or_zero("streams"),
    }
    weekly = (
        lookup_join(
            chart.filter("week_date IS NOT NULL"),
            gold.build_track_artist_lookup(tracks, artists),
            "track_id",
        )
        .groupBy("artist_id", "week_date")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    rolling_window = (
        Window.partitionBy("artist_id")
        .orderBy(F.unix_date("week_date"))
        .rangeBetween(1 - weeks * DAYS_PER_WEEK, 0)
    )
    return weekly.withColumns(
        {name: F.sum(name).over(rolling_window) for name in metrics}
    ).withColumn(
        "momentum_score", percentage(F.col("rising_rows"), F.col("chart_appearances"))
    )


def count_distinct_weeks(
    chart: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count the distinct weeks each artist charted, rose or reached the top ten in any region."""
    weekly = (
        lookup_join(chart.filter("week_date IS NOT NULL"), tracks, "track_id")
        .groupBy("artist_id", _week_start("week_date"))
        .agg(
            F.bool_or("is_rising").alias("is_rising"),
            F.bool_or("is_top10").alias("is_top10"),
        )
    )
    by_artist = weekly.groupBy("artist_id").agg(
        F.count("*").alias("chart_weeks"),
        F.count_if("is_rising").alias("rising_weeks"),
        F.count_if("is_top10").alias("top10_weeks"),
        F.min("week_date").alias("first_week"),
        F.max("week_date").alias("last_week"),
    )
    return artists.select("artist_id", "artist_name").join(by_artist, "artist_id")


def compute_region_overlap(chart: DataFrame, markets: DataFrame) -> DataFrame:
    """Count the tracks each pair of markets shares and how many charted first in each market.

    The chart is aggregated to one debut date per track and market before the self-join.
    """
    debuts = materialize(
        filter_to_markets(chart.filter("week_date IS NOT NULL"), markets)
        .groupBy("track_id", "region")
        .agg(F.min("week_date").alias("debut"))
    )
    track_counts = debuts.groupBy("region").count()
    shared_counts = (
        debuts.toDF("track_id", "region_a", "debut_a")
        .join(debuts.toDF("track_id", "region_b", "debut_b"), "track_id")
        .filter("region_a < region_b")
        .groupBy("region_a", "region_b")
        .agg(
            F.expr("count(*) AS shared_tracks"),
            F.expr("count_if(debut_a < debut_b) AS a_first"),
            F.expr("count_if(debut_b < debut_a) AS b_first"),
        )
    )
    return (
        build_market_pairs(markets)
        .join(shared_counts, ["region_a", "region_b"], "left")
        .join(track_counts.toDF("region_a", "tracks_a"), "region_a", "left")
        .join(track_counts.toDF("region_b", "tracks_b"), "region_b", "left")
        .fillna(0)
        .selectExpr(
            *("region_a", "region_b", "shared_tracks"),
            "try_divide(shared_tracks, tracks_a + tracks_b - shared_tracks) AS overlap",
            *("a_first", "b_first"),
        )
    )


def compile_charts(play_counts: DataFrame, markets: DataFrame, top_n: int) -> DataFrame:
    """Rank each covered region's weekly ``top_n`` tracks from deduplicated silver play counts."""
    totals = (
        filter_to_markets(play_counts, markets)
        .select("event_id", "region", "track_id", "event_date", "stream_count")
        .dropna(subset=["event_date", "stream_count"])
        .distinct()
        .groupBy("region", _week_start("event_date"), "track_id")
        .agg(F.sum("stream_count").alias("streams"))
    )
    order_by = [F.desc("streams"), "track_id"]
    ranked = top_n_per_group(totals, ["region", "week_date"], order_by, top_n, "rank")
    return ranked.select("region", "week_date", "rank", "track_id", "streams")


def build_charts_from_streams(
    events: DataFrame, markets: DataFrame, top_n: int
) -> DataFrame:
    """Build weekly charts with trend labels from player events, in the bronze chart schema."""
    streams = events.filter(rules.IS_STREAM).withColumns(
        {"event_date": utc_date("event_timestamp"), "stream_count": F.lit(1)}
    )
    bronze_cols = {
        "trend": F.expr(rules.EXPECTED_TREND),
        "week_date": F.expr("string(week_date)"),
    }
    return (
        compile_charts(streams, markets, top_n)
        .withColumn(
            "previous_rank", value_at_week_offset(-1, "rank", "region", "track_id")
        )
        .withColumns(bronze_cols)
        .select(*schemas.CHART_ENTRY)
    )


def _week_start(date_col: str) -> Column:
    return F.trunc(date_col, "week").alias("week_date")
