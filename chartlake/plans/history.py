"""Point-in-time snapshots of the gold tables for each past chart Monday, in one pass per table.

Nothing is recomputed per run date: weekly totals are summed cumulatively, then forward-filled
across the run dates they are valid for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import rules
from chartlake.operators.joins import lookup_join
from chartlake.operators.ranking import with_global_row_number, with_running_total
from chartlake.operators.staging import materialize
from chartlake.plans import gold, silver

# Summary aggregates for each snapshot table, computed per run date.
_SUMMARY_METRICS = {
    "gold_artist_performance_history": (
        "count(*) AS charting_artists",
        "sum(total_streams) AS total_streams",
        "double(sum(momentum_score::DECIMAL(4, 1))) / count(*) AS avg_momentum_score",
        f"count_if({rules.IS_INACTIVE}) AS inactive_artists",
    ),
    "gold_rising_tracks_history": (
        "count(*) AS rising_tracks_count",
        "sum(total_streams) AS rising_streams",
    ),
    "gold_weekly_rankings_history": (
        "count(*) AS ranking_rows",
        "count_if(is_top10) AS top_10_tracks",
    ),
    "gold_genre_trends_history": (
        "count(*) AS genre_trend_rows",
        "sum(total_streams) AS genre_streams",
    ),
}


class GoldHistory:
    """Builds gold snapshots per ``run_date`` from silver tables, excluding undated chart rows."""

    def __init__(self, chart: DataFrame, tracks: DataFrame, artists: DataFrame) -> None:
        self._chart = chart.filter("week_date IS NOT NULL")
        self._tracks, self._artists = tracks, artists
        self._days = _index_chart_dates(self._chart)
        self._runs = self._days.filter("is_run").withColumnRenamed(
            "week_date", "run_date"
        )

    def snapshots(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each table in ``schemas.GOLD_HISTORY``, keyed by table name."""
        return {
            "gold_artist_performance_history": self._artist_performance(),
            "gold_genre_trends_history": self._genre_trends(),
            "gold_weekly_rankings_history": self._weekly_rankings(),
            "gold_rising_tracks_history": self._rising_tracks(),
        }

    def headlines(self, read_table: Callable[[str], DataFrame]) -> DataFrame:
        """Summarize the snapshots loaded by ``read_table`` into one row per run date."""
        report = self._runs.select("run_date")
        for table, metric_exprs in _SUMMARY_METRICS.items():
            summary = (
                read_table(table).groupBy("run_date").agg(*map(F.expr, metric_exprs))
            )
            report = report.join(summary, "run_date", "left")
        return report.fillna(
            0, [name for name, dtype in report.dtypes if dtype == "bigint"]
        )

    def _artist_performance(self) -> DataFrame:
        keys = ["track_id", "week_date"]
        weekly_totals = gold.sum_additive_metrics(
            gold.contributions(self._chart, *keys), keys
        )
        with_artist_id = lookup_join(
            weekly_totals, self._tracks.select("track_id", "artist_id"), "track_id"
        )
        totals = self._totals_to_date(with_artist_id.drop("track_id"), "artist_id")
        enriched = _with_months_since_release(totals.join(self._artists, "artist_id"))
        return gold.compute_performance_metrics(
            enriched, "run_date", *gold.ARTIST_DETAIL_COLUMNS
        )

    def _rising_tracks(self) -> DataFrame:
        rising_entries = gold.contributions(
            self._chart.filter("is_rising"), "track_id", "week_date"
        )
        danceable_tracks = self._tracks.filter(rules.IS_DANCEABLE)
        candidates = lookup_join(
            rising_entries, danceable_tracks.select("track_id"), "track_id", "left_semi"
        )
        totals = self._totals_to_date(candidates, "track_id")
        rising_metrics = gold.compute_performance_metrics(
            totals, "run_date", "track_id"
        ).selectExpr(
            *("run_date", "track_id", "total_streams"),
            "chart_appearances AS regions_charting",
            "avg_chart_rank AS avg_rank",
            "weeks_top10 AS top10_regions",
        )
        enriched = rising_metrics.join(
            lookup_join(danceable_tracks, self._artists, "artist_id"), "track_id"
        )
        meets_rising_threshold = F.col("regions_charting") >= rules.MIN_RISING_ENTRIES
        return _with_months_since_release(enriched).filter(
            meets_rising_threshold & F.expr(rules.IS_INACTIVE)
        )

    def _weekly_rankings(self) -> DataFrame:
        # The latest chart date in a snapshot is always its run date.
        entries = self._chart.filter("weekday(week_date) = 0")
        enriched = lookup_join(entries, self._tracks, "track_id")
        return enriched.selectExpr(
            "week_date AS run_date", *schemas.GOLD["gold_weekly_rankings"]
        )

    def _genre_trends(self) -> DataFrame:
        lookback_expr = (
            f"explode(sequence(day_no - {rules.TREND_WEEKS - 1}, day_no)) AS day_no"
        )
        lookback_dates = self._runs.selectExpr("run_date", lookback_expr).join(
            self._days, "day_no"
        )
        trends = gold.build_genre_trends(self._chart, self._tracks)
        return lookup_join(
            trends, lookback_dates.select("week_date", "run_date"), "week_date"
        )

    def _totals_to_date(self, metrics: DataFrame, key: str) -> DataFrame:
        """Return running totals per ``key`` for every ``run_date`` since the key first appeared."""
        totals_by_run = gold.sum_additive_metrics(
            lookup_join(metrics, self._days, "week_date"), [key, "run_no"]
        )
        run_window = Window.partitionBy(key).orderBy("run_no")
        valid_until = F.coalesce(F.lead("run_no").over(run_window) - 1, "last_run")
        running_totals = (
            totals_by_run.withColumn(
                "last_run", self._runs.agg(F.max("run_no")).scalar()
            )
            .filter("run_no <= last_run")
            .withColumns(
                {name: F.sum(name).over(run_window) for name in gold.ADDITIVE_METRICS}
            )
            .withColumn("valid_until", valid_until)
            .withColumn("run_no", F.explode(F.sequence("run_no", "valid_until")))
        )
        return lookup_join(
            running_totals, self._runs.select("run_no", "run_date"), "run_no"
        )


def _index_chart_dates(chart: DataFrame) -> DataFrame:
    """Give each chart date a ``day_no``, an ``is_run`` flag and the first ``run_no`` covering it."""
    dates = with_global_row_number(
        chart.select("week_date").distinct(), ["week_date"], "day_no"
    )
    flagged_dates = dates.withColumn("mondays", F.expr("int(weekday(week_date) = 0)"))
    run_counts = with_running_total(flagged_dates, ["week_date"], "mondays", "runs")
    run_exprs = "mondays = 1 AS is_run", "runs + 1 - mondays AS run_no"
    return materialize(run_counts.selectExpr("week_date", "day_no", *run_exprs))


def _with_months_since_release(df: DataFrame) -> DataFrame:
    return df.withColumn("months_since_release", silver.release_age(F.col("run_date")))
