"""Refresh the bronze, silver and gold tables, individually or in a single run.

Each table is fully overwritten from its upstream layer, so an interrupted job is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.numbers import sum_or_zero
from chartlake.jobs.catalog import catalog_csv_ingest
from chartlake.operators.ranking import sort_with_tiebreaker
from chartlake.operators.staging import materialize
from chartlake.plans import catalog, gold
from chartlake.plans.history import GoldHistory
from chartlake.plans.layers import DEFAULT_RUN_DATE, Layers
from chartlake.session import run_concurrently
from chartlake.sources.lakehouse import Lakehouse, Location

# The column summed for each table's control total, used to reconcile the layers.
CONTROL_COLUMNS = {
    "bronze_artists": "monthly_listeners",
    "bronze_tracks": "popularity",
    "bronze_chart_history": "streams",
    "bronze_streaming_events": "stream_count",
    "silver_artists": "monthly_listeners",
    "silver_tracks": "popularity",
    "silver_chart_history": "streams",
    "silver_streaming_events": "stream_count",
    "gold_artist_performance": "total_streams",
    "gold_genre_trends": "total_streams",
    "gold_weekly_rankings": "streams",
    "gold_rising_tracks": "total_streams",
}


def lakehouse_full_refresh(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    run_date: date = DEFAULT_RUN_DATE,
    csv_path: str | None = None,
) -> DataFrame:
    """Rebuild all twelve tables from the raw catalog, artist reports, charts and play counts.

    Returns ``refresh_report``: each table's row count and control total. If ``csv_path`` is set,
    the catalog is first ingested from CSV files.
    """
    run = _RefreshRun(spark, source, lakehouse, run_date)

    def load_raw_tracks() -> DataFrame:
        if not csv_path:
            return run.layers["raw_tracks"]
        ingested_df = catalog_csv_ingest(
            spark, source, lakehouse=run.lake, csv_path=csv_path
        )
        return ingested_df.withColumnRenamed("line_id", "row_no")

    def write_catalog() -> None:
        deduplicated_df = materialize(catalog.deduplicate_tracks(load_raw_tracks()))
        artists_df = catalog.build_artist_dimension(
            deduplicated_df, run.layers["artist_reports"]
        )
        run.write("bronze_artists", artists_df, catalog.numbering())
        tracks_df = catalog.build_track_dimension(
            deduplicated_df, run.layers["bronze_artists"]
        )
        run.write("bronze_tracks", tracks_df, F.lit(run.lake.note("bronze_artists")))
        run.rebuild("silver_artists", "silver_tracks")

    def write_facts(dataset: str) -> None:
        run.rebuild(f"bronze_{dataset}")
        run.rebuild(f"silver_{dataset}")

    fact_tasks = [
        partial(write_facts, dataset)
        for dataset in ("chart_history", "streaming_events")
    ]
    run_concurrently(spark, [write_catalog, *fact_tasks])
    run.rebuild(*schemas.GOLD)
    return run.report()


def silver_gold_refresh(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    run_date: date = DEFAULT_RUN_DATE,
    count_bronze: bool = False,
) -> DataFrame:
    """Rebuild the silver and gold tables from the current bronze tables, e.g. after merges.

    Returns ``refresh_report``: the row count and control total of each written table, plus those
    of the bronze tables if ``count_bronze`` is set.
    """
    run = _RefreshRun(spark, source, lakehouse, run_date)
    observed_tables = schemas.BRONZE if count_bronze else ()
    observations = {
        name: run.layers.observe(name, *_control_metrics(name))
        for name in observed_tables
    }
    run.rebuild(*schemas.SILVER)
    for name, observation in observations.items():
        run.count(name, observation)
    run.layers.prepare_gold()
    run.rebuild(*schemas.GOLD)
    return run.report()


def bronze_layer_load(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Load the source artists, tracks, charts and play counts unchanged into the bronze tables.

    Returns ``load_report``: row and null counts for every written column. The tables are stored in
    the lakehouse for downstream jobs and registered as temporary views with the same names.
    """
    lake = Lakehouse.at(spark, lakehouse)
    layers = Layers(spark, source)

    def load_table(name: str) -> list[Mapping[str, object]]:
        null_counts = {
            column: F.expr(f"count_if({column} IS NULL)")
            for column in schemas.BRONZE[name]
        }
        metrics = lake.overwrite(name, layers[name], null_counts)
        lake.read(name).createOrReplaceTempView(name)
        return [
            {
                "table_name": name,
                "column_name": column,
                "row_count": metrics["row_count"],
                "null_count": metrics[column],
            }
            for column in null_counts
        ]

    reports = run_concurrently(
        spark, [partial(load_table, name) for name in schemas.BRONZE]
    )
    return _store_report(
        lake, "load_report", [record for report in reports for record in report]
    )


def silver_artists(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Overwrite ``silver_artists``: artists with release date, months since release and tier."""
    return _rebuild_table("silver_artists", spark, source, lakehouse, run_date)


def silver_tracks(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Overwrite ``silver_tracks``: tracks with duration in minutes, energy level and mood."""
    return _rebuild_table("silver_tracks", spark, source, lakehouse)


def silver_chart_history(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Overwrite ``silver_chart_history``: dated chart rows with top-ten and rising flags."""
    return _rebuild_table("silver_chart_history", spark, source, lakehouse)


def silver_streaming_events(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Overwrite ``silver_streaming_events``: play counts with UTC timestamp, date and hour."""
    return _rebuild_table("silver_streaming_events", spark, source, lakehouse)


def gold_artist_performance(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Overwrite ``gold_artist_performance``: each artist's streams, ranks and momentum."""
    return _rebuild_table("gold_artist_performance", spark, source, lakehouse, run_date)


def gold_genre_trends(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Overwrite ``gold_genre_trends``: genre metrics per region for the last four chart weeks."""
    return _rebuild_table("gold_genre_trends", spark, source, lakehouse).orderBy(
        *gold.GENRE_TREND_KEY
    )


def gold_weekly_rankings(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Overwrite ``gold_weekly_rankings``: the latest week's charts with track details."""
    return sort_with_tiebreaker(
        _rebuild_table("gold_weekly_rankings", spark, source, lakehouse),
        ["region", "rank"],
    )


def gold_rising_tracks(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Overwrite ``gold_rising_tracks``: danceable rising tracks by inactive artists."""
    rising_df = _rebuild_table("gold_rising_tracks", spark, source, lakehouse, run_date)
    return rising_df.orderBy(F.desc("regions_charting"), "avg_rank", "track_id")


def gold_history_backfill(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Backfill gold snapshots for every past chart Monday and report their metrics over time.

    Snapshots are written to ``<gold table>_history``, partitioned by ``run_date``. Each uses only
    the charts up to its date, but the current catalog. The gold tables are not modified.
    """
    lake = Lakehouse.at(spark, lakehouse)
    layers = Layers(spark, source, lakehouse=lakehouse)
    history = GoldHistory(
        layers["silver_chart_history"],
        layers["silver_tracks"],
        layers["silver_artists"],
    )
    write_tasks = [
        partial(lake.overwrite, name, df) for name, df in history.snapshots().items()
    ]
    run_concurrently(spark, write_tasks)
    return history.headlines(lake.read)


class _RefreshRun:
    """A run that overwrites several tables and records each one's row count and control total."""

    def __init__(
        self, spark: SparkSession, source: str, lakehouse: Location, run_date: date
    ) -> None:
        self.lake = Lakehouse.at(spark, lakehouse)
        self.layers = Layers(spark, source, lakehouse=self.lake, run_date=run_date)
        self._written: dict[str, Mapping[str, object]] = {}

    def write(self, name: str, rows: DataFrame, numbering: Column | None) -> None:
        metric_exprs = {"control_total": sum_or_zero(CONTROL_COLUMNS[name])}
        self._written[name] = self.lake.overwrite(name, rows, metric_exprs, numbering)

    def count(self, name: str, observation: Observation) -> None:
        """Record a bronze table's metrics as observed while building its silver table.

        Spark double-counts rows when it reruns a stage and may emit no metrics for an empty table,
        so the metrics are recomputed unless they match those of a non-empty silver table.
        """
        metrics = self._written[name.replace("bronze", "silver")]
        if not metrics["row_count"] or observation.get != metrics:
            metrics = self.layers[name].agg(*_control_metrics(name)).head().asDict()
        self._written[name] = metrics

    def rebuild(self, *names: str) -> None:
        """Overwrite the tables concurrently from their upstream layer."""
        derive = self.layers.derive
        numbering = self.layers.numbering
        write_tasks = [
            partial(self.write, name, derive(name), numbering(name)) for name in names
        ]
        run_concurrently(self.lake.spark, write_tasks)

    def report(self) -> DataFrame:
        records = [
            {"table_name": name, **metrics} for name, metrics in self._written.items()
        ]
        return _store_report(self.lake, "refresh_report", records)


def _control_metrics(name: str) -> list[Column]:
    control_total = sum_or_zero(CONTROL_COLUMNS[name])
    return [F.count("*").alias("row_count"), control_total.alias("control_total")]


def _rebuild_table(
    name: str,
    spark: SparkSession,
    source: str,
    lakehouse: Location,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    layers = Layers(spark, source, lakehouse=lakehouse, run_date=run_date)
    return Lakehouse.at(spark, lakehouse).store(
        name, layers.derive(name), layers.numbering(name)
    )


def _store_report(
    lake: Lakehouse, name: str, records: list[Mapping[str, object]]
) -> DataFrame:
    return lake.store(
        name, lake.spark.createDataFrame(pa.Table.from_pylist(records)).coalesce(1)
    )
