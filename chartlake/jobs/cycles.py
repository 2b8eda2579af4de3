"""Scheduled end-to-end pipelines, from landing data to published tables."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartlake import schemas
from chartlake.jobs import live, merges, ontology, refresh
from chartlake.live_tables import EVENTS, REJECTS, SUMMARY
from chartlake.operators.joins import union_all
from chartlake.plans import business, event_store, listening, quality
from chartlake.plans.layers import DEFAULT_RUN_DATE, Layers
from chartlake.plans.model import CALENDAR, LIVE, RANKINGS
from chartlake.session import run_concurrently
from chartlake.sources.lakehouse import Lakehouse, Location
from chartlake.sources.layout import BY_EVENT_DATE

PUBLISHED_TABLES = (
    *schemas.GOLD,
    EVENTS,
    REJECTS,
    SUMMARY,
    "ontology_properties",
    "ontology_edges",
)


def lakehouse_incremental_refresh(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    run_date: date | None = DEFAULT_RUN_DATE + timedelta(weeks=1),
) -> DataFrame:
    """Upsert the weekly reports, catalog and charts into bronze, then refresh silver and gold.

    Returns each artist's updated performance with counts of rising tracks and current entries.
    Row counts for all twelve tables are written to ``refresh_report``. If ``run_date`` is ``None``,
    today's UTC date is used. Every step is idempotent, so an interrupted job is safe to rerun.
    """
    lake = Lakehouse.at(spark, lakehouse)
    run_date = run_date or datetime.now(UTC).date()
    layers = Layers(spark, source, lakehouse=lake)

    def upsert_catalog() -> None:
        # Upsert artists first so the track upsert can look up new artist IDs.
        merges.artist_reports_upsert(spark, source, lakehouse=lake)
        merges.track_catalog_upsert(spark, source, lakehouse=lake)

    upsert_charts = partial(merges.chart_history_upsert, spark, source, lakehouse=lake)
    load_play_counts = partial(
        lake.overwrite, "bronze_streaming_events", layers["batch_events"]
    )
    run_concurrently(spark, [upsert_catalog, upsert_charts, load_play_counts])
    refresh.silver_gold_refresh(
        spark, source, lakehouse=lake, run_date=run_date, count_bronze=True
    )
    return business.with_current_chart_counts(
        layers["gold_artist_performance"],
        layers["gold_rising_tracks"],
        layers["gold_weekly_rankings"],
        layers["silver_tracks"],
    )


def event_table_to_model(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Ingest new events, then update the event summary, compacted store and semantic model.

    Returns the model's live measures per region, alongside the summary and store sizes.
    This job runs the live pipeline itself, so it must not already be running on the same lakehouse.
    """
    lake = Lakehouse.at(spark, lakehouse)
    summary = live.live_path_end_to_end(spark, source, lakehouse=lake)
    layers = Layers(spark, source, lakehouse=lake)
    events = lake.read(EVENTS, bookkeeping=True).select(
        *schemas.INGESTED_EVENT, "event_date"
    )
    colocated_days = BY_EVENT_DATE.days_lying_together(events)
    compact_events = partial(event_store.compact, lake, events, colocated_days)
    write_snapshot = partial(lake.store, LIVE, events, together=colocated_days)
    compacted_store, snapshot = run_concurrently(
        spark, [compact_events, write_snapshot]
    )
    lake.overwrite(CALENDAR, layers.derive(CALENDAR))
    return listening.reconcile_by_region(
        snapshot, layers[RANKINGS], summary, compacted_store
    )


def named_tables_publish(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish the gold, live and ontology tables for SQL access and profile their columns.

    ``Layers.sql`` and ``chartlake sql`` resolve lakehouse tables by name from any session.
    """
    lake = Lakehouse.at(spark, lakehouse)
    options = {"lakehouse": lake, "run_date": run_date}
    layers = Layers(spark, source, **options)

    def publish_batch_tables() -> None:
        layers.prepare_gold()
        gold_writes = [
            partial(lake.overwrite, name, layers.derive(name)) for name in schemas.GOLD
        ]
        run_concurrently(spark, gold_writes)
        ontology.ontology_entity_load(spark, source, **options)
        ontology.ontology_edge_load(spark, source, **options)

    ingest_events = partial(live.live_path_end_to_end, spark, source, lakehouse=lake)
    run_concurrently(spark, [publish_batch_tables, ingest_events])
    # A rejected message's arrival time and rejection reason are queue metadata, so exclude them.
    return union_all(
        quality.profile_columns(
            layers.sql(f"TABLE {name}").drop("received_at", "problem"), name
        )
        for name in PUBLISHED_TABLES
    )
