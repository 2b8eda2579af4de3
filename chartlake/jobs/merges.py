"""Upsert incremental deliveries into stored tables.

A table missing from the lakehouse is initialized from its source data. The jobs are idempotent:
rerunning after a failure at any point produces the same table as an uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake import schemas
from chartlake.operators.changes import (
    apply_changes,
    compute_changes,
    date_partition_filter,
    replace_by_key,
)
from chartlake.operators.staging import materialize, materialize_all
from chartlake.plans import event_store, gold, merges
from chartlake.plans.layers import Layers
from chartlake.session import run_concurrently
from chartlake.sources.lakehouse import Lakehouse, Location
from chartlake.sources.landing import Landing
from chartlake.sources.messages import (
    accepted_events,
    parse_messages,
    rejected_messages,
)


def track_catalog_upsert(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Upsert the catalog export into ``bronze_tracks`` and return it with a ``change`` column."""
    lake = Lakehouse.at(spark, lakehouse)
    layers = Layers(spark, source, lakehouse=lake)
    lake.open_for_merge("bronze_tracks", lambda: layers["tracks"])
    target_df = layers["bronze_tracks"]
    artists_df = layers["bronze_artists"]
    merged_df = merges.upsert_tracks(target_df, layers["raw_tracks"], artists_df)
    return lake.merge("bronze_tracks", merged_df)


def artist_reports_upsert(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Upsert audience reports into ``bronze_artists`` and return it with a ``change`` column."""
    landing = Landing(spark, source)
    lake = Lakehouse.at(spark, lakehouse)
    target_df = lake.open_for_merge("bronze_artists", lambda: landing.read("artists"))
    merged_df = merges.upsert_artists(target_df, landing.read("artist_reports"))
    return lake.merge("bronze_artists", merged_df)


def chart_history_upsert(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Upsert restated, late-arriving and new charts into ``bronze_chart_history``.

    Returns the table with a ``change`` column. Only changed month partitions are rewritten. Each
    row records its source update, so an older update cannot overwrite it in a later run.
    Updates without a valid date are written to ``chart_updates_quarantine``.
    """
    table = "bronze_chart_history"
    landing = Landing(spark, source)
    lake = Lakehouse.at(spark, lakehouse)
    updates_df = landing.read("chart_updates")
    target_df, latest_updates_df, _ = run_concurrently(
        spark,
        [
            lambda: lake.open_for_merge(table, lambda: landing.read("chart_history")),
            lambda: materialize(merges.get_latest_updates(updates_df)),
            lambda: lake.overwrite(
                "chart_updates_quarantine", merges.get_invalid_date_updates(updates_df)
            ),
        ],
    )
    candidate_months_df = target_df.filter(
        date_partition_filter(latest_updates_df, "chart_month")
    )
    effective_df = materialize(
        merges.get_effective_updates(candidate_months_df, latest_updates_df)
    )
    changed_months_df = target_df.filter(
        date_partition_filter(effective_df, "chart_month")
    )
    lake.merge(table, replace_by_key(changed_months_df, effective_df, merges.SLOT_KEY))
    merged_df = lake.read(table, bookkeeping=True).select(
        *schemas.CHART_ENTRY, "change"
    )
    return merged_df.fillna("kept", "change")


def genre_trends_roll_forward(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Apply the chart updates to ``gold_genre_trends`` and return the changed rows.

    The change set is the diff between the trends of the chart history before and after the updates,
    so a rerun produces the same changes. It is stored in ``genre_trend_changes`` for consumers that
    replicate the table. Run this job before the updates are merged into the history.
    """
    table = "gold_genre_trends"
    lake = Lakehouse.at(spark, lakehouse)
    layers = Layers(spark, source, lakehouse=lakehouse)
    history_df = layers["bronze_chart_history"]
    tracks_df = layers["silver_tracks"]
    old_df, new_df = materialize_all(
        [
            merges.build_published_genre_trends(history_df, tracks_df),
            merges.build_updated_genre_trends(
                history_df, layers["chart_updates"], tracks_df
            ),
        ]
    )
    lake.open_for_merge(table, lambda: old_df)
    changes_df = lake.store(
        "genre_trend_changes", compute_changes(old_df, new_df, gold.GENRE_TREND_KEY)
    )
    lake.merge(table, apply_changes(old_df, changes_df, gold.GENRE_TREND_KEY))
    metric_columns = [
        name for name in schemas.GOLD[table] if name not in gold.GENRE_TREND_KEY
    ]
    return changes_df.select(*gold.GENRE_TREND_KEY, "change", *metric_columns)


def live_store_merge_compact(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Merge all events and queued messages into ``event_store`` and return daily event counts.

    The store is deduplicated and compacted into a few files per day; file-delivered events take
    precedence over messages. Later runs rewrite only changed date partitions. Rejected messages
    are written to ``event_store_quarantine``.
    """
    lake = Lakehouse.at(spark, lakehouse)
    layers = Layers(spark, source, lakehouse=lake)
    parsed_df = materialize(parse_messages(layers["live_messages"]))
    lake.overwrite("event_store_quarantine", rejected_messages(parsed_df))
    incoming_df = layers.all_events().unionByName(accepted_events(parsed_df))
    return event_store.count_daily_events_by_source(
        event_store.compact(lake, incoming_df)
    )
