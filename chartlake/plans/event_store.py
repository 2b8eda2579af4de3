"""The compacted event store: deduplicated events in a few files per date partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.changes import date_partition_filter, replace_by_key
from chartlake.operators.joins import lookup_join, anti_join_aggregated
from chartlake.operators.ranking import first_per_key
from chartlake.operators.repeats import split_duplicate_candidates
from chartlake.operators.staging import materialize
from chartlake.sources.lakehouse import Lakehouse
from chartlake.sources.layout import BY_EVENT_DATE

EVENT_STORE = "event_store"


def compact(
    lake: Lakehouse, offered: DataFrame, together: Sequence[int] | None = None
) -> DataFrame:
    """Upsert the ``offered`` events into the store and return it with its bookkeeping columns.

    Deduplication prefers a record with a null ``message_id``, then the lowest ``message_id``.
    Only ids are compared, and only the affected date partitions are rewritten.
    ``together`` applies to events read from date-partitioned folders; see ``Layout.arranged``.
    """
    lake.finish_merge(EVENT_STORE)
    if lake.has(EVENT_STORE):
        _upsert_events(lake, lake.read(EVENT_STORE, bookkeeping=True), offered)
    else:
        lake.overwrite(EVENT_STORE, _deduplicate_events(offered), together=together)
    return lake.read(EVENT_STORE, bookkeeping=True)


def count_daily_events_by_source(events: DataFrame) -> DataFrame:
    """Count each day's events delivered as files and those delivered only as messages."""
    return events.groupBy("event_date").agg(
        F.expr("count_if(message_id IS NULL) AS stored_events"),
        F.count("message_id").alias("added_events"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on ``event_id``. Most events are already unique and skip the shuffle."""
    unique_events, candidates = split_duplicate_candidates(events, "event_id")
    deduplicated = materialize(BY_EVENT_DATE.arranged(_first_per_event_id(candidates)))
    return unique_events.unionByName(deduplicated.select(events.columns))


def _upsert_events(lake: Lakehouse, existing: DataFrame, offered: DataFrame) -> None:
    existing_keys = existing.selectExpr(
        "event_id", "message_id AS held_id", "event_date"
    )
    upsert_keys = materialize(
        _first_per_event_id(offered.select("event_id", "message_id"))
        .join(existing_keys, "event_id", "left")
        .filter(
            "event_date IS NULL OR coalesce(message_id < held_id, held_id IS NOT NULL)"
        )
    )
    upserts = _first_per_event_id(
        lookup_join(offered, upsert_keys.select("event_id"), "event_id", "left_semi")
    )
    upserts = materialize(BY_EVENT_DATE.filed(upserts))
    previous_dates = upsert_keys.select("event_date").dropna().distinct()
    partition_filter = date_partition_filter(
        upserts.select("event_date").union(previous_dates), "event_date"
    )
    merged = replace_by_key(existing.filter(partition_filter), upserts, ["event_id"])
    if (
        previous_dates.isEmpty()
        or anti_join_aggregated(previous_dates, merged, ["event_date"]).isEmpty()
    ):
        lake.merge(EVENT_STORE, merged)
    else:
        # An event changed date and emptied its partition, which only a full rewrite can clear.
        lake.merge(
            EVENT_STORE, replace_by_key(existing, upserts, ["event_id"]), whole=True
        )


def _first_per_event_id(events: DataFrame) -> DataFrame:
    return first_per_key(events, ["event_id"], [F.asc_nulls_first("message_id")])
