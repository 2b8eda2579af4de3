"""Artist chart totals, maintained incrementally from a stream of new and restated chart rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.live_tables import CHART_ATTRIBUTION_COLUMNS, CHART_MEASURES
from chartlake.operators.changes import date_partition_filter
from chartlake.operators.joins import lookup_join
from chartlake.operators.staging import staged
from chartlake.plans import gold, merges, silver
from chartlake.plans.merges import SLOT_KEY
from chartlake.sources.lakehouse import Lakehouse
from chartlake.sources.layout import BY_CHART_MONTH
from chartlake.sources.stream_table import SEED_BATCH, StreamTable
from chartlake.streaming.aggregates import LiveAggregate


class ArtistTotals(LiveAggregate):
    """Totals per artist, backed by a ledger of each chart slot's contribution to each artist.

    An update newer than its slot's current version appends a reversal of the slot's balance and an
    entry with the new values. The totals are the sum of the ledger. Stale and duplicate updates are
    ignored, and each batch reads only the ledger partitions for the months it affects.
    """

    TOTALS = "artist_totals"

    def __init__(self, lake: Lakehouse, tracks: DataFrame, artists: DataFrame) -> None:
        super().__init__(lake)
        self.ledger = StreamTable(lake, "chart_ledger")
        self._owners = tracks.select("track_id", "artist_id")
        self._names = artists.select("artist_id", "artist_name")

    def seed(self, history: DataFrame) -> None:
        """Backfill from the bronze chart history, unless an earlier run already has."""
        seed_df = BY_CHART_MONTH.filed(
            history.selectExpr("*", "bigint(NULL) AS update_id")
        )
        self.ledger.seed(lambda: self._bookings(seed_df))
        self.totals.seed(lambda: self._booked(SEED_BATCH))

    def contributions(self, df: DataFrame) -> DataFrame:
        # An update's delta depends on the ledger state, so it is computed in add_batch.
        return df

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(self._bookings(merges.get_latest_updates(batch_df))) as updates:
            ledger = self.ledger.stored(before=batch_id).filter(
                date_partition_filter(updates, "chart_month")
            )
            with staged(_build_reversals(updates, ledger)) as reversals:
                self.ledger.add(_get_effective_entries(updates, reversals), batch_id)
        super().add_batch(self._booked(batch_id), batch_id)

    def _booked(self, batch_id: int) -> DataFrame:
        by_artist = gold.sum_additive_metrics(
            self.ledger.stored_batch(batch_id), ["artist_id"]
        )
        return by_artist.join(self._names, "artist_id", "left")

    def _bookings(self, chart_df: DataFrame) -> DataFrame:
        enriched = lookup_join(
            silver.with_chart_flags(chart_df), self._owners, "track_id", "left"
        )
        return gold.contributions(enriched, *CHART_ATTRIBUTION_COLUMNS)


def _build_reversals(updates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build entries that zero out the updated slots, flagging stale updates with ``is_stale``."""
    existing_entries = ledger.withColumnRenamed("update_id", "booked_id")
    return (
        lookup_join(existing_entries, updates.select(*SLOT_KEY, "update_id"), SLOT_KEY)
        .groupBy(*CHART_ATTRIBUTION_COLUMNS)
        .agg(
            F.expr("bool_or(booked_id >= update_id) AS is_stale"),
            *(F.expr(f"-sum({measure}) AS {measure}") for measure in CHART_MEASURES),
        )
    )


def _get_effective_entries(updates: DataFrame, reversals: DataFrame) -> DataFrame:
    """Return the updates and reversals to append, excluding slots whose update is stale."""
    entries = (
        reversals.filter("chart_appearances != 0").drop("is_stale").unionByName(updates)
    )
    stale_slots = reversals.filter("is_stale").select(*SLOT_KEY).distinct()
    return lookup_join(entries, stale_slots, SLOT_KEY, "left_anti")
