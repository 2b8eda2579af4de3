"""Define the dependencies between tables and resolve any table by name."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from itertools import permutations
from threading import Lock
from typing import TypedDict

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import rules
from chartlake.functions.dates import in_utc_date_range
from chartlake.live_tables import EVENTS
from chartlake.operators.joins import lookup_join
from chartlake.operators.staging import materialize, materialize_all
from chartlake.plans import gold, periods, silver
from chartlake.plans.markets import filter_to_regions
from chartlake.sources.lakehouse import Lakehouse, Location
from chartlake.sources.landing import Landing
from chartlake.sources.stream_table import ALL_FEEDS, StreamTable

log = logging.getLogger(__name__)

# Default as-of date for computing release age. It is fixed to keep results reproducible;
# scheduled runs pass their own date.
DEFAULT_RUN_DATE = date(2025, 7, 7)

# These tables are joined on ``artist_id``, so they must share the same ID mapping.
_ARTIST_TABLES = ("bronze_artists", "silver_artists")
_TRACK_TABLES = ("bronze_tracks", "silver_tracks")

# Temp views are session-scoped, so queries on different lakehouses must bind them serially.
_VIEWS_LOCK = Lock()


class ArtistIdMismatchError(RuntimeError):
    """Raised when an artist table and a track table use different artist ID mappings."""


class Options(TypedDict, total=False):
    """Keyword arguments that every query forwards to ``Layers``."""

    lakehouse: Location
    run_date: date


class Layers:
    """Provides the landing, bronze, silver and gold tables as ``layers[name]``.

    Tables stored in the lakehouse are read from it. The rest are derived on the fly from the
    upstream layer, so a query runs unchanged on a refreshed lakehouse or directly on landing data.
    Loading artists and tracks with different artist ID mappings raises ``ArtistIdMismatchError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        *,
        lakehouse: Location = None,
        run_date: date = DEFAULT_RUN_DATE,
    ) -> None:
        self.spark = spark
        self.run_date = run_date
        self._landing = Landing(spark, source)
        self._lake = Lakehouse.at(spark, lakehouse) if lakehouse else None
        self._tables: dict[str, DataFrame] = {}
        self._track_totals: DataFrame | None = None
        self._recent_charts: dict[int, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._require_one_numbering(name)
            if name in schemas.LANDING_TABLES:
                self._tables[name] = self._landing.read(name)
            elif self._is_stored(name):
                self._tables[name] = self._lake.read(name)
            else:
                if self._lake is not None:
                    log.info(
                        "deriving %s, which %s does not hold", name, self._lake.folder
                    )
                self._tables[name] = self.derive(name)
        return self._tables[name]

    def derive(self, name: str) -> DataFrame:
        """Compute a table from its upstream layer, even if it is stored in the lakehouse."""
        return _TABLE_BUILDERS[name](self)

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query against the current state of the tables it references."""
        tokens = set(re.findall(r"\w+", query.lower()))
        with _VIEWS_LOCK:
            for name in tokens.intersection(self._names()):
                with suppress(FileNotFoundError):
                    self._tables.pop(name, None)
                    self[name].createOrReplaceTempView(name)
            return self.spark.sql(query)

    def numbering(self, name: str) -> Column | None:
        """Return the artist ID source that a derived table inherits from bronze, if any."""
        if name not in ("silver_artists", "silver_tracks"):
            return None
        id_source = self._numbering_of(name.replace("silver", "bronze"))
        return F.lit(id_source) if id_source else None

    def prepare(self, *names: str) -> None:
        """Materialize tables that a query reuses, skipping those already stored."""
        missing = [name for name in names if not self._is_stored(name)]
        materialized = materialize_all([self[name] for name in missing])
        self._tables.update(zip(missing, materialized, strict=True))

    def observe(self, name: str, *metrics: Column) -> Observation:
        """Collect metrics on a table during the next query, which must fully scan it just once."""
        observation = Observation()
        self._tables[name] = self[name].observe(observation, *metrics)
        return observation

    def prepare_gold(self) -> None:
        """Materialize the shared intermediate chart results before deriving all gold tables."""
        table = "silver_chart_history"
        self._track_totals = materialize(gold.track_totals(self[table]))
        # A stored chart is partitioned by week, so its latest weeks need not be materialized.
        if not self._is_stored(table):
            observation = Observation()
            week = F.unix_date("week_date")
            recent = self.recent_chart(rules.TREND_WEEKS).observe(
                observation, F.max(week).alias("last")
            )
            recent = self._recent_charts[rules.TREND_WEEKS] = materialize(recent)
            self._recent_charts[1] = recent.filter(week == observation.get["last"])

    def track_totals(self, needed: str = "true") -> DataFrame:
        """Return per-track chart totals over at least the rows matching predicate ``needed``."""
        if self._track_totals is not None:
            return self._track_totals
        return gold.track_totals(self["silver_chart_history"].filter(needed))

    def recent_chart(self, num_weeks: int) -> DataFrame:
        """Return the silver chart rows for the latest ``num_weeks`` chart dates."""
        table = "silver_chart_history"
        if num_weeks in self._recent_charts:
            return self._recent_charts[num_weeks]
        if self._is_stored(table):
            latest_dates = self._lake.folder_dates(table)[-num_weeks:]
            return self[table].filter(F.col("week_date").isin(latest_dates))
        return silver.chart_history(
            gold.filter_latest_weeks(self["bronze_chart_history"], num_weeks)
        )

    def all_events(self) -> DataFrame:
        """Union the event table with events from landing files that are not yet ingested."""
        events = silver.to_file_event_rows(self["live_events"])
        if self._is_stored(EVENTS):
            ingested = StreamTable(self._lake, EVENTS, ALL_FEEDS).stored_for_long()
            ingested_files = ingested.select("source_file").distinct()
            pending = lookup_join(
                events, materialize(ingested_files), "source_file", "left_anti"
            )
            events = pending.unionByName(ingested.select(pending.columns))
        return events.select(*schemas.INGESTED_EVENT)

    def outermost_events(self) -> DataFrame:
        """Return ``live_snapshot`` rows that include at least its earliest and latest events."""
        table = "live_snapshot"
        # An already loaded snapshot may have been filtered to a different time range.
        if self._is_stored(table) and table not in self._tables:
            return self._lake.read_ends(table)
        return self[table]

    def narrow_events(
        self, regions: Sequence[str], start_date: date | None, end_date: date | None
    ) -> None:
        """Filter ``live_snapshot`` to the given regions and UTC date range, where specified."""
        table = "live_snapshot"
        if self._is_stored(table):
            date_filter = f"event_date BETWEEN '{start_date or date.min}' AND '{end_date or date.max}'"
            events = (
                self._lake.read(table, bookkeeping=True)
                .filter(date_filter)
                .drop("event_date")
            )
        else:
            events = self[table].filter(
                in_utc_date_range("event_timestamp", start_date, end_date)
            )
        self._tables[table] = filter_to_regions(events, regions)

    def _names(self) -> list[str]:
        return [
            *schemas.LANDING_TABLES,
            *_TABLE_BUILDERS,
            *(self._lake.names() if self._lake else ()),
        ]

    def _numbering_of(self, name: str) -> str:
        """Return the source of a table's artist IDs, or an empty string for landing data IDs."""
        if self._is_stored(name):
            return self._lake.note(name)
        return (
            self._numbering_of(name.replace("silver", "bronze"))
            if "silver" in name
            else ""
        )

    def _require_one_numbering(self, name: str) -> None:
        for table_group, related_tables in permutations(
            [_ARTIST_TABLES, _TRACK_TABLES]
        ):
            for related in related_tables if name in table_group else ():
                if related in self._tables and self._numbering_of(
                    related
                ) != self._numbering_of(name):
                    raise ArtistIdMismatchError(
                        f"{name} and {related} number the artists differently; build both from the"
                        " same catalog, as lakehouse_full_refresh does"
                    )

    def _is_stored(self, name: str) -> bool:
        return self._lake is not None and self._lake.has(name)


_TABLE_BUILDERS: dict[str, Callable[[Layers], DataFrame]] = {
    "bronze_artists": lambda layers: layers["artists"],
    "bronze_tracks": lambda layers: layers["tracks"],
    "bronze_chart_history": lambda layers: layers["chart_history"],
    "bronze_streaming_events": lambda layers: layers["batch_events"],
    "silver_artists": lambda layers: silver.artists(
        layers["bronze_artists"], layers.run_date
    ),
    "silver_tracks": lambda layers: silver.tracks(layers["bronze_tracks"]),
    "silver_chart_history": lambda layers: silver.chart_history(
        layers["bronze_chart_history"]
    ),
    "silver_streaming_events": lambda layers: silver.streaming_events(
        layers["bronze_streaming_events"]
    ),
    "gold_artist_performance": lambda layers: gold.build_artist_performance(
        layers.track_totals(), layers["silver_tracks"], layers["silver_artists"]
    ),
    "gold_genre_trends": lambda layers: gold.build_genre_trends(
        layers.recent_chart(rules.TREND_WEEKS), layers["silver_tracks"]
    ),
    "gold_weekly_rankings": lambda layers: gold.build_weekly_rankings(
        layers.recent_chart(1), layers["silver_tracks"]
    ),
    "gold_rising_tracks": lambda layers: gold.rising_tracks(
        layers.track_totals(needed="is_rising"),
        layers["silver_tracks"],
        layers["silver_artists"],
    ),
    "live_snapshot": lambda layers: layers.all_events().drop("message_id"),
    "calendar": lambda layers: periods.calendar(layers.outermost_events()),
}
