"""Refresh the semantic model and evaluate its measures and filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.operators.keys import DuplicateKeyError
from chartlake.operators.propagation import Direction, Field, Filter, Relationship
from chartlake.plans import periods
from chartlake.plans.layers import DEFAULT_RUN_DATE, Layers, Options
from chartlake.plans.model import (
    ARTISTS,
    CALENDAR,
    GENRE_TRENDS,
    LIVE,
    MEASURES,
    RANKINGS,
    RELATIONSHIPS,
    RELATIONSHIPS_BY_ARTIST_ID,
    SemanticModel,
)
from chartlake.session import run_concurrently
from chartlake.sources.lakehouse import Lakehouse, Location

# Default groupings and filters for the queries below.
BY_TIER = {"listener_tier": Field(ARTISTS, "listener_tier")}
BIG_ARTISTS = Filter(ARTISTS, "listener_tier IN ('Mega', 'Major')")
ESTABLISHED_ARTISTS = Filter(ARTISTS, "listener_tier IN ('Mega', 'Major', 'Mid')")
GENRES_BIG_IN_SPAIN = Filter(
    GENRE_TRENDS, "region = 'Spain' AND total_streams > 1000000"
)


def semantic_model_refresh(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Snapshot the live events, rebuild the calendar dimension and report relationship health.

    The snapshot contains every delivered event and ingested message, including duplicates.
    Missing gold tables are built. Raises ``DuplicateKeyError`` if the target of a many-to-one
    relationship has duplicate keys, which would make measures ambiguous.
    """
    lake = Lakehouse.at(spark, lakehouse)
    layers = Layers(spark, source, lakehouse=lake, run_date=run_date)

    def rebuild_table(name: str) -> None:
        lake.overwrite(name, layers.derive(name))

    def refresh_snapshot() -> None:
        rebuild_table(LIVE)
        rebuild_table(CALENDAR)

    gold_tasks = [
        partial(rebuild_table, name) for name in schemas.GOLD if not lake.has(name)
    ]
    run_concurrently(spark, [refresh_snapshot, *gold_tasks])

    health_df = lake.store(
        "relationship_health", SemanticModel(layers).relationship_health()
    )
    many_to_one = [rel.name for rel in RELATIONSHIPS if not rel.many_to_many]
    violations_df = health_df.filter(F.col("relationship").isin(many_to_one)).filter(
        "repeated_to_keys > 0"
    )
    if violation := violations_df.first():
        raise DuplicateKeyError(
            f"{violation.repeated_to_keys} target keys of {violation.relationship} are repeated"
        )
    return health_df.drop("repeated_to_keys")


def measures_across_tables(
    spark: SparkSession,
    source: str,
    *,
    measures: Sequence[str] = tuple(MEASURES),
    by: Mapping[str, Field] = BY_TIER,
    filters: Sequence[Filter] = (),
    direction: Direction | str = Direction.FORWARD,
    **options: Unpack[Options],
) -> DataFrame:
    """Evaluate measures with the given grouping and filters (default: all, by listener tier)."""
    model = SemanticModel(Layers(spark, source, **options), direction=direction)
    model.prepare(measures, by, filters)
    return model.evaluate(measures, by, filters)


def artist_measures_with_subtotals(
    spark: SparkSession,
    source: str,
    *,
    filters: Sequence[Filter] = (),
    **options: Unpack[Options],
) -> DataFrame:
    """Evaluate the artist measures by tier and genre, with subtotals for each and a grand total."""
    measures = ["artists", "total_streams", "avg_momentum_score", "inactive_artists"]
    grouping_sets = {
        "tier_genre": ["listener_tier", "primary_genre"],
        "tier": ["listener_tier"],
        "genre": ["primary_genre"],
        "total": [],
    }
    return SemanticModel(Layers(spark, source, **options)).subtotals(
        measures, grouping_sets, filters
    )


def filter_from_artists(
    spark: SparkSession,
    source: str,
    *,
    filters: Sequence[Filter] = (BIG_ARTISTS,),
    relationships: Sequence[Relationship] = RELATIONSHIPS_BY_ARTIST_ID,
    **options: Unpack[Options],
) -> DataFrame:
    """Return live events matching an artist filter propagated via rising tracks and rankings."""
    events_df = SemanticModel(Layers(spark, source, **options), relationships).rows(
        LIVE, filters
    )
    return events_df.select(
        "event_id", "track_id", "region", "event_type", "event_timestamp"
    )


def filter_two_paths(
    spark: SparkSession,
    source: str,
    *,
    filters: Sequence[Filter] = (GENRES_BIG_IN_SPAIN, ESTABLISHED_ARTISTS),
    relationships: Sequence[Relationship] = RELATIONSHIPS,
    **options: Unpack[Options],
) -> DataFrame:
    """Return current chart entries matching both the propagated genre and artist filters."""
    entries_df = SemanticModel(Layers(spark, source, **options), relationships).rows(
        RANKINGS, filters
    )
    return entries_df.select("region", "rank", "track_id", "track_genre", "streams")


def filter_back_to_artists(
    spark: SparkSession,
    source: str,
    *,
    filters: Sequence[Filter] = (),
    direction: Direction | str = Direction.BACKWARD,
    **options: Unpack[Options],
) -> DataFrame:
    """List artists by the regions where their rising tracks chart, propagating filters backward."""
    model = SemanticModel(
        Layers(spark, source, **options), RELATIONSHIPS_BY_ARTIST_ID, direction
    )
    return model.artists_by_region(filters)


def filter_from_calendar(
    spark: SparkSession,
    source: str,
    *,
    regions: Sequence[str] = (),
    period_start: date | None = None,
    period_end: date | None = None,
    **options: Unpack[Options],
) -> DataFrame:
    """Evaluate the live measures per region for a period by filtering the calendar dimension.

    ``period_end`` defaults to the run date, and ``period_start`` to the end date.
    """
    layers = Layers(spark, source, **options)
    end_date = period_end or layers.run_date
    start_date = period_start or end_date
    layers.narrow_events(regions, start_date, end_date)
    return SemanticModel(layers).evaluate(
        ["total_events", "live_streams_today", "live_stream_spike"],
        {"region": Field(LIVE, "region")},
        [Filter(CALENDAR, F.col("calendar_date").between(start_date, end_date))],
    )


def calendar_dimension(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Return one row per day of the years spanned by the live events, with labels and sort keys."""
    return Layers(spark, source, **options)[CALENDAR]


def live_date_drilldown(
    spark: SparkSession,
    source: str,
    *,
    regions: Sequence[str] = (),
    period_start: date | None = None,
    period_end: date | None = None,
    **options: Unpack[Options],
) -> DataFrame:
    """Roll up live measures by year, quarter, month and day for the given regions and period."""
    layers = Layers(spark, source, **options)
    layers.narrow_events(regions, period_start, period_end)
    return periods.rollup_by_period(layers[LIVE])
