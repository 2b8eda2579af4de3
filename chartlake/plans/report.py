"""Queries for the report's charts, tables, cards and slicers.

Each visual takes its page's slicer selections. A selection filters the slicer's source table and
propagates to other tables through the model's relationships.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.numbers import format_whole_number
from chartlake.operators.joins import union_all
from chartlake.operators.propagation import Field, Filter
from chartlake.operators.ranking import (
    with_global_row_number,
    with_row_number_single_partition,
    with_group_row_number,
)
from chartlake.plans.model import (
    ARTISTS,
    GENRE_TRENDS,
    LIVE,
    RANKINGS,
    RISING,
    SemanticModel,
)

# Selected values per slicer. An omitted slicer or empty selection applies no filter.
SlicerSelections = Mapping[str, Sequence[str | None]]

# Maps each slicer to its source table. The slicer name is also the column name.
SLICERS = {
    "region": RANKINGS,
    "track_genre": RANKINGS,
    "mood": RANKINGS,
    "listener_tier": ARTISTS,
    "primary_genre": ARTISTS,
}


def build_slicer_filters(picks: SlicerSelections | None) -> list[Filter]:
    """Convert slicer selections to filters. A selected value of ``None`` matches nulls."""
    filters = []
    for slicer, values in (picks or {}).items():
        if slicer not in SLICERS:
            raise ValueError(f"unknown slicer {slicer!r}; choose from {list(SLICERS)}")
        if isinstance(values, str):
            raise TypeError(f"the picks of {slicer!r} must be a list of values")
        if values:
            is_selected = F.col(slicer).isin(
                [value for value in values if value is not None]
            )
            condition = (
                is_selected | F.isnull(slicer) if None in values else is_selected
            )
            filters.append(Filter(SLICERS[slicer], condition))
    return filters


def get_slicer_values(model: SemanticModel) -> DataFrame:
    """Return each slicer's distinct values, numbered in display order with nulls first."""
    value_dfs = []
    for table in dict.fromkeys(SLICERS.values()):
        columns = [
            slicer for slicer, source_table in SLICERS.items() if source_table == table
        ]
        value_dfs.append(model.table(table).unpivot([], columns, "slicer", "value"))
    return with_group_row_number(union_all(value_dfs).distinct(), ["slicer"], ["value"])


def kpi_cards(model: SemanticModel, picks: SlicerSelections | None = None) -> DataFrame:
    """Return the six KPI measures in one row, plus the momentum score formatted for display."""
    chart_measures = [
        "total_streams",
        "rising_tracks_count",
        "top_10_tracks",
        "avg_momentum_score",
    ]
    live_measures = ["live_streams_today", "live_stream_spike"]
    kpis = model.evaluate(
        chart_measures + live_measures, filters=build_slicer_filters(picks)
    )
    formatted_momentum = format_whole_number("avg_momentum_score").alias(
        "avg_momentum_shown"
    )
    return kpis.select(*chart_measures, formatted_momentum, *live_measures)


def streams_by_tier(
    model: SemanticModel, picks: SlicerSelections | None = None
) -> DataFrame:
    """Rank listener tiers by total chart streams, descending."""
    totals = _evaluate_by_category(
        model, "total_streams", Field(ARTISTS, "listener_tier"), picks
    )
    return with_row_number_single_partition(totals, _order_by_value_desc(totals))


def streams_by_artist(
    model: SemanticModel, picks: SlicerSelections | None = None
) -> DataFrame:
    """Rank all charting artists by total chart streams, descending."""
    totals = _evaluate_by_category(
        model, "total_streams", Field(ARTISTS, "artist_name"), picks
    )
    return with_global_row_number(totals, _order_by_value_desc(totals))


def genre_streams_by_week(
    model: SemanticModel, picks: SlicerSelections | None = None
) -> DataFrame:
    """Sum streams across all regions for each genre and recent week."""
    group_by = {
        column: Field(GENRE_TRENDS, column) for column in ("week_date", "track_genre")
    }
    weekly_streams = model.evaluate(
        ["genre_streams"], group_by, build_slicer_filters(picks)
    )
    return weekly_streams.withColumnRenamed("genre_streams", "total_streams")


def danceable_rising_by_genre(
    model: SemanticModel, picks: SlicerSelections | None = None
) -> DataFrame:
    """Rank genres by number of highly danceable rising tracks, descending."""
    totals = _evaluate_by_category(
        model, "high_danceability_rising", Field(RISING, "track_genre"), picks
    )
    return with_global_row_number(totals, _order_by_value_desc(totals))


def rising_entries_by_genre(
    model: SemanticModel, picks: SlicerSelections | None = None
) -> DataFrame:
    """Rank genres by number of rising chart entries in recent weeks, descending."""
    totals = _evaluate_by_category(
        model, "rising_entries", Field(GENRE_TRENDS, "track_genre"), picks
    )
    totals = totals.withColumnRenamed("rising_entries", "rising_tracks")
    return with_global_row_number(totals, _order_by_value_desc(totals))


def top10_by_region(
    model: SemanticModel, picks: SlicerSelections | None = None
) -> DataFrame:
    """Count current top-ten entries per region, omitting regions with none."""
    return _top10_by(model, "region", picks)


def top10_by_energy_level(
    model: SemanticModel, picks: SlicerSelections | None = None
) -> DataFrame:
    """Rank energy levels by current top-ten entry count, descending, omitting levels with none."""
    totals = _top10_by(model, "energy_level", picks)
    return with_row_number_single_partition(totals, _order_by_value_desc(totals))


def artist_table(
    model: SemanticModel, picks: SlicerSelections | None = None
) -> DataFrame:
    """Return each artist's chart metrics and position in the accompanying bar chart."""
    artist_metrics = model.rows(ARTISTS, build_slicer_filters(picks)).select(
        "artist_name",
        "primary_genre",
        "total_streams",
        "avg_chart_rank",
        "weeks_top10",
        "weeks_rising",
        "momentum_score",
    )
    return with_global_row_number(
        artist_metrics, [F.desc_nulls_last("total_streams"), "artist_name"]
    )


def ranking_table(
    model: SemanticModel, picks: SlicerSelections | None = None
) -> DataFrame:
    """Return current chart entries without the region column, deduplicated across regions."""
    display_cols = (
        "rank",
        "track_name",
        "primary_artist",
        "track_genre",
        "streams",
        "trend",
        "mood",
        "energy_level",
    )
    return (
        model.rows(RANKINGS, build_slicer_filters(picks))
        .select(*display_cols)
        .distinct()
    )


def live_measures_by_region(
    model: SemanticModel, picks: SlicerSelections | None = None
) -> DataFrame:
    """Return the live card's measures per event region. Slicers filter events only by track."""
    return model.evaluate(
        ["total_events", "live_streams_today", "live_stream_spike"],
        {"event_region": Field(LIVE, "region")},
        build_slicer_filters(picks),
    )


def _evaluate_by_category(
    model: SemanticModel, measure: str, category: Field, picks: SlicerSelections | None
) -> DataFrame:
    return model.evaluate(
        [measure], {category.column: category}, build_slicer_filters(picks)
    )


def _top10_by(
    model: SemanticModel, column: str, picks: SlicerSelections | None
) -> DataFrame:
    filters = [*build_slicer_filters(picks), Filter(RANKINGS, "is_top10")]
    return model.evaluate(["top_10_tracks"], {column: Field(RANKINGS, column)}, filters)


def _order_by_value_desc(totals: DataFrame) -> list[Column]:
    category_col, value_col = totals.columns
    return [F.desc_nulls_last(value_col), F.asc_nulls_last(category_col)]
