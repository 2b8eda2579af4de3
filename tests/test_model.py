"""Test semantic model filters, groupings, measures and slicers with non-default job arguments."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from chartlake.jobs import model, ontology, report
from chartlake.jobs.registry import get_reference_sql
from chartlake.operators.keys import DuplicateKeyError
from chartlake.operators.propagation import (
    Direction,
    Field,
    Filter,
    FilterContext,
    Relationship,
)
from chartlake.plans.model import ARTISTS, CALENDAR, LIVE, RANKINGS
from chartlake.plans.ontology import RANKING, EntityType, Property
from tests.awkward import generate_edge_case_data
from tests.support import (
    assert_same_rows,
    query,
    collect_sorted_rows,
    run_reference_sql,
)

RELATIONSHIPS = [
    Relationship("song_to_band", "songs", "band", "bands", "name"),
    Relationship("play_to_song", "plays", "song", "songs", "song", many_to_many=True),
]


@pytest.fixture
def context(frame):
    tables = {
        "bands": frame(
            "name string, size string", [("A", "big"), ("B", None), (None, "big")]
        ),
        "songs": frame(
            "song string, band string",
            [
                ("duet", "A"),
                ("duet", "A"),
                ("duet", "B"),
                ("solo", "B"),
                ("stray", None),
            ],
        ),
        "plays": frame(
            "song string", [("duet",), ("duet",), ("solo",), ("stray",), (None,)]
        ),
    }
    return lambda *filters, **kwargs: FilterContext(
        tables.get, RELATIONSHIPS, filters, **kwargs
    )


def test_unfiltered_context_preserves_unmatched_rows(context):
    assert context().rows("plays").count() == 5


def test_filter_propagation_does_not_duplicate_rows_or_match_null_keys(context):
    assert (
        collect_sorted_rows(context(Filter("bands", "size = 'big'")).rows("plays"))
        == [("duet",)] * 2
    )


@pytest.mark.parametrize(
    ("direction", "bands", "plays"),
    [(Direction.FORWARD, 2, 0), (Direction.BACKWARD, 0, 1), (Direction.BOTH, 0, 0)],
)
def test_filters_propagate_only_in_configured_direction(
    context, direction, bands, plays
):
    filters = [Filter("bands", "size = 'big'"), Filter("plays", "song = 'solo'")]
    filtered_context = context(*filters, direction=direction)
    assert (
        filtered_context.rows("bands").count(),
        filtered_context.rows("plays").count(),
    ) == (bands, plays)


def test_row_is_counted_once_per_related_group(context):
    grouped_context = context(groups={"size": Field("bands", "size")})
    assert collect_sorted_rows(
        grouped_context.totals("plays", {"plays": F.count("*")})
    ) == [(None, 3), ("big", 2)]
    assert collect_sorted_rows(
        grouped_context.rows("plays").groupBy("size").count()
    ) == [(None, 3), ("big", 2)]


def test_rejects_cyclic_relationships():
    cyclic_relationship = Relationship("play_to_band", "plays", "band", "bands", "name")
    with pytest.raises(ValueError, match="play_to_band"):
        FilterContext({}.get, [*RELATIONSHIPS, cyclic_relationship])


def test_measure_repeats_total_when_grouping_does_not_propagate_to_its_table(
    spark, sample_delivery
):
    group_by = {"region": Field(RANKINGS, "region")}
    measures = ["top_10_tracks", "total_streams"]
    result_df = model.measures_across_tables(
        spark, sample_delivery, measures=measures, by=group_by
    )
    [(total,)] = collect_sorted_rows(
        run_reference_sql(sample_delivery, "overview_cards"), "total_streams"
    )
    region_rows = collect_sorted_rows(
        run_reference_sql(sample_delivery, "top10_by_region")
    )
    assert collect_sorted_rows(result_df.filter("top_10_tracks > 0")) == [
        (*row, total) for row in region_rows
    ]


def test_measures_grouped_by_two_tables_and_filtered_by_third(spark, sample_delivery):
    result_df = model.measures_across_tables(
        spark,
        sample_delivery,
        measures=["total_events"],
        by={
            "tier": Field(ARTISTS, "listener_tier"),
            "platform": Field(LIVE, "platform"),
        },
        filters=[Filter(RANKINGS, "region = 'Spain'")],
    )
    expected_sql = f"""
        SELECT listener_tier AS tier, platform, count(*) AS total_events
        FROM live_events
        JOIN ({get_reference_sql("gold_rising_tracks")}) USING (track_id)
        SEMI JOIN ({get_reference_sql("gold_weekly_rankings")} WHERE region = 'Spain') USING (track_id)
        GROUP BY ALL
    """
    assert_same_rows(result_df, query(sample_delivery, expected_sql))


def test_live_measures_can_be_grouped_by_calendar_fields(spark, awkward):
    group_by = {name: Field(CALENDAR, name) for name in ("year", "month")}
    result_df = model.measures_across_tables(
        spark, awkward, measures=["live_streams_today"], by=group_by
    )
    expected_sql = f"""
        SELECT year(period_start) AS year, label AS month, live_streams AS live_streams_today
        FROM ({get_reference_sql("live_date_drilldown")})
        WHERE level = 'month'
    """
    assert_same_rows(result_df, query(awkward, expected_sql))


def test_slicer_matches_null_and_ignores_empty_selection(spark, awkward):
    selections = {"primary_genre": [None, "rock"], "listener_tier": []}
    expected_sql = f"""
        SELECT artist_name FROM ({get_reference_sql("gold_artist_performance")})
        WHERE primary_genre IS NULL OR primary_genre = 'rock'
    """
    result_df = report.artist_page_sliced(spark, awkward, picks=selections)
    assert_same_rows(result_df.select("artist_name"), query(awkward, expected_sql))


def test_rejects_invalid_measures_and_slicers(spark, awkward):
    with pytest.raises(ValueError, match="unknown measures"):
        model.measures_across_tables(spark, awkward, measures=["loudness"])
    with pytest.raises(ValueError, match="unknown slicer"):
        report.top10_by_region(spark, awkward, picks={"country": ["Spain"]})
    with pytest.raises(TypeError, match="list of values"):
        report.top10_by_region(spark, awkward, picks={"region": "Spain"})


def test_model_refresh_rejects_duplicate_artist_names(spark, deliver):
    tables = generate_edge_case_data(seed=1)
    tables["artists"] = [
        {**artist, "artist_name": "Same"} for artist in tables["artists"]
    ]
    with pytest.raises(DuplicateKeyError, match="rising_to_artists"):
        model.semantic_model_refresh(spark, deliver(**tables))


def test_entity_tables_match_entity_type_definitions(spark, lake, awkward):
    properties = [
        Property("id", "String", "artist_id"),
        Property("entries", "Double", "chart_appearances"),
        Property("inactive_artists", "BigInt"),
    ]
    entity_types = [EntityType(ARTISTS, ["id"], properties, has_identity=True), RANKING]
    ontology.ontology_entity_load(
        spark, awkward, lakehouse=lake, entity_types=entity_types
    )
    select_clause = "SELECT artist_id AS id, chart_appearances::DOUBLE AS entries"
    expected = query(awkward, f"{select_clause} FROM ({get_reference_sql(ARTISTS)})")
    assert_same_rows(lake.read(f"entity_{ARTISTS}"), expected)
    assert_same_rows(
        lake.read(f"entity_{RANKINGS}"), run_reference_sql(awkward, RANKINGS)
    )


def test_entity_ids_must_be_unique(spark, awkward):
    with pytest.raises(DuplicateKeyError, match=RANKINGS):
        entity_types = [replace(RANKING, has_identity=True)]
        ontology.ontology_entity_load(spark, awkward, entity_types=entity_types)
