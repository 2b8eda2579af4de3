"""Test refreshing the lakehouse layers and reading them from downstream jobs."""

from __future__ import annotations

import logging
from datetime import date

import pytest

from chartlake import schemas
from chartlake.jobs import catalog, merges, refresh
from chartlake.jobs.registry import JOBS, get_reference_sql
from chartlake.plans.layers import ArtistIdMismatchError
from chartlake.sources.catalog_csv import HEADER
from chartlake.sources.lakehouse import Lakehouse
from tests.support import (
    assert_same_rows,
    query,
    query_records,
    collect_sorted_rows,
    run_reference_sql,
    stopped_at,
)


@pytest.fixture(scope="module")
def refreshed(spark, awkward, tmp_path_factory) -> str:
    lakehouse_path = str(tmp_path_factory.mktemp("refreshed"))
    for job_name in (
        "bronze_layer_load",
        "silver_gold_refresh",
        "semantic_model_refresh",
    ):
        JOBS[job_name](spark, awkward, lakehouse=lakehouse_path)
    return lakehouse_path


@pytest.mark.parametrize(
    "name",
    [
        "overview_cards",
        "measures_across_tables",
        "filter_two_paths",
        "chart_runs",
        "dominant_genre_by_region",
        "live_vs_chart",
        "calendar_dimension",
    ],
)
def test_queries_read_refreshed_lakehouse_instead_of_landing_zone(
    spark, awkward, empty_delivery, refreshed, name
):
    assert_same_rows(
        JOBS[name](spark, empty_delivery, lakehouse=refreshed),
        run_reference_sql(awkward, name),
    )


def test_interrupted_full_refresh_recovers_on_rerun(
    spark, lake, sample_delivery, awkward
):
    refresh.lakehouse_full_refresh(spark, sample_delivery, lakehouse=lake)
    with stopped_at(
        Lakehouse, "overwrite", lambda *args: args[1] == "silver_tracks", after=False
    ):
        refresh.lakehouse_full_refresh(spark, awkward, lakehouse=lake)
    report_df = refresh.lakehouse_full_refresh(spark, awkward, lakehouse=lake)
    assert_same_rows(report_df, run_reference_sql(awkward, "lakehouse_full_refresh"))
    for table, row_count in collect_sorted_rows(report_df, "table_name", "row_count"):
        assert lake.read(table).count() == row_count


def test_jobs_reject_stale_artist_ids_after_artist_dimension_rebuild(
    spark, lake, awkward
):
    catalog.artist_dimension_build(spark, awkward, lakehouse=lake)
    for job in (refresh.silver_gold_refresh, merges.track_catalog_upsert):
        with pytest.raises(ArtistIdMismatchError):
            job(spark, awkward, lakehouse=lake)

    refresh.silver_tracks(spark, awkward, lakehouse=lake)
    catalog.track_dimension_build(spark, awkward, lakehouse=lake)
    with pytest.raises(ArtistIdMismatchError, match="silver_tracks"):
        refresh.gold_artist_performance(spark, awkward, lakehouse=lake)
    refresh.silver_gold_refresh(spark, awkward, lakehouse=lake)
    joined_df = lake.read("silver_tracks").join(
        lake.read("silver_artists"), "artist_id"
    )
    assert (
        collect_sorted_rows(joined_df, "primary_artist")
        == collect_sorted_rows(joined_df, "artist_name")
        != []
    )


def test_detects_refresh_interrupted_between_artist_and_track_writes(
    spark, lake, awkward
):
    refresh.bronze_layer_load(spark, awkward, lakehouse=lake)
    with stopped_at(
        Lakehouse, "overwrite", lambda *args: args[1] == "bronze_tracks", after=False
    ):
        refresh.lakehouse_full_refresh(spark, awkward, lakehouse=lake)
    with pytest.raises(ArtistIdMismatchError):
        refresh.gold_rising_tracks(spark, awkward, lakehouse=lake)
    refresh.bronze_layer_load(spark, awkward, lakehouse=lake)
    rising_tracks_df = refresh.gold_rising_tracks(spark, awkward, lakehouse=lake)
    assert_same_rows(rising_tracks_df, run_reference_sql(awkward, "gold_rising_tracks"))


def test_full_refresh_supports_csv_source(spark, lake, deliver, tmp_path):
    row_prefixes = [
        "T1,One,B; A,,90,pop",
        "T1,One,B,,90,rock",
        "T2,Two,C,,10,pop",
        "T3,Three,A,,50,pop",
    ]
    lines = [HEADER, *(prefix + "," * 10 for prefix in row_prefixes)]
    path = tmp_path / "catalog.csv"
    path.write_text("\n".join(lines))
    refresh.lakehouse_full_refresh(spark, deliver(), lakehouse=lake, csv_path=str(path))
    assert collect_sorted_rows(
        lake.read("silver_tracks"), "track_id", "artist_id", "track_genre"
    ) == [
        ("T1", "A0002", "pop"),
        ("T2", "A0003", "pop"),
        ("T3", "A0001", "pop"),
    ]
    assert collect_sorted_rows(
        lake.read("silver_artists"), "artist_name", "avg_popularity", "is_verified"
    ) == [
        ("A", 70.0, False),
        ("B", 90.0, True),
        ("C", 10.0, False),
    ]


def test_merged_chart_updates_propagate_to_gold_tables(spark, lake, awkward):
    merges.chart_history_upsert(spark, awkward, lakehouse=lake)
    refresh.silver_gold_refresh(spark, awkward, lakehouse=lake)
    merged_history_cte = (
        f"WITH chart_history AS ({get_reference_sql('chart_history_upsert')})"
    )
    for table in schemas.GOLD:
        assert_same_rows(
            lake.read(table),
            query(awkward, f"{merged_history_cte} FROM ({get_reference_sql(table)})"),
        )


def test_months_since_release_is_relative_to_run_date(spark, deliver):
    artist = {
        "artist_id": "A0001",
        "latest_release_year": 2024,
        "latest_release_month": 2,
    }
    artists_df = refresh.silver_artists(
        spark, deliver(artists=[artist]), run_date=date(2024, 3, 17)
    )
    assert collect_sorted_rows(
        artists_df, "latest_release_date", "months_since_release"
    ) == [(date(2024, 2, 1), 1.5)]


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("gold_genre_trends", "track_genre NULLS FIRST, region, week_date"),
        ("gold_weekly_rankings", "region, rank"),
        ("gold_rising_tracks", "regions_charting DESC, avg_rank"),
    ],
)
def test_gold_jobs_return_sorted_rows(spark, sample_delivery, many_tasks, name, order):
    sort_columns = [sort_expr.split()[0] for sort_expr in order.split(",")]
    expected = query(
        sample_delivery, f"{get_reference_sql(name)} ORDER BY {order}"
    ).select(sort_columns)
    assert (
        JOBS[name](spark, sample_delivery)
        .toArrow()
        .select(sort_columns)
        .equals(expected)
    )


def test_row_counts_are_logged(spark, awkward, caplog):
    with caplog.at_level(logging.INFO, "chartlake"):
        rows_written = refresh.silver_tracks(spark, awkward).count()
        assert catalog.catalog_top_tracks(spark, awkward, count=3).count() == 3
    distinct_track_count = len(
        query_records(awkward, "SELECT DISTINCT track_id FROM raw_tracks")
    )
    assert f"wrote {rows_written} rows to silver_tracks" in caplog.text
    assert f"top 3 of {distinct_track_count} different tracks" in caplog.text
