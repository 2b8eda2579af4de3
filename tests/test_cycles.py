"""End-to-end tests for scheduled pipelines and the backfill: recovery, reruns and output tables."""

from __future__ import annotations

from datetime import date
from unittest.mock import patch

import pytest

from chartlake import schemas
from chartlake.jobs import cycles, refresh
from chartlake.plans import business
from chartlake.plans.layers import Layers
from chartlake.sources.lakehouse import Lakehouse
from tests.awkward import MONDAYS, TUESDAYS, generate_edge_case_data
from tests.support import (
    assert_same_rows,
    queries_run,
    collect_sorted_rows,
    count_scanned_rows,
    run_reference_sql,
    stopped_at,
)


def test_weekly_refresh_reruns_idempotently_after_crash(spark, lake, awkward):
    with stopped_at(
        Lakehouse, "merge", lambda *args: args[1] == "bronze_tracks", after=False
    ):
        cycles.lakehouse_incremental_refresh(spark, awkward, lakehouse=lake)
    for _ in range(2):
        artists_df = cycles.lakehouse_incremental_refresh(
            spark, awkward, lakehouse=lake
        )
        assert_same_rows(
            artists_df, run_reference_sql(awkward, "lakehouse_incremental_refresh")
        )
    row_counts = dict(
        collect_sorted_rows(lake.read("refresh_report"), "table_name", "row_count")
    )
    assert row_counts == {
        name: lake.read(name).count() for name in refresh.CONTROL_COLUMNS
    }


def assert_control_totals_match(lake: Lakehouse) -> None:
    reported_totals = {
        row.table_name: row[1:] for row in lake.read("refresh_report").collect()
    }
    for name, column in refresh.CONTROL_COLUMNS.items():
        values = [
            value or 0 for (value,) in collect_sorted_rows(lake.read(name), column)
        ]
        assert reported_totals[name] == (len(values), sum(values))


def test_bronze_counts_and_silver_writes_share_one_scan(spark, lake, awkward):
    refresh.bronze_layer_load(spark, awkward, lakehouse=lake)
    with queries_run() as queries:
        refresh.silver_gold_refresh(spark, awkward, lakehouse=lake, count_bronze=True)
    for name in schemas.BRONZE:
        assert count_scanned_rows(queries, name) == lake.read(name).count()
    assert_control_totals_match(lake)


def test_weekly_refresh_reports_zero_totals_for_empty_input(
    spark, lake, empty_delivery
):
    cycles.lakehouse_incremental_refresh(spark, empty_delivery, lakehouse=lake)
    assert_control_totals_match(lake)


def test_recounts_bronze_when_observed_metrics_are_double_counted(spark, lake, awkward):
    def observe_doubled_count(layers, name, count, total, observe=Layers.observe):
        return observe(layers, name, (2 * count).alias("row_count"), total)

    with patch.object(Layers, "observe", observe_doubled_count):
        cycles.lakehouse_incremental_refresh(spark, awkward, lakehouse=lake)
    assert_control_totals_match(lake)


def test_weekly_refresh_aggregates_chart_and_looks_up_track_artists_once(
    spark, lake, awkward
):
    with queries_run() as queries:
        artists_df = cycles.lakehouse_incremental_refresh(
            spark, awkward, lakehouse=lake
        )
    layers = Layers(spark, awkward, lakehouse=lake)
    expected_scans = [
        layers["silver_chart_history"],
        layers.recent_chart(4),
        layers.recent_chart(1),
    ]
    assert count_scanned_rows(queries, "silver_chart_history") == sum(
        df.count() for df in expected_scans
    )
    assert (
        count_scanned_rows([artists_df], "silver_tracks")
        == layers["silver_tracks"].count()
    )


def test_current_chart_counts_include_duplicates_but_not_null_or_unmatched_keys(frame):
    performance_df = frame(
        "artist_id string", [("A",), ("B",), ("B",), ("C",), (None,)]
    )
    track_artists = [("T", "A"), ("T", "A"), ("U", "B"), ("V", None), (None, "C")]
    tracks_df = frame("track_id string, artist_id string", track_artists)
    rising_df = frame("track_id string", [("T",), ("V",), (None,)])
    rankings_df = frame("track_id string", [(key,) for key in [*"TTUVW", None]])
    assert collect_sorted_rows(
        business.with_current_chart_counts(
            performance_df, rising_df, rankings_df, tracks_df
        )
    ) == [
        (None, 0, 0),
        ("A", 2, 4),
        ("B", 0, 1),
        ("B", 0, 1),
        ("C", 0, 0),
    ]


def test_model_includes_out_of_order_events(spark, lake, deliver):
    tables = generate_edge_case_data(seed=4)
    events = tables.pop("live_events")
    messages = tables.pop("live_messages")
    source = deliver(**tables)
    for batch in (1, 0):
        deliver(live_events=events[batch::2], live_messages=messages[batch::2])
        regions_df = cycles.event_table_to_model(spark, source, lakehouse=lake)
    assert_same_rows(regions_df, run_reference_sql(source, "event_table_to_model"))
    assert lake.has("calendar")


def test_published_tables_are_queryable_from_new_session(
    spark, lake, awkward, empty_delivery
):
    cycles.named_tables_publish(spark, awkward, lakehouse=lake)
    result_df = cycles.named_tables_publish(spark, awkward, lakehouse=lake)
    assert_same_rows(result_df, run_reference_sql(awkward, "named_tables_publish"))

    new_session_layers = Layers(
        spark.newSession(), empty_delivery, lakehouse=lake.folder.uri
    )
    [(summary_total, event_count)] = collect_sorted_rows(
        new_session_layers.sql(
            "SELECT sum(total_events), (SELECT count(*) FROM streaming_events)"
            " FROM Streaming_Summary"
        )
    )
    assert summary_total == event_count > 0


def test_published_gold_tables_share_chart_history_scans(spark, lake, awkward):
    with queries_run() as queries:
        cycles.named_tables_publish(spark, awkward, lakehouse=lake)
    # Three scans: one aggregates by track, one finds the latest dates, and one reads their rows.
    chart_row_count = Layers(spark, awkward)["chart_history"].count()
    assert count_scanned_rows(queries, "chart_history.parquet") == 3 * chart_row_count
    for name in schemas.GOLD:
        assert_same_rows(lake.read(name), run_reference_sql(awkward, name))


@pytest.mark.parametrize(
    "weeks", [[], [None, "soon"], [None, "soon", "1582-10-10"], MONDAYS[-6:]]
)
def test_shared_scans_handle_nulls_duplicates_and_edge_case_dates(
    spark, deliver, weeks
):
    entry = {
        "track_id": "T",
        "region": "Spain",
        "rank": 3,
        "streams": 5,
        "trend": "MOVE_UP",
    }
    variants = [
        entry,
        entry | {"rank": 40},
        entry | {"track_id": "U", "streams": None},
    ] * 2
    variants += [
        entry | {column: None} for column in ("track_id", "region", "streams", "trend")
    ]
    variants += [
        entry | {"track_id": track_id, "trend": "MOVE_DOWN"} for track_id in "UV"
    ]
    source = deliver(
        chart_history=[row | {"week_date": week} for row in variants for week in weeks],
        tracks=[
            {"track_id": key, "artist_id": "A", "danceability": 1}
            for key in [*"TUV", None]
        ],
        artists=[
            {"artist_id": "A", "latest_release_year": 2020, "latest_release_month": 1}
        ],
    )
    layers = Layers(spark, source)
    layers.prepare_gold()
    for name in schemas.GOLD:
        assert_same_rows(layers[name], run_reference_sql(source, name))


def test_null_rank_counts_as_appearance_but_is_excluded_from_rising_average(
    spark, deliver
):
    entry = {"track_id": "T", "trend": "MOVE_UP"}
    source = deliver(
        chart_history=[entry | {"rank": rank} for rank in (2, 4, None)],
        tracks=[{"track_id": "T", "artist_id": "A", "danceability": 1}],
        artists=[
            {"artist_id": "A", "latest_release_year": 2020, "latest_release_month": 1}
        ],
    )
    layers = Layers(spark, source)
    layers.prepare_gold()
    assert collect_sorted_rows(layers["gold_artist_performance"], "avg_chart_rank") == [
        (2.0,)
    ]
    assert collect_sorted_rows(
        layers["gold_rising_tracks"], "avg_rank", "top10_regions"
    ) == [(3.0, 2)]


def test_backfilled_snapshot_matches_point_in_time_refresh(
    spark, lake, awkward, deliver
):
    refresh.gold_history_backfill(spark, awkward, lakehouse=lake)
    assert lake.names() == sorted(schemas.GOLD_HISTORY)

    as_of_date = "2025-06-30"
    tables = generate_edge_case_data(seed=1)
    as_of_weeks = [week for week in MONDAYS + TUESDAYS if week <= as_of_date]
    as_of_entries = [
        entry for entry in tables["chart_history"] if entry["week_date"] in as_of_weeks
    ]
    source = deliver(**tables | {"chart_history": as_of_entries})
    as_of_layers = Layers(spark, source, run_date=date.fromisoformat(as_of_date))
    for name in schemas.GOLD:
        snapshot_df = lake.read(f"{name}_history").filter(f"run_date = '{as_of_date}'")
        assert_same_rows(snapshot_df.drop("run_date"), as_of_layers[name])
