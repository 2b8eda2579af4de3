"""Test that merges are idempotent, recover from crashes and do not depend on delivery order."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from chartlake.jobs import merges, refresh
from chartlake.jobs.registry import get_reference_sql
from chartlake.sources.lakehouse import Lakehouse
from chartlake.sources.storage import StoragePath
from tests.awkward import RUN_DAY, generate_edge_case_data, make_message
from tests.support import (
    assert_same_rows,
    list_data_files,
    query,
    collect_sorted_rows,
    run_reference_sql,
    stopped_at,
    write_landing_data,
)


def crash_while_publishing():
    return stopped_at(
        StoragePath, "write_text", lambda _, text: text == "published", after=False
    )


def simulate_partial_publish(lake: Lakehouse, table: str, old_files: set[str]) -> None:
    """Delete a table's new data files to simulate a crash right after its old files were dropped."""
    for file in list_data_files(lake.folder / table) - old_files:
        Path(lake.folder.uri, table, file).unlink()


def get_partition_dirs(files: set[str]) -> set[str]:
    return {file.partition("/")[0] for file in files}


def event(event_id: str, days_ago: int) -> dict:
    return {
        "event_id": event_id,
        "track_id": "T",
        "event_timestamp": RUN_DAY - timedelta(days_ago),
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (merges.track_catalog_upsert, "bronze_tracks"),
        (merges.artist_reports_upsert, "bronze_artists"),
        (merges.chart_history_upsert, "bronze_chart_history"),
    ],
)
def test_interrupted_merge_recovers_on_rerun(spark, lake, awkward, job, table):
    refresh.bronze_layer_load(spark, awkward, lakehouse=lake)
    old_files = list_data_files(lake.folder / table)
    with crash_while_publishing():
        job(spark, awkward, lakehouse=lake)
    simulate_partial_publish(lake, table, old_files)

    job(spark, awkward, lakehouse=lake.folder.uri)
    assert_same_rows(
        lake.read(table),
        run_reference_sql(awkward, job.__name__).drop_columns("change"),
    )


def test_incremental_genre_trends_match_full_recompute_after_crash(
    spark, lake, awkward
):
    with crash_while_publishing():
        merges.genre_trends_roll_forward(spark, awkward, lakehouse=lake)
    simulate_partial_publish(lake, "gold_genre_trends", set())

    changes_df = merges.genre_trends_roll_forward(spark, awkward, lakehouse=lake)
    assert_same_rows(
        changes_df, run_reference_sql(awkward, "genre_trends_roll_forward")
    )
    assert_same_rows(
        lake.read("genre_trend_changes").select(changes_df.columns), changes_df
    )
    merged_history_cte = (
        f"WITH chart_history AS ({get_reference_sql('chart_history_upsert')})"
    )
    expected = query(
        awkward, f"{merged_history_cte} FROM ({get_reference_sql('gold_genre_trends')})"
    )
    assert_same_rows(lake.read("gold_genre_trends"), expected)


def test_out_of_order_update_does_not_overwrite_newer_record(
    spark, lake, awkward, tmp_path
):
    tables = generate_edge_case_data(seed=1)
    newest_first = sorted(
        tables["chart_updates"], key=lambda update: -update["update_id"]
    )
    for batch_id, updates in enumerate([newest_first[:90], newest_first[90:]]):
        source = write_landing_data(
            tmp_path / str(batch_id),
            chart_history=tables["chart_history"],
            chart_updates=updates,
        )
        merged_df = merges.chart_history_upsert(spark, source, lakehouse=lake)
    assert_same_rows(merged_df, run_reference_sql(awkward, "chart_history_upsert"))


def test_upsert_rewrites_only_changed_month_partitions(spark, lake, deliver):
    entry = {"track_id": "T", "region": "Spain", "rank": 1}
    history = [
        {**entry, "week_date": week_date}
        for week_date in ("2025-06-30", "2025-07-07", "soon")
    ]
    merges.chart_history_upsert(spark, deliver(chart_history=history), lakehouse=lake)
    files_before = list_data_files(lake.folder / "bronze_chart_history")

    update = {**entry, "week_date": "2025-07-07", "update_id": 1, "streams": 5}
    merged_df = merges.chart_history_upsert(
        spark, deliver(chart_updates=[update]), lakehouse=lake
    )
    changed_files = files_before ^ list_data_files(lake.folder / "bronze_chart_history")
    assert get_partition_dirs(changed_files) == {"chart_month=2025-07-01"}
    assert collect_sorted_rows(merged_df, "week_date", "streams", "change") == [
        ("2025-06-30", None, "kept"),
        ("2025-07-07", 5, "replaced"),
        ("soon", None, "kept"),
    ]


def test_late_events_rewrite_only_their_date_partition(spark, lake, deliver):
    def run_merge(**tables):
        files_before = list_data_files(lake.folder / "event_store")
        daily_counts_df = merges.live_store_merge_compact(
            spark, deliver(**tables), lakehouse=lake
        )
        changed_partitions = get_partition_dirs(
            files_before ^ list_data_files(lake.folder / "event_store")
        )
        return [
            row[1:3] for row in collect_sorted_rows(daily_counts_df)
        ], changed_partitions

    stored_events = [event("old", 2), event("old", 2), event("new", 0)]
    assert run_merge(live_events=stored_events)[0] == [(1, 0), (1, 0)]

    queued_events = [event("late", 2), event("late", 0), event("new", 2)]
    messages = [
        make_message(record, message_id)
        for message_id, record in enumerate(queued_events)
    ]
    assert run_merge(live_messages=messages) == (
        [(1, 1), (1, 0)],
        {"event_date=2025-07-05"},
    )
    assert run_merge() == ([(1, 1), (1, 0)], set())
    assert run_merge(live_events=[event("later", 0)]) == (
        [(1, 1), (2, 0)],
        {"event_date=2025-07-07"},
    )
    assert len(list_data_files(lake.folder / "event_store")) == 2


def test_delivered_event_replaces_its_message_across_date_partitions(
    spark, lake, deliver
):
    source = deliver(live_messages=[make_message(event("a", 3), 1)])
    merges.live_store_merge_compact(spark, source, lakehouse=lake)
    deliver(live_events=[event("a", 0)])
    with crash_while_publishing():
        merges.live_store_merge_compact(spark, source, lakehouse=lake)
    daily_counts_df = merges.live_store_merge_compact(spark, source, lakehouse=lake)
    assert collect_sorted_rows(
        daily_counts_df, "event_date", "stored_events", "added_events"
    ) == [(RUN_DAY.date(), 1, 0)]
