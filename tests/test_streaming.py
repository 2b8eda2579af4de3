"""Check that streaming results are independent of micro-batch boundaries and interruptions."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from chartlake.jobs import live, merges, model, report
from chartlake.jobs.registry import JOBS, get_area_jobs
from chartlake.plans.layers import Layers
from chartlake.session import run_concurrently
from chartlake.sources.landing import BATCH_BYTES_SETTING, Landing
from chartlake.sources.messages import accepted_events
from chartlake.streaming.aggregates import TrackSummary
from chartlake.streaming.runner import run_streams
from tests.awkward import RUN_DAY, generate_edge_case_data, make_message
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_cases_concurrently,
    settings,
    run_reference_sql,
    stopped_at,
    write_landing_data,
)

# Streaming input dataset for each job. Jobs not listed here read ``live_events``.
STREAMING_INPUTS = {
    "live_ingest_stream": "live_messages",
    "live_path_end_to_end": "live_messages",
    "live_freshness_stream": "live_messages",
    "batch_events_hourly_stream": "batch_events",
    "artist_performance_incremental": "chart_updates",
}

# Table name used to query each job's output.
OUTPUT_TABLES = {
    "live_path_end_to_end": "streaming_summary",
    "live_dedup_stream": "unique_events",
    "live_on_chart_stream": "chart_events",
    "live_summary_stream": "streaming_summary",
    "live_measures_stream": "live_measures",
    "live_hourly_windows_stream": "hourly_windows",
    "live_leaderboard_stream": "leaderboard",
    "live_dominant_genre_stream": "dominant_genres",
    "live_freshness_stream": "queue_freshness",
    "batch_events_hourly_stream": "hourly_play_counts",
    "artist_performance_incremental": "artist_totals",
}


def remove_last_checkpoint_commit(lakehouse: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the last batch write."""
    commit = max(
        lakehouse.glob("_checkpoints/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink()


def make_stream_event(event_id: str, offset_hours: float, track_id: str = "T") -> dict:
    timestamp = RUN_DAY + timedelta(hours=offset_hours)
    fields = {"region": "Spain", "event_type": "stream", "event_timestamp": timestamp}
    return {"event_id": event_id, "track_id": track_id, **fields}


@pytest.fixture(scope="module")
def interrupted(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("interrupted")

    def run_case(name: str):
        landing = root / name / "landing"
        lakehouse = root / name / "lake"
        tables = generate_edge_case_data(seed=2)
        input_name = STREAMING_INPUTS.get(name, "live_events")
        input_rows = tables.pop(input_name)
        source = write_landing_data(landing, **tables)
        for part in range(3):
            write_landing_data(landing, **{input_name: input_rows[part::3]})
            result_df = JOBS[name](spark, source, lakehouse=str(lakehouse))
            if part == 1:
                remove_last_checkpoint_commit(lakehouse)
        return result_df.toArrow(), run_reference_sql(source, name), str(lakehouse)

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("name", get_area_jobs(live))
def test_restarts_and_batch_replay_are_idempotent(interrupted, name):
    result, expected, _ = interrupted[(name,)].result()
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", OUTPUT_TABLES)
def test_output_table_is_queryable_with_sql(spark, interrupted, empty_delivery, name):
    _, expected, lakehouse = interrupted[(name,)].result()
    layers = Layers(spark.newSession(), empty_delivery, lakehouse=lakehouse)
    assert_same_rows(layers.sql(f"SELECT * FROM {OUTPUT_TABLES[name]}"), expected)


def test_backlog_is_processed_in_size_limited_batches(spark, lake, deliver):
    events = generate_edge_case_data(seed=3)["live_events"]
    source, *_ = [deliver(live_events=events[part::9]) for part in range(9)]
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        summary_df = live.live_summary_stream(spark, source, lakehouse=lake)
    assert_same_rows(summary_df, run_reference_sql(source, "live_summary_stream"))
    assert_same_rows(lake.read("streaming_summary"), summary_df)
    assert len(lake.folder.matches("_checkpoints/*/commits/[0-9]*")) == 9


def test_micro_batch_queries_clean_up_shuffle_files(spark, lake, awkward):
    def get_cleanup_mode(df) -> str:
        return df.distinct()._jdf.queryExecution().shuffleCleanupMode().toString()

    landing = Landing(spark, awkward)
    cleanup_modes = []
    writer = landing.stream("live_events").writeStream
    writer = writer.foreachBatch(
        lambda df, _: cleanup_modes.append(get_cleanup_mode(df))
    )
    run_streams(lake, {"events": writer}, continuous=False)
    assert cleanup_modes == ["RemoveShuffleFiles"]
    assert get_cleanup_mode(landing.read("live_events")) == "DoNotCleanup"


def test_parsed_messages_are_cached_before_concurrent_writes(spark, lake, awkward):
    was_cached = []

    def record_cache_state_and_run(session, writes):
        [parsed_df] = accepted_events_spy.call_args.args
        cache = (
            parsed_df.select("*")._jdf.queryExecution().optimizedPlan().cacheBuilder()
        )
        was_cached.append(cache.isCachedColumnBuffersLoaded())
        return run_concurrently(session, writes)

    with (
        patch(
            "chartlake.streaming.ingest.accepted_events", wraps=accepted_events
        ) as accepted_events_spy,
        patch(
            "chartlake.streaming.ingest.run_concurrently", record_cache_state_and_run
        ),
    ):
        events_df = live.live_ingest_stream(spark, awkward, lakehouse=lake)
    assert was_cached == [True]
    assert_same_rows(events_df, run_reference_sql(awkward, "live_ingest_stream"))
    messages_df = Landing(spark, awkward).read("live_messages")
    assert (
        events_df.count() + lake.read("rejected_messages").count()
        == messages_df.count()
    )


def test_files_are_ingested_regardless_of_age(spark, lake, deliver):
    live.live_measures_stream(
        spark, deliver(live_events=[make_stream_event("a", 0)]), lakehouse=lake
    )
    source = deliver(live_events=[make_stream_event("b", 0)])
    a_year_ago = time.time() - timedelta(days=365).total_seconds()
    os.utime(max(Path(source).glob("live_events.parquet/*")), (a_year_ago, a_year_ago))
    measures_df = live.live_measures_stream(spark, source, lakehouse=lake)
    assert collect_sorted_rows(measures_df, "live_streams") == [(2,)]


def test_events_and_summary_are_consistent_after_failure_between_writes(
    spark, lake, awkward
):
    with stopped_at(TrackSummary, "add_batch", lambda *_: True, after=False):
        live.live_path_end_to_end(spark, awkward, lakehouse=lake)
    summary_df = live.live_path_end_to_end(spark, awkward, lakehouse=lake)
    assert_same_rows(summary_df, run_reference_sql(awkward, "live_path_end_to_end"))

    num_events = sum(
        count for (count,) in collect_sorted_rows(summary_df, "total_events")
    )
    model.semantic_model_refresh(spark, awkward, lakehouse=lake)
    assert (
        lake.read("streaming_events").count()
        == lake.read("live_snapshot").count()
        == num_events
    )


@pytest.mark.parametrize("ingest", [live.live_ingest_stream, live.live_path_end_to_end])
def test_report_includes_ingested_messages_and_later_files(
    spark, lake, deliver, ingest
):
    messages = [
        make_message(make_stream_event(event_id, 0), i)
        for i, event_id in enumerate("ab")
    ]
    ingest(
        spark,
        deliver(live_events=[make_stream_event("a", 0)], live_messages=messages),
        lakehouse=lake,
    )
    source = deliver(live_events=[make_stream_event("c", -30)] * 2)

    def get_reported_stream_count() -> int:
        return (
            report.overview_cards(spark, source, lakehouse=lake)
            .first()
            .live_streams_today
        )

    assert get_reported_stream_count() == 5
    merges.live_store_merge_compact(spark, source, lakehouse=lake)
    model.semantic_model_refresh(spark, source, lakehouse=lake)
    assert get_reported_stream_count() == 5
    assert collect_sorted_rows(lake.read("event_store"), "event_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_continuous_ingest_processes_new_files_until_stopped(spark, lake, deliver):
    messages = generate_edge_case_data(seed=3)["live_messages"]
    tables = ("streaming_events", "rejected_messages")

    def wait_for_row_count(expected: int) -> None:
        deadline = time.monotonic() + 60
        while (
            sum(lake.read(name).count() for name in tables if lake.has(name))
            != expected
        ):
            assert time.monotonic() < deadline and not ingest_future.done()
            time.sleep(0.5)

    source = deliver(live_messages=messages[:100])
    with ThreadPoolExecutor() as pool:
        ingest_future = pool.submit(
            live.live_ingest_stream, spark, source, lakehouse=lake, continuous=True
        )
        try:
            wait_for_row_count(100)
            deliver(live_messages=messages[100:])
            wait_for_row_count(len(messages))
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        ingest_future.result(), run_reference_sql(source, "live_ingest_stream")
    )


def test_leaderboard_window_slides_and_counts_late_events_within_it(
    spark, lake, deliver
):
    def update_leaderboard(*events):
        df = live.live_leaderboard_stream(
            spark, deliver(live_events=events), lakehouse=lake
        )
        return collect_sorted_rows(df, "position", "track_id", "stream_count")

    deliver(markets=[{"region": "Spain"}])
    first_batch = [
        make_stream_event("a", 0.9, "early"),
        make_stream_event("b", 1, "edge"),
    ]
    assert update_leaderboard(*first_batch) == [(1, "early", 1), (2, "edge", 1)]
    assert update_leaderboard(
        make_stream_event("c", 24.99) | {"event_type": "skip"}
    ) == [(1, "edge", 1)]
    assert update_leaderboard(*first_batch, make_stream_event("d", 1, "edge")) == [
        (1, "edge", 2)
    ]


def test_very_late_events_are_kept_and_deduplicated(spark, lake, deliver):
    for event_ids in (["a"], ["b"], ["c"], ["a", "d"]):
        events = [
            make_stream_event(event_id, 10_000 if event_id in "bc" else 0)
            for event_id in event_ids
        ]
        deduplicated_df = live.live_dedup_stream(
            spark, deliver(live_events=events), lakehouse=lake
        )
    assert collect_sorted_rows(deduplicated_df, "event_id") == [
        (event_id,) for event_id in "abcd"
    ]
