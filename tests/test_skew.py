"""Skew tests: no single task gets all rows of a hot key or duplicate group (a third of a table).

The jobs run in a separate Spark application configured as a miniature cluster: nothing is small
enough to broadcast and partitions are tiny. Per-task row counts come from its event log.
"""

from __future__ import annotations

import json
import multiprocessing
import random
from collections import Counter
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from chartlake.jobs.registry import JOBS
from chartlake.session import build_session
from tests.awkward import MARKETS, MONDAYS, RUN_DAY
from tests.support import MANY_TASKS_CONF, SMALL_SESSION_CONF, write_landing_data

NUM_ROWS = 36_000
NUM_FILES = 6

# Jobs that join, sort or deduplicate a large table, one per strategy.
CHECKED_JOBS = [
    "artist_dimension_build",
    "track_catalog_upsert",
    "gold_weekly_rankings",
    "chart_history_upsert",
    "artist_performance_incremental",
    "live_store_merge_compact",
    "live_dedup_stream",
    "live_on_chart_stream",
    "filter_from_artists",
    "filter_two_paths",
    "filter_back_to_artists",
    "ontology_path_traversal",
    "region_briefing",
    "popular_artists",
    "chart_runs",
    "chart_trend_audit",
    "chart_from_live_events",
    "live_vs_chart",
    "live_daily_spikes",
    "key_uniqueness_check",
    "weighted_sample_per_group",
    "ontology_edge_load",
    "collaboration_components",
    "collaboration_influence",
    "live_events_replay",
    "region_chart_overlap",
    "gold_history_backfill",
]

MINI_CLUSTER_CONF = {
    **SMALL_SESSION_CONF,
    **MANY_TASKS_CONF,
    "spark.master": "local[8]",
    "spark.sql.shuffle.partitions": "24",
    "spark.shuffle.compress": "false",
    "spark.sql.files.maxRecordsPerFile": str(NUM_ROWS // 3 // NUM_FILES),
    # One file per task, as with files of a realistic size.
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    # The jobs must handle skew even without this recommended setting.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.maxPlanStringLength": "100",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.includeTaskMetricsAccumulators": "false",
    "spark.eventLog.rolling.enabled": "false",
}


def make_skewed_rows(index: int) -> dict[str, dict]:
    """Build one row per dataset. A third of rows are duplicates; another third share hot keys."""
    is_duplicate = index % 3 == 0
    is_hot = index % 3 < 2
    row_id = 0 if is_duplicate else index
    key = 0 if is_hot else index
    rng = random.Random(key)
    track_region = {"track_id": f"T{key}", "region": rng.choice(MARKETS)}
    week = MONDAYS[-1] if is_hot else rng.choice(MONDAYS)
    entry = {
        **track_region,
        "week_date": week,
        "rank": row_id,
        "streams": 5,
        "trend": "MOVE_UP",
    }
    event = {
        **track_region,
        "event_id": f"e{row_id}",
        "event_type": "stream",
        "completed": 1,
    }
    timestamp = RUN_DAY - timedelta(days=rng.randrange(3))
    payload = json.dumps(
        {**event, "event_timestamp": timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")}
    )
    track_fields = {
        "track_genre": f"genre {key % 20}",
        "popularity": 50,
        "danceability": 0.9,
    }
    credits = f"N{key};guest {row_id % 3000}"
    release = {
        "latest_release_year": 2020,
        "latest_release_month": 1,
        "monthly_listeners": 10**7,
    }
    return {
        "raw_tracks": {
            "row_no": index,
            "track_id": f"T{row_id}",
            "artists": credits,
            **track_fields,
        },
        "artist_reports": {
            "report_id": index,
            "artist_name": f"N{key}",
            "reported_at": timestamp,
        },
        "artists": {"artist_id": f"A{index}", "artist_name": f"N{index}", **release},
        "tracks": {"track_id": f"T{index}", "artist_id": f"A{key}", **track_fields},
        "chart_history": entry,
        "chart_updates": {**entry, "update_id": row_id, "rank": key},
        "live_events": {**event, "event_timestamp": timestamp},
        "live_messages": {
            "message_id": index,
            "received_at": timestamp,
            "payload": payload,
        },
    }


def run_jobs(source: str, scratch: Path) -> None:
    spark = build_session(
        "skew", {**MINI_CLUSTER_CONF, "spark.eventLog.dir": str(scratch / "log")}
    )
    spark.sparkContext.setLogLevel("ERROR")

    def run_job(name: str) -> None:
        spark.sparkContext.setLocalProperty("job_name", name)
        JOBS[name](spark, source).write.format("noop").mode("overwrite").save()

    with ThreadPoolExecutor(max_workers=3) as pool:
        list(pool.map(run_job, CHECKED_JOBS))
    spark.stop()


@pytest.fixture(scope="module")
def largest_task(tmp_path_factory) -> Counter:
    """Return each job's per-task maximum of shuffle rows ("read") and output rows ("written")."""
    scratch = tmp_path_factory.mktemp("skew")
    (scratch / "log").mkdir()
    source = write_landing_data(
        scratch / "landing", markets=[{"region": name} for name in MARKETS]
    )
    for start in range(0, NUM_ROWS, NUM_ROWS // NUM_FILES):
        rows = [
            make_skewed_rows(index)
            for index in range(start, start + NUM_ROWS // NUM_FILES)
        ]
        write_landing_data(
            Path(source), **{name: [row[name] for row in rows] for name in rows[0]}
        )
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_jobs, source, scratch).result()

    job_by_stage, max_task_rows = {}, Counter()
    [event_log] = (scratch / "log").glob("local-*")
    with event_log.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                    "job_name"
                ]
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                job, metrics = job_by_stage[event["Stage ID"]], event["Task Metrics"]
                max_task_rows |= {
                    (job, "read"): metrics["Shuffle Read Metrics"][
                        "Total Records Read"
                    ],
                    (job, "written"): metrics["Output Metrics"]["Records Written"],
                }
    return max_task_rows


@pytest.mark.parametrize("name", CHECKED_JOBS)
def test_shuffle_read_per_task_is_under_a_quarter_of_the_table(largest_task, name):
    assert 0 < largest_task[name, "read"] < NUM_ROWS / 4


def test_large_genre_edges_are_written_by_multiple_tasks(largest_task):
    assert 0 < largest_task["ontology_edge_load", "written"] < NUM_ROWS
