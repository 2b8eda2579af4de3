"""Test that physical plans avoid unnecessary scans, shuffles and sorts."""

from __future__ import annotations

import re
import shutil
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from chartlake.jobs import (
    catalog,
    charts,
    discovery,
    listening,
    model,
    quality,
    refresh,
    report,
)
from chartlake.operators.joins import lookup_join
from chartlake.plans.layers import Layers
from chartlake.sources.catalog_csv import get_valid_records, parse_lines
from chartlake.sources.messages import accepted_events, parse_messages
from tests.support import MANY_TASKS_CONF, get_final_plan, settings


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line
    ]


def columns_read(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: struct")[2]))


def test_rising_tracks_pushes_down_filters(spark, sample_delivery):
    plan = get_final_plan(Layers(spark, sample_delivery)["gold_rising_tracks"])
    [chart_scan], [tracks_scan] = find_file_scans(
        plan, "chart_history"
    ), find_file_scans(plan, "tracks")
    assert "In(trend, [MOVE_UP,NEW_ENTRY])" in chart_scan
    assert "GreaterThanOrEqual(danceability,0.7)" in tracks_scan
    assert columns_read(chart_scan) == {"track_id", "rank", "streams", "trend"}


def test_report_prunes_columns_unused_by_its_measure(spark, sample_delivery):
    plan = get_final_plan(report.streams_by_listener_tier(spark, sample_delivery))
    assert [*map(columns_read, find_file_scans(plan, "chart_history"))] == [
        {"track_id", "streams"}
    ]
    assert [*map(columns_read, find_file_scans(plan, "tracks"))] == [
        {"track_id", "artist_id"}
    ]


def test_recent_chart_prunes_older_partitions(spark, lake, awkward):
    refresh.silver_chart_history(spark, awkward, lakehouse=lake)
    plan = get_final_plan(Layers(spark, awkward, lakehouse=lake).recent_chart(1))
    [scan] = find_file_scans(plan, "silver_chart_history")
    assert re.search(r"PartitionFilters: \[[^\]]*week_date#\d+ = 2025-07-07", scan)


def test_live_hits_pushes_down_timestamp_and_event_type_filters(spark, sample_delivery):
    plan = get_final_plan(listening.live_hits_off_chart(spark, sample_delivery))
    [events_scan] = find_file_scans(plan, "live_events")
    for pushed_filter in ("GreaterThanOrEqual(event_timestamp", "EqualTo(event_type"):
        assert pushed_filter in events_scan
    assert re.search(r"BroadcastHashJoin \[coalesce\(region.*LeftSemi", plan)


def test_calendar_filter_is_pushed_down_to_every_event_scan(spark, lake, awkward):
    landing_scans = find_file_scans(
        get_final_plan(model.filter_from_calendar(spark, awkward)), "live_events"
    )
    assert landing_scans and all(
        "GreaterThanOrEqual(event_timestamp" in scan for scan in landing_scans
    )

    lake.overwrite("live_snapshot", Layers(spark, awkward)["live_snapshot"])
    plan = get_final_plan(model.filter_from_calendar(spark, awkward, lakehouse=lake))
    snapshot_scans = find_file_scans(plan, "live_snapshot")
    assert snapshot_scans and all(
        re.search(r"PartitionFilters: .*>= 2025-07-07", scan) for scan in snapshot_scans
    )


def test_completeness_grid_pushes_down_week_filter(spark, awkward):
    plan = get_final_plan(quality.chart_completeness_grid(spark, awkward, weeks=2))
    [chart_scan] = find_file_scans(plan, "chart_history")
    assert "GreaterThanOrEqual(week_date,2025-06-30)" in chart_scan


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (
            quality.region_allow_list_check,
            ["chart_history", "batch_events", "live_events"],
        ),
        (charts.chart_exit_prediction, ["chart_history"]),
    ],
)
def test_multi_step_jobs_scan_each_large_table_once(spark, awkward, job, tables):
    plans = []
    get_writer = type(spark.range(0)).write.fget

    def capture_plan_on_write(df):
        plans.append(get_final_plan(df))
        return get_writer(df)

    with patch.object(type(spark.range(0)), "write", property(capture_plan_on_write)):
        plans.append(get_final_plan(job(spark, awkward)))
    for table in tables:
        assert len(find_file_scans("\n".join(plans), f"{table}.parquet")) == 1


def test_live_measure_requires_only_live_events(spark, awkward, tmp_path):
    shutil.copytree(f"{awkward}/live_events.parquet", tmp_path / "live_events.parquet")
    result_df = model.measures_across_tables(
        spark, tmp_path, measures=["live_streams_today"], by={}
    )
    assert result_df.first().live_streams_today > 0


@pytest.mark.parametrize(
    "job", [catalog.catalog_dedup, discovery.weighted_sample_per_group]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_delivery, job):
    pre_shuffle_plan = get_final_plan(job(spark, sample_delivery)).partition(
        "Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit .*Partial", pre_shuffle_plan)


def test_csv_and_json_records_are_parsed_once(spark, awkward):
    layers = Layers(spark, awkward)
    catalog_df = get_valid_records(parse_lines(layers["catalog_lines"]))
    assert get_final_plan(catalog_df).count("regexp_extract_all") == 1
    events_df = accepted_events(parse_messages(layers["live_messages"]))
    assert get_final_plan(events_df).count("from_json") == 1


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(spark):
    skewed_key = F.expr("if(id % 3 = 0, 0, id)").alias("key")
    skewed_df = spark.range(0, 90_000, numPartitions=6).select(
        skewed_key, F.xxhash64("id").alias("value")
    )
    counts_df = spark.range(100).groupBy(skewed_key).count()
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, MANY_TASKS_CONF | skew_join_conf):
        assert "skew=true" in get_final_plan(
            lookup_join(skewed_df, counts_df, "key").groupBy("key").max("value")
        )
