"""Tests that the snapshot and event store write large date partitions to few files, unshuffled."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.jobs import cycles, merges, model
from chartlake.operators import repeats
from chartlake.plans import periods
from chartlake.plans.layers import Layers
from chartlake.sources.lakehouse import Lakehouse
from chartlake.sources.landing import Landing
from chartlake.sources.layout import LAYOUTS
from tests.awkward import RUN_DAY, make_message
from tests.support import (
    assert_same_rows,
    list_data_files,
    queries_run,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
    run_reference_sql,
)

EVENT_COPY_TABLES = ("live_snapshot", "event_store")
LARGE_DAY_ROWS = 12_000


def event(event_id: str | None, days_ago: int = 0, region: str = "Spain") -> dict:
    timestamp = RUN_DAY - timedelta(days=days_ago)
    return {
        "event_id": event_id,
        "track_id": "T",
        "region": region,
        "event_timestamp": timestamp,
    }


def make_large_day_events() -> list[dict]:
    return [event(f"e{number}") for number in range(LARGE_DAY_ROWS)]


def count_files_per_day(lake: Lakehouse, table_name: str) -> list[int]:
    return sorted(
        Counter(
            Path(file).parent for file in list_data_files(lake.folder / table_name)
        ).values()
    )


def shuffled_rows(result: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    result.collect()
    return sum_shuffle_records(
        result._jdf.queryExecution().executedPlan().executedPlan()
    )


def test_large_date_partition_is_copied_without_shuffle(spark, lake, deliver):
    events = [*make_large_day_events(), event("e1"), event("early", 5)]
    queued_events = [
        event("e2", 3, "Peru"),
        event("new", 0, "Chile"),
        event("new", 1, "Peru"),
    ]
    messages = [
        make_message(payload, index) for index, payload in enumerate(queued_events)
    ]
    source = deliver(live_events=events, live_messages=messages)
    with patch.object(
        Lakehouse, "writer", autospec=True, side_effect=Lakehouse.writer
    ) as writer_spy:
        regions_df = cycles.event_table_to_model(spark, source, lakehouse=lake)
    assert_same_rows(regions_df, run_reference_sql(source, "event_table_to_model"))

    written_dfs = [call.args[1] for call in writer_spy.call_args_list]
    event_columns = {*schemas.PLAYER_EVENT, "event_date"}
    copy_dfs = [
        df for df in written_dfs if set(df.columns) - {"message_id"} == event_columns
    ]
    # Only the small date partitions are shuffled: one row for the store, three for the snapshot.
    assert sorted(map(shuffled_rows, copy_dfs)) == [1, 3]

    deliver(live_events=[event("new", 2), event("later"), event("e3")])
    regions_df = cycles.event_table_to_model(spark, source, lakehouse=lake)
    assert_same_rows(regions_df, run_reference_sql(source, "event_table_to_model"))
    for name in EVENT_COPY_TABLES:
        for file in list_data_files(lake.folder / name):
            metadata = pq.read_metadata((lake.folder / name / file).uri)
            assert metadata.row_group(0).column(0).compression == "ZSTD"


def test_large_date_partition_spread_across_tasks_is_compacted(spark, lake, deliver):
    for part in range(8):
        source = deliver(live_events=make_large_day_events()[part::8])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        merges.live_store_merge_compact(spark, source, lakehouse=lake)
    assert lake.read("event_store").count() == LARGE_DAY_ROWS
    assert count_files_per_day(lake, "event_store") == [1]


@pytest.mark.parametrize(
    ("size", "moved"), [("1GB", LARGE_DAY_ROWS), ("256k", 0), ("262144", 0)]
)
def test_date_partition_is_shuffled_only_if_file_count_drops_significantly(
    spark, deliver, size, moved
):
    for part in range(8):
        source = deliver(live_events=make_large_day_events()[part::8])
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
    }
    with settings(spark, partition_conf):
        events_df = Landing(spark, source).read("live_events")
        assert shuffled_rows(LAYOUTS["live_snapshot"].arranged(events_df)) == moved


def test_keeps_events_with_null_timestamp_or_id_alongside_large_partition(
    spark, lake, deliver
):
    incomplete_events = [
        event("undated") | {"event_timestamp": None},
        event(None, 1),
        event(None, 1),
    ]
    source = deliver(live_events=make_large_day_events() + incomplete_events)
    merges.live_store_merge_compact(spark, source, lakehouse=lake)
    model.semantic_model_refresh(spark, source, lakehouse=lake)
    assert [lake.read(name).count() for name in EVENT_COPY_TABLES] == [
        LARGE_DAY_ROWS + 3,
        LARGE_DAY_ROWS + 2,
    ]


def test_event_copies_and_calendar_scan_only_required_partitions(spark, lake, deliver):
    incomplete_events = [
        event("undated") | {"event_timestamp": None},
        event(None, 1),
        event(None, 1),
    ]
    events = [
        *make_large_day_events(),
        *incomplete_events,
        event("e1"),
        event("first", 400),
        event("last", -1),
    ]
    with queries_run() as queries:
        cycles.event_table_to_model(spark, deliver(live_events=events), lakehouse=lake)

    # Five scans: one sizes the date partitions, two find duplicates, and one writes each copy.
    assert count_scanned_rows(queries, "streaming_events") == 5 * len(events)
    assert count_scanned_rows(queries, "live_snapshot") == 2
    assert_same_rows(lake.read("live_snapshot"), lake.read("streaming_events"))
    assert_same_rows(lake.read("event_store"), lake.read("streaming_events").distinct())
    assert lake.read("calendar").count() == 366 + 365


@pytest.mark.parametrize(
    "years", [[], ["2025"], ["0000", "2023", "2024", "2025", "+10000"]]
)
def test_calendar_from_stored_snapshot_covers_any_year_range(
    spark, lake, deliver, years
):
    source = deliver(live_events=[event(year) for year in [*years, None]])
    timestamp_expr = F.expr("timestamp(event_id || '-06-01 12:00:00Z')")
    events_df = Layers(spark, source)["live_snapshot"].withColumn(
        "event_timestamp", timestamp_expr
    )
    lake.overwrite("live_snapshot", events_df)
    range_exprs = "count(*) AS days", "min(year) AS first", "max(year) AS last"
    calendar_df = Layers(spark, source, lakehouse=lake)["calendar"]
    assert_same_rows(
        calendar_df.selectExpr(*range_exprs),
        periods.calendar(events_df).selectExpr(*range_exprs),
    )


def test_split_isolates_only_duplicate_keys_when_few_exist(frame):
    df = frame(
        "key string", [(key,) for key in [None, None, "7", *map(str, range(500))]]
    )
    unique_df, candidates_df = repeats.split_duplicate_candidates(df, "key")
    assert collect_sorted_rows(candidates_df) == [(None,), (None,), ("7",), ("7",)]
    assert unique_df.count() == 499


@pytest.mark.parametrize("repeated", [0, 10, 400])
def test_saturated_filter_never_classifies_duplicates_as_unique(frame, repeated):
    keys = [None, *map(str, range(499))]
    df = frame("key string", [(key,) for key in keys + keys[:repeated]])
    with patch.object(repeats, "_WORDS", 1):
        unique_df, candidates_df = repeats.split_duplicate_candidates(df, "key")
    assert_same_rows(unique_df.union(candidates_df), df)
    assert {key for (key,) in collect_sorted_rows(unique_df)}.isdisjoint(
        keys[:repeated]
    )
