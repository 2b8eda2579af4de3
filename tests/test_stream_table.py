"""Test live table storage: batch replay, compaction, folder reuse and read isolation."""

from __future__ import annotations

from pathlib import Path

import pytest

from chartlake.live_tables import LiveTable
from chartlake.schemas import BIGINT
from chartlake.sources.storage import StoragePath
from chartlake.sources.stream_table import ALL_FEEDS, StaleCheckpointError, StreamTable
from tests.support import collect_sorted_rows, stopped_at

APPEND_TABLE = LiveTable({"id": BIGINT})
SUM_TABLE = LiveTable({"id": BIGINT}, {"id": "sum"})


@pytest.fixture
def add(spark, lake):
    """Return a function that writes one row containing the batch ID and returns the table.

    Each call creates a new ``StreamTable`` to simulate a separate run.
    """

    def add_batch(
        table_spec: LiveTable, batch_id: int, feed: str = "stream"
    ) -> StreamTable:
        table = StreamTable(lake, "numbers", feed, table_spec)
        table.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        return table

    return add_batch


def test_compaction_limits_folder_count_across_runs(lake, add):
    for batch_id in range(42):
        table = add(APPEND_TABLE, batch_id)
        if batch_id == 2:
            long_running_read = table.stored_for_long()
    assert collect_sorted_rows(table.read()) == [(i,) for i in range(42)]
    assert len(table.read().inputFiles()) == 5 + 2
    assert len(lake.folder.matches("numbers/*")) == 5 + 16
    assert collect_sorted_rows(long_running_read) == [(0,), (1,), (2,)]


def test_totals_are_correct_after_interrupted_compaction(add):
    for batch_id in range(7):
        table = add(SUM_TABLE, batch_id)
    with stopped_at(
        StoragePath, "write_text", lambda marker, _: "_0_7" in marker.uri, after=False
    ):
        add(SUM_TABLE, 7)
    assert collect_sorted_rows(table.read()) == [(28,)]
    for _ in range(2):
        assert collect_sorted_rows(add(SUM_TABLE, 7).read()) == [(28,)]
    assert collect_sorted_rows(table.stored(before=7)) == [(21,)]
    assert collect_sorted_rows(add(SUM_TABLE, 8).read()) == [(36,)]


def test_max_span_folders_are_not_compacted_or_reused(add):
    for batch_id in range(17):
        table = add(APPEND_TABLE._replace(longest_span=1), batch_id)
    assert len(table.read().inputFiles()) == table.read().count() == 17


def test_batch_ids_are_tracked_per_feed(lake, add):
    for feed, batch_id in [("files", 0), ("files", 1), ("queue", 0)]:
        add(APPEND_TABLE, batch_id, feed)
    assert collect_sorted_rows(
        StreamTable(lake, "numbers", ALL_FEEDS, APPEND_TABLE).read()
    ) == [(0,), (0,), (1,)]


def test_batch_id_reset_raises_stale_checkpoint_error(add):
    add(SUM_TABLE, 0)
    add(SUM_TABLE, 1)
    with pytest.raises(StaleCheckpointError):
        add(SUM_TABLE, 0)


@pytest.mark.parametrize(
    ("is_replaced", "expected"), [(False, [(0,), (1,)]), (True, [(1,)])]
)
def test_readers_skip_uncommitted_batch(lake, add, is_replaced, expected):
    table_spec = APPEND_TABLE._replace(is_replaced=is_replaced)
    assert (
        collect_sorted_rows(StreamTable(lake, "numbers", declared=table_spec).read())
        == []
    )
    for batch_id in range(3):
        table = add(table_spec, batch_id)
    next(Path(lake.folder.uri).rglob("_batches_2_2")).unlink()
    assert collect_sorted_rows(table.read()) == expected
