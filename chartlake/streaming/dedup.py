"""Streaming event deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``event_id``, no matter how late duplicates arrive.

    Assumes redeliveries are exact copies. Every id stays in the on-disk state store indefinitely.
    """
    return _deduplicate_arrow_batches(events).dropDuplicates(["event_id"])


def deduplicate_recent_events(events: DataFrame, hours: int) -> DataFrame:
    """Deduplicate a stream with a watermark, so old ids can be evicted from state.

    Intended for results that cover only the latest ``hours``. Assumes redeliveries are exact copies.
    """
    watermarked = _deduplicate_arrow_batches(events).withWatermark(
        "event_timestamp", f"{hours} hours"
    )
    return watermarked.dropDuplicates(["event_id", "event_timestamp"])


def _deduplicate_arrow_batches(events: DataFrame) -> DataFrame:
    """Drop duplicate events within each Arrow record batch.

    Streaming deduplication has no map-side step, so a burst of duplicates of one event would
    otherwise all be shuffled to a single task.
    """

    def keep_first_per_id(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["event_id"]
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    return events.mapInArrow(keep_first_per_id, events.schema)
