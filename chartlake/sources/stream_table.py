"""Idempotent table sinks for ``foreachBatch``.

After a restart, Spark replays the unfinished batch with the same id and input. Each batch therefore
overwrites its own directory and then writes a commit marker. Every eighth batch also compacts the
last eight directories into one, every 64th compacts those in turn, and so on, so write cost scales
with batch size rather than table size. Directories in each size tier are reused round-robin, which
keeps their number bounded however many runs write to the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.live_tables import LIVE_TABLES, LiveTable
from chartlake.operators.joins import union_all
from chartlake.operators.staging import materialize

if TYPE_CHECKING:
    from chartlake.sources.lakehouse import Lakehouse

# Batch id reserved for a table's initial load. Streaming batch ids start at 0.
SEED_BATCH = -1
ALL_FEEDS = "*"

_COMPACTION_FAN_IN = 8

# Keep twice the compaction fan-in so readers have time to finish with the older half.
_FOLDERS_PER_SIZE_TIER = 2 * _COMPACTION_FAN_IN


class StaleCheckpointError(RuntimeError):
    """Raised when a stream is behind its target table, e.g. after losing its checkpoint."""


class _BatchRange(NamedTuple):
    """An inclusive range of one feed's batches, stored in a single directory."""

    feed: str
    first: int
    last: int
    folder: str

    @property
    def length(self) -> int:
        return self.last - self.first + 1


class StreamTable:
    """One of the ``LIVE_TABLES``, scoped to a single stream (``feed``) or to ``ALL_FEEDS``."""

    def __init__(
        self,
        lake: Lakehouse,
        name: str,
        feed: str = "stream",
        declared: LiveTable | None = None,
    ) -> None:
        self.name = name
        self._lake, self._feed = lake, feed
        self._folder = lake.folder / name
        self._declared = declared or LIVE_TABLES[name]
        self._schema = schemas.to_struct_type(self._declared.columns)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._folder.create_folder()

    def seed(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Run the initial load, unless the table already has committed batches."""
        if not self._spans():
            self._write(build_initial_df(), SEED_BATCH, SEED_BATCH)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any earlier attempt, and run compaction if it is due."""
        if any(batch_range.last > batch_id for batch_range in self._spans()):
            raise StaleCheckpointError(
                f"{self._folder} holds batches that the checkpoint lacks"
            )
        self._write(df, batch_id, batch_id)

        length = 1
        while (
            length < self._declared.longest_span
            and (batch_id + 1) % (length * _COMPACTION_FAN_IN) == 0
        ):
            length *= _COMPACTION_FAN_IN
        first_id = batch_id + 1 - length
        if (
            length > 1
            and len(ranges := [r for r in self._spans() if r.first >= first_id]) > 1
        ):
            self._write(self._declared.retained(self._load(ranges)), first_id, batch_id)

    def read(self) -> DataFrame:
        """Return the reader-facing view of the table as of the last committed batch."""
        return self._declared.shown(self.stored())

    def stored(self, before: int | None = None) -> DataFrame:
        """Read the stored columns of committed batches, optionally only ids below ``before``."""
        ranges = self._spans(before)
        if self._declared.is_replaced or len(ranges) < 2:
            return self._load(ranges[:1])
        return self._combined(self._load(ranges))

    def stored_for_long(self) -> DataFrame:
        """Like ``stored``, but for long jobs: snapshot directories the stream will overwrite."""
        dfs = [self._load([])]
        by_length = sorted(self._spans(), key=lambda r: r.length)
        for length, ranges in groupby(by_length, lambda r: r.length):
            tier_df = self._load(list(ranges))
            dfs.append(materialize(tier_df) if self._is_reused(length) else tier_df)
        return self._combined(union_all(dfs))

    def stored_batch(self, batch_id: int) -> DataFrame:
        """Read back the batch that was just written."""
        return self._load([self._span(batch_id, batch_id)])

    def _write(self, df: DataFrame, first_id: int, last_id: int) -> None:
        layout = self._declared.layout
        folder = self._folder / self._span(first_id, last_id).folder
        df = self._combined(
            (layout.filed(df) if layout else df).select(self._schema.names)
        )
        if last_id > first_id or (layout and layout.gathered):
            df = df.hint("rebalance", layout.column) if layout else df.hint("rebalance")
        self._lake.writer(df, layout).save(folder.uri)
        (folder / f"_batches_{first_id}_{last_id}").write_text("")

    def _span(self, first_id: int, last_id: int) -> _BatchRange:
        length = last_id - first_id + 1
        index = first_id // length
        if first_id != SEED_BATCH and self._is_reused(length):
            index %= _FOLDERS_PER_SIZE_TIER
        return _BatchRange(
            self._feed, first_id, last_id, f"part={self._feed}-{length}-{index}"
        )

    def _is_reused(self, length: int) -> bool:
        return length < self._declared.longest_span or self._declared.is_replaced

    def _spans(self, before: int | None = None) -> list[_BatchRange]:
        """List committed batch ranges not superseded by compaction, latest first per feed."""
        committed = []
        for marker in self._folder.matches(f"part={self._feed}-*/_batches_*"):
            feed = marker.parent.name.removeprefix("part=").partition("-")[0]
            committed.append(
                _BatchRange(
                    feed, *map(int, marker.name.split("_")[2:]), marker.parent.name
                )
            )
        active_ranges, min_batch_by_feed = [], {}
        for batch_range in sorted(committed, key=lambda r: (-r.last, r.first)):
            upper_bound = min_batch_by_feed.get(batch_range.feed, before)
            if upper_bound is None or batch_range.last < upper_bound:
                active_ranges.append(batch_range)
                min_batch_by_feed[batch_range.feed] = batch_range.first
        return active_ranges

    def _load(self, ranges: Sequence[_BatchRange]) -> DataFrame:
        folders = [self._folder / batch_range.folder for batch_range in ranges]
        options = {"basePath": self._folder.uri} if len(folders) > 1 else {}
        return self._lake.load(self._schema, *folders, **options)

    def _combined(self, df: DataFrame) -> DataFrame:
        if not (agg_funcs := self._declared.totals):
            return df
        keys = [column for column in self._declared.columns if column not in agg_funcs]
        return df.groupBy(*keys).agg(
            *(F.expr(f"{fn}({c}) AS {c}") for c, fn in agg_funcs.items())
        )
