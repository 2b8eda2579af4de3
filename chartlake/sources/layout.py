"""Partition layouts for large tables, enabling partition pruning and partition-level merges."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.dates import parse_date, utc_date
from chartlake.schemas import BIGINT, DATE, GOLD_HISTORY, SCREENED, STRING, Columns
from chartlake.session import size_in_bytes

# Dates with fewer rows than this are cheap to shuffle into a single file.
_LARGE_DATE_ROWS = 10_000

# A large date counts as clustered if its file count is at most this times the rebalanced count.
_EXTRA_FILES = 4

# Rebalancing starts a new file after this many shuffle bytes. An event takes about 140 bytes.
_FILE_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_ROW_BYTES = 140


class PartitionLayout(NamedTuple):
    """Table partitioning by ``column``, usually a date, which ``folder_of_row`` computes."""

    column: str
    folder_of_row: Callable[[], Column]
    # Metadata columns stored with the table but exposed only to the job that merges into it.
    bookkeeping: Columns
    # Whether to rebalance. With many partitions, a shuffle is cheaper than a file per task in each.
    gathered: bool
    # Whether the input is copied from files that may already be clustered by date. Checking this
    # scans the input more than once, so it must be deterministic.
    copied: bool = False
    # Compression codec. Defaults to the session's codec.
    compression: str | None = None

    def filed(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df``."""
        return df.withColumn(self.column, self.folder_of_row())

    def arranged(
        self, df: DataFrame, together: Sequence[int] | None = None
    ) -> DataFrame:
        """Prepare ``df`` for a partitioned write. When rebalancing, Spark splits large partitions.

        To copy an identically partitioned table, keep ``column`` in ``df`` and pass its
        ``days_lying_together`` as ``together``. Spark then scans each partition once, either to
        copy it directly or to rebalance it.
        """
        keyed_df = self.filed(df) if together is None else df
        if together is None and self.copied:
            together = self.days_lying_together(keyed_df)
        if together:
            is_clustered = F.unix_date(self.column).isin(*together).eqNullSafe(True)
            return keyed_df.filter(is_clustered).union(
                keyed_df.filter(~is_clustered).hint("rebalance", self.column)
            )
        return keyed_df.hint("rebalance", self.column) if self.gathered else keyed_df

    def days_lying_together(self, df: DataFrame) -> list[int]:
        """Return the large dates, as epoch days, that produce few files without a shuffle."""
        epoch_day = F.unix_date(self.column).alias("day")
        file_counts_df = df.groupBy(epoch_day, F.spark_partition_id()).count()
        stats_df = file_counts_df.groupBy("day").agg(
            F.expr("count(*) AS files"), F.expr("sum(count) AS size")
        )
        rows_per_file = size_in_bytes(df.sparkSession, _FILE_SIZE_SETTING) / _ROW_BYTES
        max_files_sql = f"{_EXTRA_FILES} * ceil(size / {rows_per_file})"
        clustered_df = stats_df.filter(
            f"size >= {_LARGE_DATE_ROWS} AND files <= {max_files_sql}"
        )
        return clustered_df.agg(F.collect_list("day")).first()[0]


# ``update_id`` and ``change`` are null for rows that have never been updated.
BY_CHART_MONTH = PartitionLayout(
    "chart_month",
    lambda: F.trunc(parse_date(F.col("week_date")), "month"),
    bookkeeping={"update_id": BIGINT, "change": STRING, "chart_month": DATE},
    gathered=False,
)
BY_CHART_WEEK = PartitionLayout(
    "week_date", lambda: F.col("week_date"), bookkeeping={}, gathered=True
)
BY_EVENT_DATE = PartitionLayout(
    "event_date",
    lambda: utc_date("event_timestamp"),
    bookkeeping={"event_date": DATE},
    gathered=True,
)
BY_RUN_DATE = PartitionLayout(
    "run_date", lambda: F.col("run_date"), bookkeeping={}, gathered=True
)
BY_VERDICT = PartitionLayout(
    "verdict", lambda: F.col("verdict"), bookkeeping={}, gathered=False
)

# Random IDs make up half of an event's size, and Snappy cannot compress them.
_EVENT_COPY_LAYOUT = BY_EVENT_DATE._replace(copied=True, compression="zstd")

LAYOUTS = {
    "bronze_chart_history": BY_CHART_MONTH,
    "silver_chart_history": BY_CHART_WEEK,
    "live_snapshot": _EVENT_COPY_LAYOUT,
    "event_store": _EVENT_COPY_LAYOUT._replace(
        bookkeeping={"message_id": BIGINT, "event_date": DATE}
    ),
    **dict.fromkeys(GOLD_HISTORY, BY_RUN_DATE),
    **dict.fromkeys(SCREENED, BY_VERDICT),
}
