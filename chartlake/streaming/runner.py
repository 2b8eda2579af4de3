"""Run checkpointed streaming queries, either until they catch up or indefinitely."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chartlake.functions import rules
from chartlake.session import set_defaults
from chartlake.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

# Applied unless set on the session. State is kept on disk in RocksDB with changelog checkpointing.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job waits on a watermark to emit output, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # A written batch's shuffle files are never reread, but would remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def run_streams(
    lake: Lakehouse, writers: Mapping[str, DataStreamWriter], continuous: bool
) -> None:
    """Process all available data and return, or trigger every ten seconds if ``continuous``.

    The queries run concurrently, and all are stopped if one fails. Each is checkpointed under its
    name in the lakehouse, so rerunning a job on the same lakehouse resumes where it stopped.
    """
    if continuous:
        trigger = {"processingTime": f"{rules.FRESH_WITHIN_SECONDS} seconds"}
    else:
        trigger = {"availableNow": True}
    with ExitStack() as stack:
        queries = []
        for name, writer in writers.items():
            checkpoint = lake.folder / "_checkpoints" / name
            with _temporary_defaults(lake.spark, _STREAM_DEFAULTS):
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint.uri)
                )
            stack.callback(queries[-1].stop)
            log.info("streaming %s with the checkpoint at %s", name, checkpoint)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys, while a starting query copies the session conf."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
