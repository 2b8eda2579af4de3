"""File-based lakehouse storage: read, overwrite and merge named tables under a root folder."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake import schemas
from chartlake.live_tables import LIVE_TABLES
from chartlake.sources.layout import LAYOUTS, PartitionLayout
from chartlake.sources.storage import StoragePath, create_scratch_folder
from chartlake.sources.stream_table import ALL_FEEDS, StreamTable

log = logging.getLogger(__name__)

_STAGED = "staged"
_STAGED_FULL_TABLE = "staged whole"
_PUBLISHED = "published"

# Spark's streaming file sink logs committed files in this subfolder of the table.
_FILE_SINK_LOG = "_spark_metadata"


class UnfinishedMergeError(RuntimeError):
    """Raised when reading a table whose staged merge has not been fully published."""


class Lakehouse:
    """Plain Parquet (or ORC) tables, one folder each, with one writer per table at a time.

    ``location`` defaults to a new folder in the cluster's shared scratch space.
    If ``database`` is set, tables are also registered in Spark's catalog as ``<database>.<name>``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        *,
        database: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = StoragePath(
            spark, location or create_scratch_folder(spark, "lakehouse").uri
        )
        self.database = database
        self.file_format = file_format
        self._columns = dict(schemas.LAKEHOUSE_TABLES)

    @classmethod
    def at(cls, spark: SparkSession, location: Location) -> Lakehouse:
        """Resolve a job's ``lakehouse`` argument to a ``Lakehouse`` instance."""
        return location if isinstance(location, Lakehouse) else cls(spark, location)

    def names(self) -> list[str]:
        """Return the sorted names of all tables in the lakehouse."""
        return sorted(
            path.name
            for path in self.folder.matches("[a-zA-Z]*")
            if self.has(path.name)
        )

    def has(self, name: str) -> bool:
        """Return whether the table's latest write is committed or recoverable by ``finish_merge``."""
        return self._is_readable(name) or self._is_staged(name)

    def read(self, name: str, *, bookkeeping: bool = False) -> DataFrame:
        """Read a table. Streaming tables are read as of their last committed micro-batch."""
        if self._is_staged(name):
            raise UnfinishedMergeError(
                f"a merge into {name} is under way or must be run again"
            )
        if not self._is_readable(name):
            raise FileNotFoundError(f"{self.folder} holds no complete table {name}")
        if name in LIVE_TABLES:
            table = StreamTable(self, name, ALL_FEEDS)
            return table.stored() if bookkeeping else table.read()
        return self.load(self._schema(name, bookkeeping), self.folder / name)

    def note(self, name: str) -> str:
        """Return the note saved by the table's latest ``overwrite``, or an empty string."""
        note_path = self._note(name)
        return note_path.read_text() if note_path.exists() else ""

    def folder_dates(self, name: str) -> list[date]:
        """List a partitioned table's partition dates in order, without scanning any data."""
        return [date.fromisoformat(day) for day in self._folder_days(name)]

    def read_ends(self, name: str) -> DataFrame:
        """Read a partitioned table, pruning the partitions between its first and last dates."""
        df = self.read(name, bookkeeping=True)
        inner_dates = self._folder_days(name)[1:-1]
        if not inner_dates:
            return df
        return df.filter(
            f"{LAYOUTS[name].column} NOT BETWEEN '{inner_dates[0]}' AND '{inner_dates[-1]}'"
        )

    def load(
        self, schema: StructType | None, *folders: StoragePath, **options: str
    ) -> DataFrame:
        """Load ``folders`` using this lakehouse's file format."""
        paths = [folder.uri for folder in folders]
        df = self.spark.read.load(
            paths, format=self.file_format, schema=schema, **options
        )
        # Spark puts partition columns last and adds any that are missing from the schema.
        return (
            df
            if schema is None or df.columns == schema.names
            else df.select(schema.names)
        )

    def writer(
        self, df: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrameWriter:
        """Build an overwrite-mode writer. ``df`` must already be prepared for ``layout``."""
        writer = df.write.format(self.file_format).mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "static")
        if layout and layout.compression:
            writer = writer.option("compression", layout.compression)
        return writer.partitionBy(layout.column) if layout else writer

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        note: Column | None = None,
        together: Sequence[int] | None = None,
    ) -> dict[str, Any]:
        """Overwrite a table and return ``row_count`` and the given ``metrics`` for the written rows.

        Metrics are observed during the write to avoid a second pass. So is ``note``, an aggregate
        or literal string that is stored as table metadata until the next overwrite.
        Use ``together`` to copy an identically partitioned table; see ``PartitionLayout.arranged``.
        """
        df = self._conformed(name, df)
        layout = LAYOUTS.get(name)
        metric_exprs = {"row_count": F.count("*"), **(metrics or {})}
        if note is not None:
            metric_exprs["note"] = note
        observation = Observation()
        observed_df = (layout.arranged(df, together) if layout else df).observe(
            observation, *(expr.alias(label) for label, expr in metric_exprs.items())
        )
        writer = self.writer(observed_df, layout)
        path = (self.folder / name).uri
        # Finish any interrupted merge first, or it would later publish stale rows over this write.
        self.finish_merge(name)
        if has_note := note is not None or self._note(name).exists():
            self._note(name).write_text(f"an unfinished write of {name}")
        if self.database:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [self.database]
            )
            writer.saveAsTable(f"{self.database}.{name}", path=path)
        else:
            writer.save(path)
        if name not in schemas.LAKEHOUSE_TABLES:
            self._columns[name] = schemas.from_struct_type(df.schema)
        write_metrics = observation.get
        if has_note:
            self._note(name).write_text(write_metrics.pop("note", ""))
        log.info("wrote %d rows to %s at %s", write_metrics["row_count"], name, path)
        return write_metrics

    def store(
        self,
        name: str,
        df: DataFrame,
        note: Column | None = None,
        together: Sequence[int] | None = None,
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        self.overwrite(name, df, None, note, together)
        return self.read(name)

    def open_for_merge(
        self, name: str, build_initial_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the target table of a merge, creating it on first use."""
        self.finish_merge(name)
        if not self.has(name):
            self.overwrite(name, build_initial_df())
        return self.read(name, bookkeeping=True)

    def merge(
        self, name: str, merged_df: DataFrame, *, whole: bool = False
    ) -> DataFrame:
        """Overwrite a table with rows derived from it, and return the staged rows.

        For a partitioned table, only the partitions in ``merged_df`` are replaced unless ``whole``
        is set. All rows are staged before the table is modified, so after a failure at any point
        either the old table is intact or ``finish_merge`` can complete the write.
        """
        self.writer(merged_df).save(self._staging(name).uri)
        self._status(name).write_text(_STAGED_FULL_TABLE if whole else _STAGED)
        self.finish_merge(name)
        return self.load(merged_df.schema, self._staging(name))

    def finish_merge(self, name: str) -> None:
        """Publish the staged rows of a pending merge, if there is one."""
        if not self._is_staged(name):
            return
        staged_df = self.load(self._schema(name, bookkeeping=True), self._staging(name))
        layout = LAYOUTS.get(name)
        writer = self.writer(
            layout.arranged(staged_df) if layout else staged_df, layout
        )
        if self._status(name).read_text() != _STAGED_FULL_TABLE:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.save((self.folder / name).uri)
        self._refresh_catalog(name)
        self._status(name).write_text(_PUBLISHED)
        log.info("merged into %s at %s", name, self.folder / name)

    def _refresh_catalog(self, name: str) -> None:
        catalog = self.spark.catalog
        qualified_name = f"{self.database}.{name}"
        if self.database and catalog.tableExists(qualified_name):
            if name in LAYOUTS:
                catalog.recoverPartitions(qualified_name)
            catalog.refreshTable(qualified_name)

    def _schema(self, name: str, bookkeeping: bool) -> StructType | None:
        if name not in self._columns:
            return None
        metadata_columns = (
            LAYOUTS[name].bookkeeping if bookkeeping and name in LAYOUTS else {}
        )
        return schemas.to_struct_type({**self._columns[name], **metadata_columns})

    def _folder_days(self, name: str) -> list[str]:
        partition_paths = (self.folder / name).matches(
            f"{LAYOUTS[name].column}=????-??-??"
        )
        return sorted(path.name.partition("=")[2] for path in partition_paths)

    def _staging(self, name: str) -> StoragePath:
        return self.folder / "_staging" / name

    def _status(self, name: str) -> StoragePath:
        return self.folder / "_staging" / f"{name}.status"

    def _note(self, name: str) -> StoragePath:
        return self.folder / "_notes" / name

    def _is_readable(self, name: str) -> bool:
        table_path = self.folder / name
        if name in LIVE_TABLES:
            return table_path.exists()
        return table_path.is_complete() or (table_path / _FILE_SINK_LOG).exists()

    def _is_staged(self, name: str) -> bool:
        status_path = self._status(name)
        return status_path.exists() and status_path.read_text() in (
            _STAGED,
            _STAGED_FULL_TABLE,
        )

    @staticmethod
    def _conformed(name: str, df: DataFrame) -> DataFrame:
        expected = schemas.LAKEHOUSE_TABLES.get(name)
        if expected is None:
            return df
        actual = schemas.from_struct_type(df.schema)
        mismatched = [
            column
            for column, data_type in expected.items()
            if actual.get(column) != data_type
        ]
        if mismatched:
            raise TypeError(
                f"columns missing or not of the type declared for {name}: {mismatched}"
            )
        metadata_columns = LAYOUTS[name].bookkeeping if name in LAYOUTS else {}
        output_columns = [
            *expected,
            *(column for column in metadata_columns if column in actual),
        ]
        return df if df.columns == output_columns else df.select(*output_columns)


# A job's lakehouse argument: an instance, a root path, or None for a scratch lakehouse.
Location = Lakehouse | str | None
