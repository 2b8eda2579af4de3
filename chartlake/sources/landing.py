"""Read datasets from the landing zone using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake import schemas
from chartlake.sources.storage import StoragePath

# Cap the micro-batch size so that little work is lost if processing a backlog is interrupted.
BATCH_BYTES_SETTING = "spark.chartlake.maxBatchBytes"
DEFAULT_BATCH_BYTES = 2**40

# By default Spark ignores new files that are over a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


class Landing:
    """A folder containing one ``<name>.parquet`` file or folder per source dataset."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = StoragePath(spark, folder)

    def read(self, name: str) -> DataFrame:
        """Read all of the dataset's current files as a batch DataFrame."""
        schema = schemas.to_struct_type(schemas.LANDING_TABLES[name])
        return self.spark.read.schema(schema).parquet(self._path(name).uri)

    def stream(self, name: str) -> DataFrame:
        """Read the dataset as a stream that processes each file once, as it arrives."""
        path = self._path(name)
        if path.is_file():
            # The file source rejects a single file path, but accepts a glob matching only that file.
            path = self.folder / f"{{{name}.parquet}}"
        max_batch_bytes = self.spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        )
        return (
            self.spark.readStream.schema(
                schemas.to_struct_type(schemas.LANDING_TABLES[name])
            )
            .options(maxBytesPerTrigger=max_batch_bytes, maxFileAge=_MAX_FILE_AGE)
            .parquet(path.uri)
        )

    def _path(self, name: str) -> StoragePath:
        path = self.folder / f"{name}.parquet"
        if not path.exists():
            raise FileNotFoundError(
                f"{name} has not been delivered: there is no {path}"
            )
        return path
