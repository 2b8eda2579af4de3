"""Test lakehouse overwrites, merges, catalog registration and scratch storage."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from chartlake import schemas
from chartlake.jobs import merges, refresh
from chartlake.operators.staging import (
    delete_materialized,
    delete_all_materialized,
    materialize,
    staged,
)
from chartlake.sources.lakehouse import Lakehouse, UnfinishedMergeError
from chartlake.sources.landing import Landing
from chartlake.sources.storage import StoragePath, create_scratch_folder
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
    stopped_at,
)


def crash_after_staging():
    return stopped_at(
        StoragePath, "write_text", lambda _, text: text == "staged", after=True
    )


def test_overwrite_replaces_rows_and_returns_row_count(spark, lake):
    lake.overwrite("numbers", spark.range(5))
    assert lake.overwrite("numbers", spark.range(2)) == {"row_count": 2}
    assert collect_sorted_rows(Lakehouse(spark, lake.folder.uri).read("numbers")) == [
        (0,),
        (1,),
    ]


def test_table_without_success_marker_is_treated_as_missing(spark, lake):
    lake.overwrite("numbers", spark.range(5))
    Path(lake.folder.uri, "numbers", "_SUCCESS").unlink()
    assert not lake.has("numbers")
    with pytest.raises(FileNotFoundError, match="numbers"):
        lake.read("numbers")


def test_overwrite_rejects_schema_mismatch(spark, lake, awkward):
    string_dates_df = Landing(spark, awkward).read("chart_history")
    with pytest.raises(TypeError, match="week_date"):
        lake.overwrite("silver_chart_history", string_dates_df)
    assert not lake.has("silver_chart_history")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_bronze_tables_match_latest_delivery(
    spark, tmp_path, sample_delivery, awkward, file_format
):
    lake = Lakehouse(spark, str(tmp_path), file_format=file_format)
    for source in (sample_delivery, awkward):
        refresh.bronze_layer_load(spark, source, lakehouse=lake)
    landing_tables = ("artists", "tracks", "chart_history", "batch_events")
    for bronze_table, landing_table in zip(schemas.BRONZE, landing_tables, strict=True):
        assert_same_rows(
            spark.table(bronze_table), Landing(spark, awkward).read(landing_table)
        )


def test_registered_tables_reflect_subsequent_merges(spark, tmp_path, awkward):
    lake = Lakehouse(spark, str(tmp_path), database="music")
    refresh.bronze_layer_load(spark, awkward, lakehouse=lake)
    for job, table in [
        (merges.chart_history_upsert, "bronze_chart_history"),
        (merges.track_catalog_upsert, "bronze_tracks"),
    ]:
        assert spark.table(f"music.{table}").count() == lake.read(table).count()
        job(spark, awkward, lakehouse=lake)
        merged_df = spark.table(f"music.{table}").select(*schemas.BRONZE[table])
        assert_same_rows(
            merged_df, run_reference_sql(awkward, job.__name__).drop_columns("change")
        )


def test_interrupted_merge_blocks_reads_until_recovered(spark, lake):
    target_df = lake.open_for_merge("numbers", lambda: spark.range(2))
    with crash_after_staging():
        lake.merge("numbers", target_df.selectExpr("id + 10 AS id"))
    with pytest.raises(UnfinishedMergeError):
        lake.read("numbers")
    assert collect_sorted_rows(
        lake.open_for_merge("numbers", lambda: spark.range(2))
    ) == [(10,), (11,)]


def test_interrupted_merge_does_not_revert_later_overwrite(spark, lake):
    with crash_after_staging():
        lake.merge("numbers", lake.store("numbers", spark.range(2)))
    lake.overwrite("numbers", spark.range(7, 8))
    assert collect_sorted_rows(
        lake.open_for_merge("numbers", lambda: spark.range(2))
    ) == [(7,)]


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(file).path).is_relative_to(urlparse(checkpoint_dir).path)


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(1, numPartitions=1)) as staged_df:
        file = StoragePath(spark, *staged_df.inputFiles())
        assert file.exists()
    assert not file.exists()


def test_materialized_data_can_be_deleted_per_dataframe_or_session(spark):
    new_session = spark.newSession()
    dfs = [
        materialize(session.range(1, numPartitions=1))
        for session in (new_session, new_session, spark)
    ]
    files = [StoragePath(spark, *df.inputFiles()) for df in dfs]
    delete_materialized(dfs[0])
    assert [file.exists() for file in files] == [False, True, True]
    delete_all_materialized(new_session)
    assert [file.exists() for file in files] == [False, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "staged")


def test_create_folder_returns_no_cleanup_handle_for_existing_folder(spark, tmp_path):
    assert StoragePath(spark, str(tmp_path)).create_folder() is None
