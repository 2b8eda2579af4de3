"""Tests for catalog CSV ingestion. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
from itertools import product

import pyarrow.parquet as pq
import pytest

from chartlake import schemas
from chartlake.jobs.catalog import catalog_csv_ingest
from chartlake.sources.catalog_csv import HEADER, parse_lines, read_lines
from tests.support import assert_same_rows, query_records, collect_sorted_rows, settings


def line(**fields: str) -> str:
    record = {"track_id": "T", **fields}
    return ",".join(record.get(name, "") for name in schemas.CATALOG_RECORD)


@pytest.fixture
def parse(frame):
    def parse_column(lines, column):
        lines_df = frame("line_id bigint, line string", enumerate(lines))
        return [
            value
            for _, value in collect_sorted_rows(
                parse_lines(lines_df), "line_id", column
            )
        ]

    return parse_column


def test_preserves_text_values(parse):
    titles = {
        "NA": "NA",
        "null": "null",
        "  padded\t": "  padded\t",
        '" a, ""b"" "': ' a, "b" ',
        '"ends in \\"': "ends in \\",
        '""""': '"',
        '""': None,
        'The "Best" Song': 'The "Best" Song',
        '12" mix': '12" mix',
        '"Heroes" (live)': '"Heroes" (live)',
        "x" * 50_000: "x" * 50_000,
    }
    assert parse([line(track_name=title) for title in titles], "track_name") == [
        *titles.values()
    ]


def test_special_characters_do_not_corrupt_current_or_next_line(parse):
    characters = '",\\ #a\r\n\x00\x85\u2028\ufeff\uffff'
    titles = ["".join(title) for title in product(characters, repeat=3)]
    quoted = ('"' + title.replace('"', '""') + '"' for title in titles)
    assert parse([line(track_name=title) for title in quoted], "track_name") == titles


def test_reports_error_for_each_invalid_line(parse):
    expected_errors = {
        line(popularity="+7", tempo="1.2E2", energy=".5", explicit="tRUE"): None,
        line(track_name='"unclosed'): "malformed line",
        line() + ',"unclosed': "malformed line",
        line() + ",": "malformed line",
        line()[:-1]: "malformed line",
        line(track_id='""'): "no track_id",
        line(popularity="7.0"): "bad popularity",
        line(duration_ms=str(2**63)): "bad duration_ms",
        line(tempo="1e999"): "bad tempo",
        line(energy="NaN"): "bad energy",
        line(valence=" 0.5"): "bad valence",
        line(explicit="yes"): "bad explicit",
    }
    assert parse(expected_errors, "problem") == [*expected_errors.values()]


def test_loaded_quarantined_and_skipped_lines_reconcile_with_source(
    spark, lake, delivery
):
    valid_rows = collect_sorted_rows(
        catalog_csv_ingest(spark, delivery, lakehouse=lake), "line_id"
    )
    quarantined_rows = collect_sorted_rows(
        lake.read("catalog_quarantine"), *schemas.CATALOG_LINE
    )
    source_rows = {
        tuple(row.values()) for row in query_records(delivery, "FROM catalog_lines")
    }
    assert set(quarantined_rows) <= source_rows
    expected_ids = [
        line_id for line_id, _, text in source_rows if text not in ("", HEADER)
    ]
    assert sorted(row[0] for row in valid_rows + quarantined_rows) == sorted(
        expected_ids
    )


def test_export_round_trips_through_csv(spark, sample_delivery, tmp_path):
    export = pq.read_table(f"{sample_delivery}/raw_tracks.parquet").drop_columns(
        "row_no"
    )
    rows = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in export.to_pylist()
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([export.column_names, *(row.values() for row in rows)])
    (tmp_path / "catalog.csv").write_text(
        buffer.getvalue(), encoding="utf-8", newline=""
    )

    loaded_df = catalog_csv_ingest(
        spark, sample_delivery, csv_path=str(tmp_path / "catalog.csv")
    )
    assert_same_rows(loaded_df.drop("line_id"), export.from_pylist(rows, export.schema))


def test_lines_are_numbered_in_reading_order_across_files_and_splits(
    spark, tmp_path, many_tasks
):
    (tmp_path / "a.csv").write_text("\n".join(map(str, range(1, 51))))
    (tmp_path / "b.csv").write_text("\n".join(map(str, range(51, 301))))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        numbered_lines = collect_sorted_rows(
            read_lines(spark, str(tmp_path)), "line_id", "line"
        )
    assert numbered_lines == [(number, str(number)) for number in range(1, 301)]
