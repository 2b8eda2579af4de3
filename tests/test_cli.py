"""Tests for the command-line interface."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartlake import cli
from chartlake.jobs.registry import JOBS, get_reference_sql
from chartlake.jobs.report import top10_by_region
from tests.support import query, collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_list_shows_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [words[0] for words in lines if len(words) > 3] == list(JOBS)


def test_documented_job_list_is_up_to_date(capsys):
    cli.main(["list", "--markdown"])
    assert (
        capsys.readouterr().out
        == (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    )


def test_run_passes_job_arguments_and_writes_output(spark, awkward, tmp_path):
    output_path = str(tmp_path / "result")
    filter_arg = 'picks={"region": ["Spain"]}'
    cli.main(
        [
            "run",
            "top10_by_region",
            awkward,
            "--set",
            filter_arg,
            "--output",
            output_path,
        ]
    )
    expected = collect_sorted_rows(
        top10_by_region(spark, awkward).filter("region = 'Spain'")
    )
    assert collect_sorted_rows(pq.read_table(output_path)) == expected != []


def test_run_writes_to_lakehouse_and_prints_result(lake, deliver, capsys):
    artist = {
        "artist_id": "A0001",
        "latest_release_year": 2024,
        "latest_release_month": 1,
    }
    options = ["--lakehouse", lake.folder.uri, "--run-date", "2024-01-31"]
    cli.main(["run", "silver_artists", deliver(artists=[artist]), *options])
    assert collect_sorted_rows(lake.read("silver_artists"), "months_since_release") == [
        (1.0,)
    ]
    assert "A0001" in capsys.readouterr().out


def test_run_date_defaults_to_today(lake, deliver):
    artist = {
        "artist_id": "A0001",
        "latest_release_year": 2024,
        "latest_release_month": 1,
    }
    cli.main(
        [
            "run",
            "silver_artists",
            deliver(artists=[artist]),
            "--lakehouse",
            lake.folder.uri,
        ]
    )
    [(months,)] = collect_sorted_rows(
        lake.read("silver_artists"), "months_since_release"
    )
    assert months == pytest.approx((date.today() - date(2024, 1, 1)).days / 30, abs=0.1)


def test_sql_resolves_tables_from_partial_landing_data(awkward, tmp_path):
    shutil.copytree(
        f"{awkward}/tracks.parquet", tmp_path / "landing" / "tracks.parquet"
    )
    sql = "SELECT mood, count(*) AS tracks FROM silver_tracks GROUP BY mood"
    cli.main(
        ["sql", sql, str(tmp_path / "landing"), "--output", str(tmp_path / "result")]
    )
    expected = query(
        awkward, f"WITH silver_tracks AS ({get_reference_sql('silver_tracks')}) {sql}"
    )
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "result")
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["catalog_dedup", "landing", "--set", "depth=3"], "but not ['depth']"),
        (["live_ingest_stream", "landing", "--continuous"], "need --lakehouse"),
    ],
)
def test_rejects_invalid_arguments(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
    assert complaint in capsys.readouterr().err
